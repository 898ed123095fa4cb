"""Pack a corpus into fixed-length token sequences: concatenate everything, then cut."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention.llm.shared import stash

#: Words after which a Python worker forgets those that it has not met lately.
REMEMBERED_WORDS = 500_000


class CorpusTokenizer:
    """Token ids of whole texts from a `tokenizers` file, as little-endian unsigned 32-bit bytes.

    When the vocabulary drops white space, ids of a text are the ids of its
    words, so each word is looked up once per worker.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        probe = ["Probe", "texts, it's", "x2"]
        self.by_word = self._whole([" \n".join(probe), " " + probe[0]]) == [b"".join(self._whole(probe)), self._whole(probe[:1])[0]]
        self.letters = self._model_letters() if self.by_word else {}
        self.words = _Words(self)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_letters(self) -> dict[int, str]:
        """How the model spells each letter of Western languages; empty if words of letters aren't one piece for it."""
        letters = [chr(c) for c in range(256) if chr(c).isalpha()]
        split, clean = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        self.letters = {ord(c): "".join(p for p, _ in split.pre_tokenize_str(clean.normalize_str(c))) for c in letters} if split and clean else {}
        trial = ["Probe", "QUERY", "Élèveß", "señor", "".join(letters)]
        return self.letters if [self.spelled(w) for w in trial] == self._whole(trial) else {}

    def spelled(self, word: str) -> bytes:
        return np.array([t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))], dtype="<u4").tobytes()

    def encode(self, text: bytes) -> bytes:
        if not self.by_word:
            return self._whole([text.decode()])[0]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.age()
        return b"".join(map(self.words.__getitem__, text.split()))


class _Words(dict):
    """Ids by word, found when a word is first asked for."""

    def __init__(self, tokenizer: CorpusTokenizer):
        self.tokenizer = tokenizer
        self.older: dict[bytes, bytes] = {}

    def age(self) -> None:
        self.older = dict(self)
        self.clear()

    def __missing__(self, word: bytes) -> bytes:
        if word in self.older:
            self[word] = found = self.older[word]
            return found
        text = word.decode()
        if self.tokenizer.letters and text[-1] in ".," and text[:-1].isalpha() and max(text) < "\u0100":
            # A mark after letters is a token of its own.
            found = self[word[:-1]] + self[word[-1:]]
        elif self.tokenizer.letters and text.isalpha() and max(text) < "\u0100":
            found = self.tokenizer.spelled(text)
        else:
            found = self.tokenizer._whole([text])[0]
        self[word] = found
        return found


_TOKENIZERS: dict[str, CorpusTokenizer] = {}


def _tokenizer(path: str) -> CorpusTokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _TOKENIZERS:
        _TOKENIZERS[path] = CorpusTokenizer(path)
    return _TOKENIZERS[path]


def tokenize(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Per document: its ids with `end_id` after them, its task, and the tokens before it in that task."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            for at in range(0, len(texts), 500):
                found = [encoder.encode(t or b"") + end for t in texts[at : at + 500].to_pylist()]
                sizes = np.array([len(f) // 4 for f in found], dtype=np.int64)
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[at : at + 500], pa.array([part] * len(found), pa.int32()), pa.array(starts), pa.array(sizes), pa.array(found, pa.binary())],
                    ["doc_id", "part", "before", "doc_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(ids, "doc_id long, part int, before long, doc_tokens long, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    All documents follow one another without a gap and are cut every `length`
    tokens, so only the last sequence can be short.  The first pass writes
    each document's ids with the tokens before it in its task; a prefix sum
    over the tasks' totals then gives every document its place in the whole.
    `ids` holds little-endian unsigned 32-bit numbers.  A null or empty text
    is its end token alone; documents with a null or repeated doc_id are
    packed like others, and other columns are ignored.
    """
    table = stash(tokenize(docs, tokenizer, end_id))
    totals = table.groupBy("part").agg(F.max(F.col("before") + F.col("doc_tokens")).alias("total"))
    # One row per task of the first pass, so the running sum over all of them stays small.
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(running), F.lit(0)).alias("base"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                place, size = part.column(1).to_numpy(), part.column(2).to_numpy()
                pieces = (place + size - 1) // length - place // length + 1
                doc = np.repeat(np.arange(len(size)), pieces)
                nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                sequence = place[doc] // length + nth
                begin = np.maximum(place[doc], sequence * length)
                stop = np.minimum(place[doc] + size[doc], (sequence + 1) * length)
                start = begin - place[doc]
                ids = [memoryview(x.as_buffer()) for x in part.column(3)]
                own = [bytes(ids[d][4 * s : 4 * (s + n)]) for d, s, n in zip(doc.tolist(), start.tolist(), (stop - begin).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(doc)), pa.array(start), pa.array(stop - begin), pa.array(own, pa.binary()), pa.array(size[doc]), pa.array(sequence), pa.array(begin - sequence * length)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    placed = table.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("before")).alias("place"), "doc_tokens", "ids")
    return placed.mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
