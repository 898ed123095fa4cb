"""Remove passages that also occur in an earlier document, by super-k-mer partitioning.

A window is SPAN consecutive words.  Its minimiser is the smallest hash of
any five words in it.  Neighbouring windows mostly share their minimiser, so
they travel as one packed run of words to the minimiser's bucket, where equal
windows are found by sorting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import attach, filter_bytes, flag_maybe, key_filter, maybe_in, stash
from retention.llm.words import WordBatch, _power_tables, mix, shingles, word_batches

SPAN, SEED = 50, 5


@dataclass
class Runs:
    """Runs of windows with one minimiser: document, first window, number of windows, and where the words are."""

    doc: np.ndarray
    start: np.ndarray
    count: np.ndarray
    minimiser: np.ndarray
    content: np.ndarray
    word: np.ndarray


def _prefix(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_tables(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=total[1:])
    return total, down


def window_runs(words: WordBatch) -> Runs | None:
    """Cut the windows of several documents into runs that share a minimiser."""
    seeds, first_seed = shingles(words, SEED)
    counts = words.counts()
    n = np.maximum(counts - SPAN + 1, 0)
    if not n.sum():
        return None
    lowest, width, wanted = seeds, 1, SPAN - SEED + 1
    while 2 * width <= wanted:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    lowest = np.minimum(lowest[: len(lowest) - (wanted - width)], lowest[wanted - width :])
    doc = np.repeat(np.arange(len(n)), n)
    start = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
    least = lowest[first_seed[doc] + start]
    opens = np.ones(len(doc), dtype=bool)
    opens[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(opens)
    count = np.diff(np.append(at, len(doc)))
    word = words.first[doc[at]] + start[at]
    total, down = _prefix(words.hashes)
    content = mix((total[word + count + SPAN - 1] - total[word]) * down[word] + count.astype(np.uint64))
    return Runs(doc[at], start[at], count, least[at], content, word)


def _claims(content: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """One key for a run and the document that holds it; `_claim` is the same in Spark."""
    return content.view(np.int64) ^ (doc_id << 24) ^ doc_id


def _claim(content: str, doc_id: str) -> F.Column:
    return F.col(content).bitwiseXOR(F.shiftleft(doc_id, 24)).bitwiseXOR(F.col(doc_id))


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def all_runs(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_batches(batch.column(1), lower=False):
                if runs := window_runs(words):
                    yield pa.RecordBatch.from_arrays(
                        [_signed(runs.minimiser), _signed(runs.content), batch.column(0)[words.rows].take(pa.array(runs.doc)), pa.array(runs.start.astype(np.int32)), pa.array(runs.count.astype(np.int32))],
                        ["minimiser", "content", "doc_id", "start", "count"],
                    )

    return docs.mapInArrow(scan, "minimiser long, content long, doc_id long, start int, count int")


def packed_runs(docs: DataFrame, wanted: bytes) -> DataFrame:
    """The runs whose claim is in the bitmap, with the hashes of their words packed into one string."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(shared.value, dtype=np.uint8)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for words in word_batches(batch.column(1), lower=False):
                if not (runs := window_runs(words)):
                    continue
                own = ids[words.rows][runs.doc]
                at = np.flatnonzero(maybe_in(bitmap, _claims(runs.content, own)))
                packed = [words.hashes[w : w + n + SPAN - 1].tobytes() for w, n in zip(runs.word[at].tolist(), runs.count[at].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [_signed(runs.minimiser[at]), pa.array(own[at]), pa.array(runs.start[at].astype(np.int32)), pa.array(packed, pa.binary())],
                    ["minimiser", "doc_id", "start", "words"],
                )

    return docs.mapInArrow(scan, "minimiser long, doc_id long, start int, words binary")


def repeated_windows(packed: DataFrame) -> DataFrame:
    """Runs of windows that a document with a smaller doc_id has as well: doc_id, start, count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come by minimiser and doc_id, so the first of equal windows is in the smallest doc_id.
        # What a minimiser's earlier batches held is carried along as one hash for each distinct window.
        before, known, owner = None, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for batch in batches:
            for part in (batch.slice(at, 2000) for at in range(0, batch.num_rows, 2000)):
                minimiser, docs, start = (part.column(k).to_numpy() for k in (0, 1, 2))
                strings = [x.as_py() for x in part.column(3)]
                sizes = np.array([len(s) // 8 for s in strings])
                total, down = _prefix(np.frombuffer(b"".join(strings), dtype=np.uint64))
                n = sizes - SPAN + 1
                row = np.repeat(np.arange(len(n)), n)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                word = (np.cumsum(sizes) - sizes)[row] + nth
                window = mix((total[word + SPAN] - total[word]) * down[word]) ^ mix(minimiser.view(np.uint64))[row]
                if before != minimiser[0]:
                    known, owner = known[:0], owner[:0]
                keys, holders = np.concatenate([known, window]), np.concatenate([owner, docs[row]])
                distinct, first, same = np.unique(keys, return_index=True, return_inverse=True)
                repeated = holders[first][same][len(known) :] < docs[row]
                before = minimiser[-1]
                last = np.concatenate([np.full(len(known), minimiser[0]), minimiser[row]])[first] == before
                known, owner = distinct[last], holders[first][last]
                opens = repeated.copy()
                opens[1:] &= ~repeated[:-1] | (row[1:] != row[:-1])
                closes = repeated.copy()
                closes[:-1] &= ~repeated[1:] | (row[1:] != row[:-1])
                a, b = np.flatnonzero(opens), np.flatnonzero(closes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[row[a]]), pa.array((start[row[a]] + nth[a]).astype(np.int32)), pa.array((b - a + 1).astype(np.int32))],
                    ["doc_id", "start", "count"],
                )

    return packed.repartition("minimiser").sortWithinPartitions("minimiser", "doc_id").mapInArrow(count, "doc_id long, start int, count int")


def remove_passages(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text (the words that stay, one blank between them), n_words, n_removed.

    A word goes when a window of 50 words around it also starts in a document
    with a smaller doc_id.  Repeats within one document stay.  Words compare
    by their exact bytes.  A null or blank text has no words and comes back
    empty.  doc_id should be unique and not null; other columns are ignored.

    Of equal runs only the one in the smallest doc_id is sent to its bucket,
    and only if another run shares its minimiser: every later holder of an
    equal run loses all of it anyway.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    runs = stash(all_runs(docs))
    distinct = stash(runs.groupBy("minimiser", "content").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")))
    several = distinct.groupBy("minimiser").count().where("count > 1")
    rivals = flag_maybe(distinct, F.col("minimiser"), stash(key_filter(several, "minimiser")), "several").where("several")
    wanted = filter_bytes(key_filter(rivals.select(_claim("content", "first_id").alias("claim")), "claim"))
    within = repeated_windows(packed_runs(docs, wanted))

    held = distinct.where("first_id < last_id").select("minimiser", "content", "first_id")
    likely = flag_maybe(runs, F.col("content"), stash(key_filter(held, "content")), "held").where("held")
    whole = likely.join(held, ["minimiser", "content"]).where("first_id < doc_id").select("doc_id", "start", "count")

    spans = stash(whole.union(within).groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("spans")))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, found in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
                words = (text.as_py() or b"").split()
                total.append(len(words))
                if found.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    start, count = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count + SPAN - 1, -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"],
            )

    return attach(docs, spans).mapInArrow(clean, "doc_id long, text string, n_words long, n_removed long")
