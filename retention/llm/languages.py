"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import labelled_sample

WINDOW = 256
FILTERS = 10
WIDTHS = (2, 3, 4)
CLASSES = 64
UNKNOWN = "und"
#: Windows of a labelled text that training reads.
TRAINING_WINDOWS = 8
#: Windows scored at once.
BATCH = 2048


def _byte_classes() -> np.ndarray:
    """Letters a to z regardless of case, one class for each pair of bytes beyond ASCII, and one for all else."""
    out = np.zeros(256, dtype=np.uint8)
    out[97:123] = out[65:91] = np.arange(1, 27)
    out[128:192] = 27 + (np.arange(64) & 31)
    out[192:] = 59
    return out


_CLASS = _byte_classes()


@dataclass
class ByteNetwork:
    """filters[w] is a (w, CLASSES, FILTERS) array; `dense` maps the pooled responses to languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Softmax outputs for rows of byte classes.  A filter's response to two neighbouring bytes is looked up at once."""
        pairs = codes[:, :-1].astype(np.int32) * CLASSES + codes[:, 1:]
        n = codes.shape[1] - max(WIDTHS) + 1
        pooled = []
        for width in WIDTHS:
            w = self.filters[width]
            total = None
            for k in range(0, width - 1, 2):
                table = (w[k][:, None, :] + w[k + 1][None, :, :]).reshape(-1, FILTERS)
                part = table[pairs[:, k : k + n]]
                total = part if total is None else total + part
            if width % 2:
                total = total + w[width - 1][codes[:, width - 1 : width - 1 + n]]
            pooled.append(total.max(axis=1))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.bias, 0)
        return _softmax(hidden @ self.dense + self.dense_bias)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def windows(text: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW byte classes; the last row is filled up with blanks."""
    n = max(1, -(-len(text) // WINDOW))
    out = np.zeros(n * WINDOW, dtype=np.uint8)
    out[: len(text)] = _CLASS[np.frombuffer(text, dtype=np.uint8)]
    return out.reshape(n, WINDOW)


def excerpt(text: bytes, n: int = TRAINING_WINDOWS) -> bytes:
    """At most `n` windows of a text, spread evenly over all of it."""
    total = -(-len(text) // WINDOW)
    if total <= n:
        return text
    return b"".join(text[k * WINDOW : (k + 1) * WINDOW] for k in np.linspace(0, total - 1, n).round().astype(int).tolist())


def train(texts: list[str | bytes], labels: list[str], steps: int = 700, batch: int = 64, rate: float = 0.01, seed: int = 11) -> ByteNetwork:
    """Fit the network with Adam on windows of the texts; max pooling sends each gradient to one place of a window."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    rows, own = [], []
    for text, label in zip(texts, labels):
        w = windows(excerpt(text.encode() if isinstance(text, str) else text))
        rows.append(w)
        own += [languages.index(label)] * len(w)
    codes, y = np.concatenate(rows), np.array(own)
    by_language = [np.flatnonzero(y == k) for k in range(len(languages))]
    p = {w: rng.normal(0, 0.1, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS}
    p |= {"bias": np.zeros(len(WIDTHS) * FILTERS, np.float32), "dense": rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32), "dense_bias": np.zeros(len(languages), np.float32)}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    n = WINDOW - max(WIDTHS) + 1
    for step in range(1, steps + 1):
        pick = np.array([rng.choice(by_language[rng.integers(len(languages))]) for _ in range(batch)])
        x = codes[pick]
        pooled, places = [], {}
        for w in WIDTHS:
            response = sum(p[w][k][x[:, k : k + n]] for k in range(w))
            places[w] = response.argmax(axis=1)
            pooled.append(np.take_along_axis(response, places[w][:, None, :], 1)[:, 0])
        before = np.concatenate(pooled, axis=1) + p["bias"]
        hidden = np.maximum(before, 0)
        error = _softmax(hidden @ p["dense"] + p["dense_bias"])
        error[np.arange(batch), y[pick]] -= 1
        error /= batch
        back = (error @ p["dense"].T) * (before > 0)
        grad = {"dense": hidden.T @ error, "dense_bias": error.sum(0), "bias": back.sum(0)}
        for i, w in enumerate(WIDTHS):
            g = np.zeros_like(p[w])
            own_back = back[:, i * FILTERS : (i + 1) * FILTERS]
            for k in range(w):
                byte = np.take_along_axis(x, places[w] + k, 1)
                np.add.at(g[k], (byte, np.arange(FILTERS)[None, :]), own_back)
            grad[w] = g
        for k, g in grad.items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            p[k] -= rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
    return ByteNetwork(languages, {w: p[w] for w in WIDTHS}, p["bias"], p["dense"], p["dense_bias"])


def train_on_corpus(labelled: DataFrame, per_language: int = 600) -> ByteNetwork | None:
    """Fit on about `per_language` texts of each value of `lang`; None when nothing is labelled.

    Tasks cut the texts down to a few windows from all over them, so what the
    driver gets is bounded by the number of texts, not by their length.
    """
    rows = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [excerpt(t.as_py()) for t in batch.column("text").cast(pa.large_binary())]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(texts, pa.binary())], ["lang", "text"])

    sample = labelled_sample(rows, "lang", per_language).select("lang", "text").mapInArrow(shorten, "lang string, text binary").collect()
    return train([bytes(r["text"]) for r in sample], [r["lang"] for r in sample]) if sample else None


def identify(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """Per document: doc_id, lang_pred, score.

    The score is the mean probability of the language over all windows of the
    whole text.  A text that is null or has no letter is `und` with score 0,
    and so is every text when there is no network.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            texts, letters = batch.column(1).cast(pa.large_binary()), batch.column(2).to_pylist()
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            pending, owner, held = [], [], 0

            def flush() -> None:
                nonlocal pending, owner, held
                if pending:
                    codes = np.concatenate(pending)
                    p = np.concatenate([net.probabilities(codes[i : i + BATCH]) for i in range(0, len(codes), BATCH)])
                    first = np.cumsum([0] + [len(c) for c in pending[:-1]])
                    mean = np.add.reduceat(p, first, axis=0) / np.array([[len(c)] for c in pending])
                    for row, m in zip(owner, mean):
                        names[row], scores[row] = net.languages[int(m.argmax())], min(1.0, float(m.max()))
                pending, owner, held = [], [], 0

            for row in np.flatnonzero([bool(x) and net is not None for x in letters]).tolist():
                pending.append(windows(texts[row].as_py()))
                owner.append(row)
                held += len(pending[-1])
                if held >= BATCH:
                    flush()
            flush()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text"), F.col("text").rlike(r"\p{L}").alias("letters"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")
