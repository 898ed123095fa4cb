"""Toxicity scores from a weighted lexicon that is learned from labelled texts and matched by Aho-Corasick."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import labelled_sample

#: Letters of other scripts that look like Latin ones, and digits and signs that stand in for letters.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ԁ": "d", "ո": "n", "ᴏ": "o",
    "α": "a", "ο": "o", "ι": "i", "ν": "v", "ρ": "p", "τ": "t", "υ": "u", "ı": "i", "ł": "l",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "!": "i",
}
#: Harmless phrases around words that are insults elsewhere; hits inside them don't count.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "dummy text", "killer whale")
MIN_PREFIX, MAX_PREFIX = 4, 12


def _folding() -> dict[int, str]:
    table = {i: " " for i in range(128) if not chr(i).isalnum()}
    table |= {0xFF01 + i: chr(33 + i).lower() for i in range(94)}
    table |= {i: None for i in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}
    return table | {ord(k): v for k, v in LOOKALIKES.items()}


_FOLD = _folding()


def fold(text: str) -> str:
    """Lower case, lookalikes undone, other signs as blanks, and one blank before and after."""
    return f" {text.lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Word beginnings with their weights, and how a text's hits turn into a probability."""

    weights: dict[str, float]
    model: np.ndarray
    exceptions: tuple[str, ...] = EXCEPTIONS
    _automaton: object = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def automaton(self):
        import ahocorasick

        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for word, weight in self.weights.items():
                self._automaton.add_word(f" {word}", (len(word), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase}", (len(phrase), None))
            self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str) -> tuple[float, float, float]:
        """Total weight of the hits, the same per 100 words, and the number of hits, all on a log scale.

        Of several beginnings of one word, the heaviest counts.
        """
        folded = fold(text)
        hits: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        if self.weights or self.exceptions:
            for end, (size, weight) in self.automaton().iter(folded):
                start = end - size + 1
                if weight is None:
                    excused.append((start, end))
                elif weight > hits.get(start, 0):
                    hits[start] = weight
        if not hits:
            return 0.0, 0.0, 0.0
        for start, end in excused:
            for at in [at for at in hits if start <= at <= end]:
                del hits[at]
        total, words = sum(hits.values()), len(folded.split()) or 1
        return float(np.log1p(total)), float(np.log1p(100 * total / words)), float(np.log1p(len(hits)))

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.model[1:] + self.model[0], -30, 30)))


def _beginnings(text: str) -> set[str]:
    out = set()
    for word in set(fold(text).split()):
        out.update(word[:n] for n in range(MIN_PREFIX, min(len(word), MAX_PREFIX) + 1))
    return out


def learn_weights(texts: list[str], labels: list[int], min_odds: float = 1.6, min_share: float = 0.004) -> dict[str, float]:
    """Log odds of word beginnings that toxic texts have far more often; a longer one stays only if it says more than its own start."""
    with_it: tuple[Counter, Counter] = (Counter(), Counter())
    for text, label in zip(texts, labels):
        with_it[label].update(_beginnings(text))
    toxic = sum(labels)
    clean = len(labels) - toxic
    least = max(4, min_share * toxic)
    odds = {
        w: float(np.log((n + 0.5) / (toxic + 1)) - np.log((with_it[0][w] + 0.5) / (clean + 1)))
        for w, n in with_it[1].items()
        if n >= least
    }
    kept: dict[str, float] = {}
    for word in sorted(odds, key=len):
        shorter = max((kept[word[:n]] for n in range(MIN_PREFIX, len(word)) if word[:n] in kept), default=0.0)
        if odds[word] >= min_odds and odds[word] > shorter + 0.5:
            kept[word] = odds[word]
    return kept


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.05) -> np.ndarray:
    """Weighted logistic regression by Newton's method; the intercept comes first."""
    x = np.column_stack([np.ones(len(x)), x])
    b = np.zeros(x.shape[1])
    ridge = np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ b)
        b += step
        if np.abs(step).max() < 1e-6:
            break
    return b


def learn_lexicon(texts: list[str], labels: list[int], toxic_rate: float | None = None) -> Lexicon:
    """Weights from two thirds of the texts, the score's scale from the others.

    `toxic_rate` is the share of toxic texts in the corpus, for samples that
    hold more of them.  Without texts of both kinds every score is 0.5 or the rate.
    """
    y = np.array(labels, dtype=float)
    rate = float(y.mean()) if toxic_rate is None and len(y) else (toxic_rate or 0.5)
    held = np.arange(len(y)) % 3 == 0
    if len(np.unique(y[held])) < 2 or len(np.unique(y[~held])) < 2:
        rate = min(max(rate, 1e-3), 1 - 1e-3)
        return Lexicon({}, np.array([np.log(rate / (1 - rate)), 0.0, 0.0, 0.0]))
    lexicon = Lexicon(learn_weights([t for t, h in zip(texts, held) if not h], [v for v, h in zip(labels, held) if not h]), np.zeros(4))
    x = np.array([lexicon.features(t) for t, h in zip(texts, held) if h])
    own = y[held]
    lexicon.model = _fit(x, own, np.where(own == 1, rate / own.mean(), (1 - rate) / (1 - own.mean())))
    return lexicon


def learn_from_corpus(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> Lexicon:
    """Learn from about `per_label` whole texts of each label; that many go to the driver."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().toLocalIterator()}
    sample = labelled_sample(marked, "toxic", per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id").collect()
    return learn_lexicon([r["text"] or "" for r in rows], [r["toxic"] for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per document: doc_id and score from 0 to 1, over the whole text; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            x = np.array([own.features(t.as_py() or "") for t in batch.column(1)]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.score(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(score, "doc_id long, score double")
