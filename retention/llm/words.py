"""Word and shingle hashes of whole texts, computed for many documents at a time in numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  A hash depends on the word's bytes only, so it is
the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text handled at once; numpy needs about fifty times as much memory for its temporary arrays.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class WordBatch:
    """Words of several documents: document d has words first[d] to first[d + 1]."""

    rows: slice
    raw: np.ndarray
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    total: np.ndarray
    down: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans of the batch, equal for equal bytes."""
        return mix((self.total[end] - self.total[start]) * self.down[start])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n > len(_UP):
        size = 1 << int(n - 1).bit_length()
        if size > 4 * CHUNK_BYTES:
            return _powers(_BASE, n), _powers(_INVERSE, n)
        _UP, _DOWN = _powers(_BASE, size), _powers(_INVERSE, size)
    return _UP, _DOWN


def hash_words(data: np.ndarray, bounds: np.ndarray, rows: slice, lower: bool = True) -> WordBatch:
    """Words of the texts that lie one after another in `data`, text d at bounds[d] to bounds[d + 1]."""
    raw = data
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    cuts = bounds[1:-1]
    cuts = cuts[cuts < len(data)]
    opens[cuts] = inside[cuts]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    ends = cuts[cuts > 0] - 1
    closes[ends] = inside[ends]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    up, down = _power_tables(len(data) + 1)
    total = np.empty(len(data) + 1, dtype=np.uint64)
    total[0] = 0
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start])
    return WordBatch(rows, raw, data, start, end, hashes, np.searchsorted(start, bounds), total, down)


def word_batches(texts: pa.Array, lower: bool = True) -> Iterator[WordBatch]:
    """Words of an Arrow column of texts, about CHUNK_BYTES of text at a time; a null has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + CHUNK_BYTES, side="right")) - 1)
        to = min(to, len(texts))
        yield hash_words(data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at], slice(at, to), lower)
        at = to


def shingles(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `size` consecutive words, and each document's first index in them.

    A document with fewer words has its whole sequence as its only shingle;
    one without words has none.
    """
    counts = words.counts()
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(words.first[:-1] - first[:-1], n) + np.arange(first[-1])
    hashes = np.append(words.hashes, np.zeros(size, dtype=np.uint64))
    short = np.repeat(np.where(counts < size, counts, size), n)
    out = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        word = hashes[at + k]
        word[short <= k] = 0
        out = out * _BASE + word
    return mix(out), first


def distinct_shingles(words: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """As `shingles`, each document's hashes sorted and without repeats."""
    hashes, first = shingles(words, size)
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    keep = np.ones(len(hashes), dtype=bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[keep], np.searchsorted(doc[keep], np.arange(len(first)))
