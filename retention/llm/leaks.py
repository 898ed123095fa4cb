"""Find benchmark items in a corpus, also when their numbers, names and units were replaced."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.words import WordBatch, hash_words, shingles, word_batches

WINDOW = 5
#: Share of an item's windows that a document must hold.
COVERAGE = 0.75
#: Words of a window that must not be placeholders.
MIN_LITERALS = 3
#: The same where words that open a sentence are taken for names.
MIN_LITERALS_NAMED = 2
#: Benchmark items that are sent to the executors at once; more are searched in several blocks.
ITEMS_PER_BLOCK = 50_000

UNITS = (
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
    "mg g kg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons ml l liter liters litre litres gallon gallons "
    "s sec min h hr second seconds minute minutes hour hours day days week weeks month months year years "
    "usd eur gbp dollar dollars cent cents euro euros percent mph kmh w kw v kb mb gb tb"
).split()

_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (11, 12, 13))
_MARKS = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}"))
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_STOP = np.isin(np.arange(256), list(b".!?:"))


def _unit_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(UNITS).encode(), dtype=np.uint8)
    return np.sort(hash_words(data, np.array([0, len(data)]), slice(0, 1)).hashes)


_UNITS = _unit_hashes()


def templates(words: WordBatch) -> tuple[WordBatch, WordBatch, np.ndarray]:
    """The words with typed placeholders for numbers, units and names, in two forms, and each word's own hash.

    Marks around a word are left out.  A name is a capitalised word.  One that
    opens a sentence or a line may be a name or not: it stays in the first
    form and has a placeholder in the second.
    """
    start, end = words.start.copy(), words.end.copy()
    for _ in range(3):
        end -= _MARKS[words.data[end - 1]] & (end - start > 1)
        start += _MARKS[words.data[start]] & (end - start > 1)
    own = words.span_hashes(start, end)
    digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
    first = words.raw[start]
    second = words.raw[np.minimum(start + 1, len(words.raw) - 1)]
    capital = ((first >= 65) & (first <= 90)) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    follows = np.zeros(len(start), dtype=bool)
    follows[1:] = ~_STOP[words.raw[words.end[:-1] - 1]] & (words.raw[words.start[1:] - 1] != 10)
    opening = words.first[:-1]
    follows[opening[opening < len(start)]] = False
    unit, number = np.isin(own, _UNITS), digits[end] > digits[start]
    forms = []
    for name in (capital & follows, capital):
        out = own.copy()
        out[name], out[unit], out[number] = _NAME, _UNIT, _NUMBER
        forms.append(replace(words, hashes=out))
    return *forms, own


@dataclass
class ItemIndex:
    """Template windows of a block of benchmark items, sorted by hash."""

    windows: np.ndarray
    item: np.ndarray
    place: np.ndarray
    item_ids: np.ndarray
    n_windows: np.ndarray
    tokens: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        windows, item, place, tokens, values = [], [], [], [], []
        n_windows = np.zeros(len(items), dtype=np.int64)
        for words in word_batches(pa.array([t for _, t in items], pa.string())):
            typed, named, own = templates(words)
            hashes, first = shingles(typed, WINDOW)
            named_hashes, _ = shingles(named, WINDOW)
            for k, row in enumerate(range(words.rows.start, words.rows.stop)):
                t = typed.hashes[words.first[k] : words.first[k + 1]]
                u = named.hashes[words.first[k] : words.first[k + 1]]
                tokens.append(t)
                values.append(own[words.first[k] : words.first[k + 1]])
                for at in range(len(t) - WINDOW + 1):
                    if (t[at : at + WINDOW] > _UNIT).sum() >= MIN_LITERALS:
                        n_windows[row] += 1
                        forms = {hashes[first[k] + at]}
                        if (u[at : at + WINDOW] > _UNIT).sum() >= MIN_LITERALS_NAMED:
                            forms.add(named_hashes[first[k] + at])
                        windows += forms
                        item += [row] * len(forms)
                        place += [at] * len(forms)
        order = np.argsort(np.array(windows, dtype=np.uint64), kind="stable")
        owner = np.array(item, dtype=np.int64)
        return cls(
            np.array(windows, dtype=np.uint64)[order], owner[order], np.array(place, dtype=np.int64)[order],
            np.array([i for i, _ in items], dtype=np.int64), n_windows, tokens, values,
        )

    def search(self, words: WordBatch) -> Iterator[tuple[int, int, int, int, int]]:
        """Document (as a row of the batch), item, matched windows, placeholders seen, and how many had another value."""
        typed, named, own = templates(words)
        hashes, first = shingles(typed, WINDOW)
        named_hashes, _ = shingles(named, WINDOW)
        other = np.flatnonzero(named_hashes != hashes)
        start = np.append(np.arange(len(hashes)), other)
        hashes = np.append(hashes, named_hashes[other])
        low = np.searchsorted(self.windows, hashes)
        hit = np.flatnonzero(self.windows[np.minimum(low, len(self.windows) - 1)] == hashes)
        if not len(hit):
            return
        low, many = low[hit], np.searchsorted(self.windows, hashes[hit], side="right") - low[hit]
        start = start[hit]
        doc = np.searchsorted(first, start, side="right") - 1
        entry = np.repeat(low - (np.cumsum(many) - many), many) + np.arange(many.sum())
        word = np.repeat(words.first[doc] + start - first[doc], many)
        pair = np.repeat(doc, many) * len(self.item_ids) + self.item[entry]
        order = np.argsort(pair, kind="stable")
        sorted_pair, entry, word = pair[order], entry[order], word[order]
        seen = np.unique(np.stack([sorted_pair, self.place[entry]]), axis=1)[0]
        pairs, found = np.unique(seen, return_counts=True)
        for p, n in zip(pairs.tolist(), found.tolist()):
            d, i = divmod(p, len(self.item_ids))
            if n < COVERAGE * self.n_windows[i]:
                continue
            mine = slice(*np.searchsorted(sorted_pair, [p, p + 1]))
            # The item must stand in one place, and the document may hold it several times, each time with other values.
            places = self._occurrences(i, self.place[entry[mine]], word[mine], own)
            whole = [(m, s) for m, s in places if _consistent(s)]
            if whole:
                n, slots = max(whole, key=lambda x: (x[0], -sum(a != b for a, b in x[1])))
                yield words.rows.start + d, i, n, len(slots), sum(a != b for a, b in slots)

    def _slots(self, item: int, places: np.ndarray, found: np.ndarray, own: np.ndarray) -> set[tuple[int, int]]:
        """Values of the item's placeholders with those at the same places of the document."""
        slots = set()
        for at, w in zip(places.tolist(), found.tolist()):
            for k in range(WINDOW):
                if self.tokens[item][at + k] <= _UNIT or self.values[item][at + k] != own[w + k]:
                    slots.add((int(self.values[item][at + k]), int(own[w + k])))
        return slots

    def _occurrences(self, item: int, places: np.ndarray, found: np.ndarray, own: np.ndarray) -> Iterator[tuple[int, set[tuple[int, int]]]]:
        """Matched windows and slots of each stretch of the document, at most a third longer than the item, that has enough of its windows."""
        order = np.argsort(found, kind="stable")
        places, found = places[order], found[order]
        needed, length = COVERAGE * self.n_windows[item], int(len(self.tokens[item]) / COVERAGE)
        ends = np.searchsorted(found, found + length, side="left")
        starts = np.flatnonzero(ends - np.arange(len(found)) >= needed)
        last = -1
        for start in starts.tolist():
            # Stretches that begin at the same word are the same one.
            if found[start] == last:
                continue
            last = found[start]
            near = slice(start, ends[start])
            offset = np.median(found[near] - places[near])
            closest = np.argsort(np.abs(found[near] - places[near] - offset), kind="stable")
            at, first = np.unique(places[near][closest], return_index=True)
            if len(at) >= needed:
                yield len(at), self._slots(item, at, found[near][closest][first], own)


def _consistent(slots: set[tuple[int, int]]) -> bool:
    """Whether one value of the item has mostly become the same value in the document."""
    return len({a for a, _ in slots}) >= COVERAGE * len(slots)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds: doc_id, item_id, n_windows, n_matched, n_slots, n_changed.

    Texts are compared by windows of five words, without regard to the case
    of A to Z and with placeholders for numbers, names and units.  A document
    holds an item if it has three quarters of the item's windows and its
    placeholders were filled consistently, both within one stretch of text at
    most a third longer than the item.  Items with fewer than five words, or
    with little but placeholders, are too common to be searched; null and
    empty texts hold nothing.  Texts are read where they lie; only the
    benchmark travels, in blocks of bounded size.
    """
    spark = docs.sparkSession
    rows = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long"), "text").toLocalIterator()
    found = [spark.createDataFrame([], LEAKS)]
    while block := [(r["item_id"], r["text"]) for r in islice(rows, ITEMS_PER_BLOCK)]:
        found.append(_search(docs, ItemIndex.build(block)))
    return reduce(DataFrame.union, found[1:] or found)


LEAKS = "doc_id long, item_id long, n_windows long, n_matched long, n_slots long, n_changed long"


def _search(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            out = []
            if len(own.windows):
                ids = batch.column(0).to_pylist()
                for words in word_batches(batch.column(1)):
                    if len(words.start):
                        out += [(ids[d], int(own.item_ids[i]), int(own.n_windows[i]), n, slots, new) for d, i, n, slots, new in own.search(words)]
            columns = list(zip(*out)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "n_windows", "n_matched", "n_slots", "n_changed"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, LEAKS)
