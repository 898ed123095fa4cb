"""Compresses vectors to one byte per part: each part is replaced by the number of its nearest codebook entry.

The parts of each position are sorted along a Hilbert curve and kept in flat
blocks with the box that holds them and their sum.  In every round, distances
from the entries to a block's box leave out entries that are nearest to none
of its parts; a block with one entry left is settled by its sum alone.  All
arithmetic is on integers, so codebooks don't depend on how rows are dealt.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention.llm.shared import stash
from retention.llm.vectors import as_lists, as_matrix, integer_vectors, widest

#: Equal consecutive parts of a vector, entries of a codebook, and rounds of refinement.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Parts in one flat block.
PER_BLOCK = 64
_BLOCKS = "part int, rows array<long>, x array<int>, low array<int>, high array<int>, total array<long>"


def hilbert_places(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along the Hilbert curve of points with coordinates of `bits` bits, whose bits together fit into 63."""
    x, one = points.T.astype(np.int64), np.int64(1)
    for b in range(bits - 1, 0, -1):  # undo the turns of the curve from its largest squares to the smallest
        low = (one << b) - 1
        for i in range(len(x)):
            turned = (x[i] >> b) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> b) & 1 == 1, (one << b) - 1, 0)
    x ^= flip
    place = np.zeros(len(points), dtype=np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = (place << 1) | ((axis >> b) & 1)
    return place


def flat_blocks(numbered: DataFrame, width: int) -> DataFrame:
    """The parts of all vectors (row, x) in blocks of 64 along the Hilbert curve of their position."""
    size = width // PARTS
    axes = min(size, 63)  # of longer parts, the first 63 coordinates give the order
    bits = min(10, 63 // axes)
    low, high = numbered.agg(F.min(F.array_min("x")), F.max(F.array_max("x"))).first()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = as_matrix(batch.column("x"), width)
            for p in range(PARTS):
                own = x[:, p * size : (p + 1) * size]
                cells = (own[:, :axes] - low) * (1 << bits) // (high - low + 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), p), pa.int32()), pa.array(hilbert_places(cells, bits)), batch.column("row"), as_lists(own, pa.int32())],
                    ["part", "place", "row", "x"],
                )

    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, x, rows = batch.column("part").to_numpy(), as_matrix(batch.column("x"), size), batch.column("row").to_numpy()
            if not len(part):
                continue
            edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
            cuts = np.concatenate([*(np.arange(a, b, PER_BLOCK) for a, b in zip(edges, edges[1:])), edges[-1:]])
            starts = cuts[:-1]
            lists = lambda size, values, kind: pa.ListArray.from_arrays(pa.array(cuts * size, pa.int32()), pa.array(values, kind))
            yield pa.RecordBatch.from_arrays(
                [pa.array(part[starts]), lists(1, rows, pa.int64()), lists(size, x.ravel(), pa.int32()),
                 as_lists(np.minimum.reduceat(x, starts), pa.int32()), as_lists(np.maximum.reduceat(x, starts), pa.int32()),
                 as_lists(np.add.reduceat(x, starts), pa.int64())],
                ["part", "rows", "x", "low", "high", "total"],
            )

    placed = numbered.select("row", "x").mapInArrow(place, "part int, place long, row long, x array<int>")
    return stash(placed.repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row").mapInArrow(block, _BLOCKS))


def shortlist(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """The entries that may be nearest to a point of the box: none is farther from all of it than another is at most."""
    near = np.maximum(np.maximum(low - book, book - high), 0)
    far = np.maximum(np.abs(book - low), np.abs(book - high))
    return np.flatnonzero((near * near).sum(axis=1) <= (far * far).sum(axis=1).min())


def nearest(x: np.ndarray, book: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the nearest of the listed entries (ties: the lowest number) and its squared distance."""
    own = book[entries].astype(np.float64)  # products of these integers are exact in doubles, and much faster
    distance = (own * own).sum(axis=1) - 2 * (x.astype(np.float64) @ own.T)
    at = distance.argmin(axis=1)
    chosen = entries[at]
    return chosen, ((x - book[chosen]) ** 2).sum(axis=1)


def _sums(blocks: DataFrame, books: np.ndarray) -> list:
    """Count and sum of the parts nearest to each entry: (part, entry, n, s0, s1, ...), one row per entry in use."""
    size = books.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            low, high, whole = (as_matrix(batch.column(c), size) for c in ("low", "high", "total"))
            for i, (p, rows, x) in enumerate(zip(batch.column("part").to_pylist(), batch.column("rows"), batch.column("x"))):
                entries = shortlist(low[i], high[i], books[p])
                if len(entries) == 1:
                    count[p, entries[0]] += len(rows)
                    total[p, entries[0]] += whole[i]
                    continue
                own = np.asarray(x.values, dtype=np.int64).reshape(-1, size)
                chosen, _ = nearest(own, books[p], entries)
                np.add.at(count[p], chosen, 1)
                np.add.at(total[p], chosen, own)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(count[part, entry]), as_lists(total[part, entry], pa.int64())],
            ["part", "entry", "n", "total"],
        )

    found = blocks.mapInArrow(assign, "part int, entry int, n long, total array<long>")
    return found.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(size))).collect()


def compress(vectors: DataFrame, scale: int, column: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors and the codebooks (part, entry, place in the part) they refer to.

    Columns: vec_id, label, codes (array of the entry number per part), error
    (squared distance to what the codes stand for, in units of 1 / scale).

    Components count as floor(scale * component).  Codebooks start as the
    parts of the 256 smallest vec_ids (of equal ids, the smaller vector first;
    fewer vectors give fewer entries) and are refined for four rounds; an
    entry that no part is nearest to stays.  Null vectors and those with null,
    NaN or infinite components are left out.  Vectors shorter than the
    longest, or than a multiple of four, count as filled up with zeros.
    Repeated rows are coded one by one; without rows the result is empty.
    """
    width = widest(vectors, column)[1]
    width += -width % PARTS
    whole = integer_vectors(vectors.withColumn("_label", F.col(label)), scale, width, column, ("_label",))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 40
        for batch in batches:
            yield batch.append_column("row", pa.array(np.arange(following, following + batch.num_rows)))
            following += batch.num_rows

    kind = dict(whole.dtypes)["_label"]
    numbered = stash(whole.mapInArrow(number, f"vec_id long, _label {kind}, x array<int>, row long"))
    first = numbered.orderBy("vec_id", "x").limit(ENTRIES).select("x").collect()
    books = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, PARTS, width // PARTS).transpose(1, 0, 2).copy()
    if not len(first):
        return numbered.select("vec_id", F.col("_label").alias("label"), F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), books
    blocks = flat_blocks(numbered, width)
    for _ in range(ROUNDS):
        for part, entry, n, *total in _sums(blocks, books):
            books[part, entry] = np.array(total) // n

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = width // PARTS
        for batch in batches:
            low, high = (as_matrix(batch.column(c), size) for c in ("low", "high"))
            for i, (p, rows, x) in enumerate(zip(batch.column("part").to_pylist(), batch.column("rows"), batch.column("x"))):
                own = np.asarray(x.values, dtype=np.int64).reshape(-1, size)
                chosen, error = nearest(own, books[p], shortlist(low[i], high[i], books[p]))
                yield pa.RecordBatch.from_arrays(
                    [rows.values, pa.array(np.full(len(own), p), pa.int32()), pa.array(chosen, pa.int32()), pa.array(error)], ["row", "part", "entry", "error"]
                )

    coded = blocks.mapInArrow(code, "row long, part int, entry int, error long").groupBy("row").agg(
        F.array(*(F.max(F.when(F.col("part") == p, F.col("entry"))) for p in range(PARTS))).alias("codes"), F.sum("error").alias("error")
    )
    found = numbered.select("row", "vec_id", F.col("_label").alias("label")).join(coded, "row")
    return found.select("vec_id", "label", "codes", "error"), books


cloudpickle.register_pickle_by_value(sys.modules[__name__])
