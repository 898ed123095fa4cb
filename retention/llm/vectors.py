"""Integer vectors: the common start of the jobs on embeddings, so that sums and distances are exact and repeatable."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Larger components are refused: sums of their products would no longer be exact.
LARGEST = 1 << 20


def scaled(column: pa.Array, scale: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list column whose entries are all there and finite, and floor(scale * entry) of them, filled up to `width` with zeros."""
    sizes = np.asarray(column.value_lengths().fill_null(-1))
    flat = np.asarray(column.flatten().cast(pa.float64()).fill_null(np.nan))
    inside = np.maximum(sizes, 0)
    ends = np.cumsum(inside)
    bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
    whole = (sizes >= 0) & (bad[ends] == bad[ends - inside])
    whole_entries = np.repeat(whole, inside)
    numbers = np.floor(flat[whole_entries] * scale)
    if numbers.size and np.abs(numbers).max() > LARGEST:
        raise ValueError(f"a component times {scale} exceeds {LARGEST}")
    kept = inside[whole]
    out = np.zeros((len(kept), width), dtype=np.int64)
    if numbers.size:
        out[np.repeat(np.arange(len(kept)), kept), np.arange(numbers.size) - np.repeat(np.cumsum(kept) - kept, kept)] = numbers
    return np.flatnonzero(whole), out


def as_lists(matrix: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """The rows of a matrix as an Arrow list column."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32) if matrix.size else np.zeros(len(matrix) + 1, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(matrix).ravel(), kind))


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column without nulls, all of one length, as a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.asarray(c.flatten(), dtype=np.int64).reshape(-1, width) for c in chunks]) if chunks else np.zeros((0, width), np.int64)


def widest(vectors: DataFrame, column: str) -> tuple[int, int]:
    """The number of rows and the length of the longest vector, 1 at least."""
    n, width = vectors.agg(F.count("*"), F.max(F.size(column))).first()
    return n, max(1, width or 1)


def integer_vectors(vectors: DataFrame, scale: float, width: int, column: str = "embedding", carry: tuple[str, ...] = ()) -> DataFrame:
    """Rows (vec_id, *carry, x): every component times `scale`, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left
    out.  Vectors shorter than `width` count as filled up with zeros.  A
    finite component beyond 2^20 after scaling raises ValueError.
    """
    kept = vectors.select(F.col("vec_id").cast("long"), *carry, column)
    types = dict(kept.dtypes)
    schema = ", ".join(["vec_id long", *(f"`{c}` {types[c]}" for c in carry), "x array<int>"])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = scaled(batch.column(batch.num_columns - 1), scale, width)
            own = [batch.column(i).take(pa.array(rows)) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*own, as_lists(x, pa.int32())], [*batch.schema.names[:-1], "x"])

    return kept.mapInArrow(convert, schema)


# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
