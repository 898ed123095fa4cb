"""Helpers that several text operators share: corpus reader, shared-folder tables and bounded membership filters."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retention.session import checkpoint_root, prepare

#: Bits of a membership filter: 8 MB, whatever the size of the corpus.
FILTER_BITS = 1 << 26
_BUCKET_BITS = 32768


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stash(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it back.

    Later steps then neither repeat the work nor depend on any single executor.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "corpus", uuid.uuid4().hex)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def key_filter(keys: DataFrame, key: str, bits: int = FILTER_BITS) -> DataFrame:
    """A bitmap of the 64-bit hashes in `key`: at most bits / 32768 rows of 4 KB each.

    A key that was put in is always found.  Others are found too as the
    bitmap fills, so use it only to leave out work, never to decide a result.
    """
    place = F.pmod(F.col(key), F.lit(bits)) + 1
    return (
        keys.where(F.col(key).isNotNull())
        .select(place.alias("_place"))
        .groupBy(F.expr("bitmap_bucket_number(_place)").alias("_bucket"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(_place))").alias("_bits"))
    )


def flag_maybe(df: DataFrame, key: Column, bitmap: DataFrame, name: str, bits: int = FILTER_BITS) -> DataFrame:
    """Add a boolean column: may the row's key be in the bitmap?  The bitmap is small enough to send to every executor."""
    place = F.pmod(key, F.lit(bits))
    # Names that columns of `df` won't have.
    bucket, at, held = "__filter_bucket", "__filter_at", "__filter_bits"
    bit = F.expr(f"shiftright(cast(conv(hex(substring({held}, cast({at} div 8 as int) + 1, 1)), 16, 10) as int), cast({at} % 8 as int)) & 1")
    return (
        df.withColumns({bucket: F.floor(place / _BUCKET_BITS) + 1, at: place % _BUCKET_BITS})
        .join(F.broadcast(bitmap.toDF(bucket, held)), bucket, "left")
        .withColumn(name, F.coalesce(bit == 1, F.lit(False)))
        .drop(bucket, at, held)
    )


def filter_bytes(bitmap: DataFrame, bits: int = FILTER_BITS) -> bytes:
    """The whole bitmap as bytes, for use inside tasks."""
    out = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), dtype=np.uint8)
    for row in bitmap.toLocalIterator():
        out[row["_bucket"] - 1] = np.frombuffer(row["_bits"], dtype=np.uint8)
    return out.tobytes()


def maybe_in(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which signed 64-bit keys may be in a bitmap from `filter_bytes`."""
    place = keys.astype(np.int64) % (len(bitmap) * 8)
    return (bitmap[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label value, picked by a hash of doc_id, so every run picks the same ones."""
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().toLocalIterator()}
    if not counts:
        return rows.limit(0)
    share = F.lit(0)
    for value, n in counts.items():
        share = F.when(F.col(label) == value, int(1_000_000 * min(1.0, per_label / n))).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) < share)


def attach(docs: DataFrame, details: DataFrame, key: str = "doc_id") -> DataFrame:
    """Left join of texts with details by `key`, moving only texts that may have any.

    All others stay where they are read, so the shuffle grows with the rows concerned.
    """
    hashed = F.xxhash64(key)
    flagged = flag_maybe(docs, hashed, stash(key_filter(details.select(hashed.alias("_key")), "_key")), "_maybe")
    moved = flagged.where("_maybe").drop("_maybe").join(details, key, "left")
    return moved.unionByName(flagged.where("not _maybe").drop("_maybe"), allowMissingColumns=True)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Arrow batches that are sorted by `key`, cut anew so that no group of equal keys is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if held and (last or held[-1].column(key)[-1].as_py() != keys[0]):
            if last:
                held.append(batch.slice(0, last))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        elif last:
            yield pa.Table.from_batches([batch.slice(0, last)]).combine_chunks()
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
