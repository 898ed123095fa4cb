"""Exact global ranks and running sums without a single-task window.

A window without ``partitionBy`` moves every row into one task.  Instead,
rows are cut into buckets by approximate quantiles of the sort key; each
bucket's total is summed, the offsets of earlier buckets are added from a
small table, and a window runs within each bucket only.  The result is
exact whatever the bounds are, as long as equal keys share a bucket.

Without groups, the bounds are on the whole sort key, tiebreaks included,
so many rows with one equal first key are still ranked by several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (null is a group of its own)."""
    if not keys:
        raise ValueError("join_on needs keys")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def _buckets(df: DataFrame) -> int:
    return max(8, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def _edges(df: DataFrame, key: Column, buckets: int) -> list[Row]:
    """Sort keys that cut the rows into about equal buckets, from the 50 rows per bucket with the smallest hashes."""
    sample = df.select(key.alias("_key")).orderBy(F.xxhash64("_key"), "_key").limit(50 * buckets)
    ordered = sample.agg(F.sort_array(F.collect_list("_key")).alias("keys")).first()["keys"]
    return [ordered[i * len(ordered) // buckets] for i in range(1, buckets)] if ordered else []


def _place_among(key: Column, edges: Sequence[Row]) -> Column:
    """How many edges are at or below the key, found by halving."""
    if not edges:
        return F.lit(0)
    middle = len(edges) // 2
    edge = F.struct(*[F.lit(v).alias(name) for name, v in edges[middle].asDict().items()])
    above = _place_among(key, edges[middle + 1 :]) + (middle + 1)
    return F.when(key >= edge, above).otherwise(_place_among(key, edges[:middle]))


def cumulative_before(
    df: DataFrame,
    key: str,
    tiebreak: Sequence[str] = (),
    weight: Column | None = None,
    group: Sequence[str] = (),
    out: str = "before",
    buckets: int | None = None,
) -> DataFrame:
    """Adds ``out`` = sum of ``weight`` (default 1) over rows ordered strictly before each row.

    Order is ``(key, *tiebreak)`` within each ``group``; ``key`` must be numeric.
    """
    n = buckets or _buckets(df)
    group = list(group)
    w = weight if weight is not None else F.lit(1).cast("long")
    work = df.withColumn("_w", w).withColumn("_k", F.col(key).cast("double"))
    probs = [i / n for i in range(1, n)]
    if group:
        bounds = work.groupBy(*group).agg(F.percentile_approx("_k", probs, 10000).alias("_bounds"))
        work = join_on(work, bounds, group, "left")
        bucket = F.size(F.filter(F.col("_bounds"), lambda b: b <= F.col("_k")))
    else:
        whole = F.struct(F.col("_k"), *[F.col(c) for c in tiebreak])
        bucket = _place_among(whole, _edges(work, whole, n))
    work = work.withColumn("_bucket", bucket)
    if group:
        work = work.drop("_bounds")
    totals = work.groupBy(*group, "_bucket").agg(F.sum("_w").alias("_total"))
    by_bucket = Window.partitionBy(*group).orderBy("_bucket") if group else Window.orderBy("_bucket")
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_total").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_total")
    inside = (
        Window.partitionBy(*group, "_bucket")
        .orderBy(F.col("_k"), *[F.col(c) for c in tiebreak])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        join_on(work, offsets, [*group, "_bucket"], "left")
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_w").over(inside), F.lit(0)))
        .drop("_w", "_k", "_bucket", "_offset")
    )


def global_rank(df: DataFrame, key: str, tiebreak: Sequence[str] = (), out: str = "rank") -> DataFrame:
    """0-based rank by ``(key, *tiebreak)``; the order must be total (unique keys)."""
    return cumulative_before(df, key, tiebreak, out=out)


def exact_median(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Exact median of non-null ``value`` per group (mean of the two middle values for an even count).

    Values are first counted per ``(group, value)``, so a group is held only
    as its distinct values, and those are ranked bucket by bucket.
    """
    group = list(group)
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    ranked = cumulative_before(counts, value, weight=F.col("_c"), group=group, out="_before")
    sizes = counts.groupBy(*group).agg(F.sum("_c").alias("_n"))
    ranked = join_on(ranked, sizes, group, "inner")
    lo = F.floor((F.col("_n") - 1) / 2)
    hi = F.floor(F.col("_n") / 2)

    def covers(pos: Column) -> Column:
        return (F.col("_before") <= pos) & (pos < F.col("_before") + F.col("_c"))

    return ranked.groupBy(*group).agg(
        ((F.max(F.when(covers(lo), F.col(value))) + F.max(F.when(covers(hi), F.col(value)))) / 2.0).alias("median")
    )
