"""Encoders fitted on training users only: vocabularies, ordinal codes and imputation.

Vocabularies are computed with ``groupBy().count()`` and applied by join,
so they never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import config
from retention.functions.parsing import unknown_if_null

ID = config.ID_COL


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), unknown_if_null(c).alias("level")) for c in columns])
    return df.select(F.explode(cells).alias("_c")).select("_c.*")


def one_hot_vocabulary(train: DataFrame, columns: Sequence[str], min_count: int = 5) -> DataFrame:
    """Levels per column among training rows; levels seen fewer than ``min_count`` times are pooled."""
    counts = _long(train, columns).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("train_count"))
    return counts.withColumn("pooled", F.col("train_count") < F.lit(min_count))


def ordinal_levels(train: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct training levels per column, indexed from 0 in code-point order."""
    levels = _long(train, columns).distinct()
    return levels.withColumn("code", (F.row_number().over(Window.partitionBy("feature").orderBy("level")) - 1).cast("int"))


def ordinal_encode(df: DataFrame, levels: DataFrame, column: str, out: str, missing_row: str | None = None) -> DataFrame:
    """Index of each row's level among the training levels; unseen levels (and rows flagged missing) get -1."""
    lv = levels.where(F.col("feature") == column).select(F.col("level").alias("_level"), "code")
    keyed = df.withColumn("_level", unknown_if_null(column))
    joined = keyed.join(lv, "_level", "left")
    code = F.coalesce(F.col("code"), F.lit(-1))
    if missing_row is not None:
        code = F.when(F.col(missing_row), F.lit(-1)).otherwise(code)
    return joined.withColumn(out, code.cast("int")).drop("_level", "code")


def fit_impute(train: DataFrame, numeric: Sequence[str], text: Sequence[str]) -> dict:
    """Training medians of numbers and training modes of text (one aggregate; values reach the driver)."""
    aggs = [F.median(c).alias(c) for c in numeric] + [F.mode(c, deterministic=True).alias(c) for c in text]
    if not aggs:
        return {}
    row = train.agg(*aggs).collect()[0].asDict()
    return row
