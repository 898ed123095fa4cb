"""Model-free baselines: the majority class and seeded stratified draws."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import config

ID = config.ID_COL


def majority_class(train: DataFrame, label: str = config.LABEL_COL) -> DataFrame:
    """One row: the most frequent training label, ties to the alphabetically first."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min_by(F.col(label), F.struct(-F.col("n"), F.col(label))).alias("majority"))


def majority_baseline(train: DataFrame, evaluation: DataFrame, label: str = config.LABEL_COL) -> DataFrame:
    """Every evaluation user gets the majority training class (one value, found by one aggregate)."""
    maj = majority_class(train, label).collect()[0]["majority"]
    return evaluation.select(ID, F.col(label).alias("actual"), F.lit(maj).cast("string").alias("predicted"))


def seeded_uniform(seed: int, key: Column) -> Column:
    """A uniform draw in [0, 1) from the first 8 hex digits of md5('<seed>:<key>'); independent of row order."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def class_shares(train: DataFrame, label: str = config.LABEL_COL) -> list[tuple[str, float]]:
    """Training class shares in alphabetical class order (one row per class reaches the driver)."""
    counts = sorted((r[label], r["n"]) for r in train.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect() if r[label] is not None)
    total = sum(n for _, n in counts)
    return [(c, n / total) for c, n in counts]


def stratified_baseline(train: DataFrame, evaluation: DataFrame, seed: int = 42, label: str = config.LABEL_COL) -> DataFrame:
    """Each evaluation user draws a class with the training class shares (classes in alphabetical order)."""
    shares = class_shares(train, label)
    u = seeded_uniform(seed, F.col(ID))
    chosen = F.lit(shares[-1][0])
    upto = 0.0
    bounds = []
    for cls, share in shares:
        upto += share
        bounds.append((cls, upto))
    for cls, bound in reversed(bounds[:-1]):
        chosen = F.when(u < F.lit(bound), F.lit(cls)).otherwise(chosen)
    return evaluation.select(ID, F.col(label).alias("actual"), chosen.alias("predicted"))
