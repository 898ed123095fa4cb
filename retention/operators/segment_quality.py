"""How well a model serves the users of each segment, class by class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import config


def _share(part, whole):
    return F.when(whole > 0, part / whole).otherwise(0.0)


def segment_quality(predictions: DataFrame, features: Sequence[str], classes: Sequence[str] = config.CLASSES) -> DataFrame:
    """Precision and recall per value of each feature and class, and how recall differs from that of all other users.

    `predictions` has actual, predicted and the feature columns; a null
    feature value is the segment `unknown`.  Every class has a row in every
    segment.  The gap is null where the segment or the rest has no user of
    the class.
    """
    segments = F.array(*[F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f).cast("string"), F.lit("unknown")).alias("value")) for f in features])
    counts = predictions.select("actual", "predicted", F.inline(segments)).groupBy("feature", "value").agg(
        F.count("*").alias("users"),
        F.array(*[
            F.struct(
                F.lit(c).alias("class"),
                F.count_if(F.col("actual") == c).alias("support"),
                F.count_if(F.col("predicted") == c).alias("predicted_count"),
                F.count_if((F.col("actual") == c) & (F.col("predicted") == c)).alias("correct"),
            )
            for c in classes
        ]).alias("by_class"),
    )
    rows = counts.select("feature", "value", "users", F.inline("by_class"))
    # One row per segment and class is left here, however many users there are.
    everyone = Window.partitionBy("feature", "class")
    others, right = (F.sum(c).over(everyone) - F.col(c) for c in ("support", "correct"))
    recall = _share(F.col("correct"), F.col("support"))
    gap = F.when((F.col("support") > 0) & (others > 0), recall - _share(right, others))
    return rows.select(
        "feature", "value", "class", "users", "support", "predicted_count", "correct",
        _share(F.col("correct"), F.col("predicted_count")).alias("precision"), recall.alias("recall"), gap.alias("recall_gap"),
    )
