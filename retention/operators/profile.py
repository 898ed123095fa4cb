"""Whole-history activity counts and profile categories per subscriber.

Unlike the windowed features, these count every source row of a user
(copies included) and serve as simple drivers and error profiles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retention import config
from retention.functions.parsing import nan_to_null, unknown_if_null

ID = config.ID_COL


def activity_counts(users: DataFrame, purchases: DataFrame, quizzes: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per distinct user: purchase, quiz, attempt and failed-attempt rows, and the first attempt's amount.

    Each table is aggregated on its own (partial aggregation absorbs a heavy
    user) before the per-user joins.  The first attempt is the one received
    first, ties to the smallest transaction id.
    """
    u = users.select(ID).distinct()
    p = purchases.groupBy(ID).agg(F.count(F.lit(1)).alias("purchase_rows"))
    q = quizzes.groupBy(ID).agg(F.count(F.lit(1)).alias("quiz_rows"))
    a = attempts.where(F.col(ID).isNotNull()).groupBy(ID).agg(
        F.count(F.lit(1)).alias("attempt_rows"),
        F.count_if(F.col("failure_code").isNotNull()).alias("failed_attempt_rows"),
        F.min_by(
            nan_to_null("amount_in_usd"),
            F.struct(F.col("received_at"), F.col("transaction_id").isNull(), F.col("transaction_id"), F.col("amount_in_usd").isNull(), F.col("amount_in_usd")),
        ).alias("first_amount"),
    )
    out = u.join(p, ID, "left").join(q, ID, "left").join(a, ID, "left")
    return out.select(
        ID,
        F.coalesce("purchase_rows", F.lit(0)).alias("purchase_rows"),
        F.coalesce("quiz_rows", F.lit(0)).alias("quiz_rows"),
        F.coalesce("attempt_rows", F.lit(0)).alias("attempt_rows"),
        F.coalesce("failed_attempt_rows", F.lit(0)).alias("failed_attempt_rows"),
        "first_amount",
    )


def profile_categories(users: DataFrame, first_props: DataFrame, columns: Sequence[str] = config.PROFILE_CATEGORIES) -> DataFrame:
    """Profile categories of the first-loaded row as exact text; null or no row gives ``unknown``."""
    u = users.select(ID).distinct()
    return u.join(first_props.select(ID, *columns), ID, "left").select(ID, *[unknown_if_null(c).alias(c) for c in columns])
