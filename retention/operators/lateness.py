"""How late-arriving events change features between scoring time and training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import config
from retention.operators import features as FT
from retention.operators.clock import MICROS_PER_DAY

ID = config.ID_COL
EVENT_FEATURES = [*FT.attempt_feature_names(), *FT.purchase_feature_names(), *FT.CROSS_FEATURE_NAMES]
#: Numbers closer than this count as equal.
TOLERANCE = 1e-6


def arrived_in_time(clocked: DataFrame, days: float = config.WINDOW_DAYS) -> DataFrame:
    """Clocked events that had been received before the user's observation window closed."""
    waited = F.unix_micros("received_at") - F.unix_micros("signup")
    return clocked.where(waited < int(round(days * MICROS_PER_DAY)))


def event_features(users: DataFrame, attempts: DataFrame, purchases: DataFrame) -> DataFrame:
    """Attempt, purchase and cross features of each user; users without events stay with nulls."""
    table = users.select(ID).join(FT.attempt_features(attempts), ID, "left").join(FT.purchase_features(purchases), ID, "left")
    return FT.cross_ratios(table).select(ID, *EVENT_FEATURES)


def _differs(complete: Column, on_time: Column, numeric: bool) -> Column:
    apart = F.abs(complete - on_time) > TOLERANCE if numeric else F.lit(True)
    return ~complete.eqNullSafe(on_time) & F.coalesce(apart, F.lit(True))


def feature_skew(complete: DataFrame, on_time: DataFrame) -> DataFrame:
    """Per feature: users, users whose two values differ, and users with a value only in the complete table.

    Both tables have one row per user and the same columns.  Everything is
    counted in one aggregate, so only its single row is turned into rows per
    feature.
    """
    features = [c for c in complete.columns if c != ID]
    text = {name for name, kind in complete.dtypes if kind == "string"}
    late = on_time.select(ID, *[F.col(c).alias(f"_late_{c}") for c in features])
    counts = complete.join(late, ID).agg(
        F.count("*").alias("users"),
        *[F.count_if(_differs(F.col(c), F.col(f"_late_{c}"), c not in text)).alias(f"changed_{c}") for c in features],
        *[F.count_if(F.col(c).isNotNull() & F.col(f"_late_{c}").isNull()).alias(f"missing_{c}") for c in features],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), "users", F.col(f"changed_{c}").alias("changed_users"), F.col(f"missing_{c}").alias("missing_users"))
        for c in features
    ])
    return counts.select(F.inline(rows))
