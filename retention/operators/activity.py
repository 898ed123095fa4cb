"""Per-user aggregates over clocked events.

Each builder returns a list of aggregate expressions, so that a feature
family becomes a single ``groupBy(user_id).agg(...)``: one shuffle on the
user key with map-side partial aggregation.  Distinct counts are exact and
part of the same aggregation, so no row is copied for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import config


def activity_stats(prefix: str, amount: str = "amount", count_name: str | None = None) -> list[Column]:
    """Row count; amount sum (0 if none), mean, sample std and max; first/last day and span."""
    a = F.col(amount)
    return [
        F.count(F.lit(1)).alias(count_name or f"{prefix}_count"),
        F.coalesce(F.sum(a), F.lit(0.0)).alias(f"{prefix}_amount_sum"),
        F.avg(a).alias(f"{prefix}_amount_mean"),
        F.stddev_samp(a).alias(f"{prefix}_amount_std"),
        F.max(a).alias(f"{prefix}_amount_max"),
        F.min("event_day").alias(f"{prefix}_first_day"),
        F.max("event_day").alias(f"{prefix}_last_day"),
        (F.max("event_day") - F.min("event_day")).alias(f"{prefix}_span_days"),
    ]


def distinct_counts(columns: dict[str, str]) -> list[Column]:
    """Exact count of distinct non-null values per output name.

    ``transaction_id`` counts the rows that open a transaction, so the input
    comes from ``mark_transactions``.  The values of other columns are held
    as one set per user: dates of the window, codes, brands, countries, banks.
    """
    return [
        (F.count_if("opens_transaction") if c == "transaction_id" else F.size(F.collect_set(c)).cast("long")).alias(name)
        for name, c in columns.items()
    ]


def fitting_horizons(days: float, horizons: Sequence[int] = config.HORIZONS) -> list[int]:
    return [h for h in horizons if h <= days]


def horizon_totals(measures: dict[str, Column], days: float, horizons: Sequence[int] = config.HORIZONS) -> list[Column]:
    """For each horizon h in the window, the sum of each measure over rows with ``event_day < h``.

    A user with no row before h gets null, not 0.
    """
    out = []
    for h in fitting_horizons(days, horizons):
        early = F.col("event_day") < F.lit(h)
        for name, measure in measures.items():
            out.append(F.sum(F.when(early, measure)).alias(f"{name}_d{h}"))
    return out


def code_counts(col: str, codes: Sequence[str], name: str = "failure_{code}_count") -> list[Column]:
    """Rows whose value, lower-cased but not trimmed, equals each code."""
    lowered = F.lower(F.col(col))
    return [F.count_if(lowered == F.lit(code)).alias(name.format(code=code)) for code in codes]


def last_known(columns: Sequence[str], prefix: str, time_col: str = "event_time", tiebreak: str = "transaction_id") -> list[Column]:
    """Latest non-null value of each column separately.

    Ordered by time, then by the largest tiebreak (nulls lowest), then by
    the value itself, so a newest row with null attributes does not erase
    older values and the choice never depends on row order.
    """
    out = []
    for c in columns:
        key = F.when(F.col(c).isNotNull(), F.struct(F.col(time_col), F.col(tiebreak), F.col(c)))
        out.append(F.max_by(F.col(c), key).alias(f"{prefix}_{c}"))
    return out


def first_known(columns: Sequence[str], prefix: str, order_col: str) -> list[Column]:
    """First non-null value of each column separately, by ascending ``order_col``."""
    return [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct(F.col(order_col), F.col(c)))).alias(f"{prefix}_{c}")
        for c in columns
    ]


def modal_value(df: DataFrame, by: str, col: str, fill: str = "unknown") -> DataFrame:
    """Most frequent non-null value per group as exact text, ties to the smallest; ``fill`` when always null.

    Counted per (group, value) first, so a heavy group is spread over many
    tasks before its values are compared.
    """
    counts = df.where(F.col(by).isNotNull()).groupBy(by, col).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(by).agg(
        F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.struct(-F.col("_n"), F.col(col)))).alias("_mode")
    )
    return best.select(by, F.coalesce(F.col("_mode"), F.lit(fill)).alias(f"modal_{col}"))


def true_rate(df: DataFrame, by: str, col: str) -> DataFrame:
    """Share of true among recognized boolean tokens per group (0.0 when none is recognized)."""
    from retention.functions.parsing import clean_flag

    token = clean_flag(col)
    is_true = token.isin(*config.TRUE_TOKENS)
    known = is_true | token.isin(*config.FALSE_TOKENS)
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.coalesce(F.try_divide(F.count_if(is_true), F.count_if(known)), F.lit(0.0)).cast("double").alias("true_rate"),
        F.count_if(known).alias("recognized"),
    )


def payment_recovery(parsed_attempts: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """How often a failed payment is later recovered by a successful retry of the same transaction.

    Per (user, transaction): the earliest failure and its code (lower-cased,
    ties to the smallest code), and the earliest success after it.  Per
    failure code: failed transactions, recovered ones, the recovery rate and
    the mean hours from first failure to recovery.  The first aggregation is
    keyed by (user, transaction), so a user with many cards spreads over
    many tasks.
    """
    rows = parsed_attempts.where(F.col(id_col).isNotNull() & F.col("transaction_id").isNotNull() & F.col("event_time").isNotNull())
    fail_key = F.when(F.col("is_failure"), F.struct(F.col("event_time").alias("at"), F.lower(F.col("failure_code")).alias("code")))
    first = rows.groupBy(id_col, "transaction_id").agg(F.min(fail_key).alias("_f"))
    failed = first.where(F.col("_f").isNotNull()).select(
        id_col, "transaction_id", F.col("_f.at").alias("failed_at"), F.col("_f.code").alias("failure_code")
    )
    successes = rows.where(~F.col("is_failure")).select(id_col, "transaction_id", F.col("event_time").alias("ok_at"))
    joined = failed.join(successes, [id_col, "transaction_id"], "left")
    per_tx = joined.groupBy(id_col, "transaction_id", "failure_code", "failed_at").agg(
        F.min(F.when(F.col("ok_at") > F.col("failed_at"), F.col("ok_at"))).alias("recovered_at")
    )
    hours = (F.unix_micros("recovered_at") - F.unix_micros("failed_at")) / F.lit(3_600_000_000.0)
    per_code = per_tx.groupBy("failure_code").agg(
        F.count(F.lit(1)).alias("failed_transactions"),
        F.count("recovered_at").alias("recovered_transactions"),
        F.avg(hours).alias("mean_hours_to_recovery"),
    )
    return per_code.withColumn("recovery_rate", F.col("recovered_transactions") / F.col("failed_transactions")).select(
        "failure_code", "failed_transactions", "recovered_transactions", "recovery_rate", "mean_hours_to_recovery"
    )
