"""Typed event rows and the per-user event clock.

Every event is placed on a clock that starts at its user's own signup:
``event_day`` is the elapsed time in days.  The observation window keeps
``0 <= event_day < days``; it is a filter anchored per user, not a calendar
window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retention import config
from retention.functions.parsing import flag_token, nan_to_null, parse_event_time

MICROS_PER_DAY = 86_400_000_000.0


def event_calendar(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """UTC date, hour and weekday (Monday 0) of each event, with night and weekend marks."""
    t = F.col(time_col)
    return df.withColumns(
        {
            "event_date": F.to_date(t),
            "event_hour": F.hour(t).cast("int"),
            "weekday": F.weekday(t).cast("int"),
        }
    ).withColumns(
        {
            "is_night": F.col("event_hour").between(0, 5),
            "is_weekend": F.col("weekday") >= 5,
        }
    )


def parse_attempt_rows(attempts: DataFrame, flags=config.CARD_FLAGS) -> DataFrame:
    """Payment attempts as typed rows: UTC time, amount without NaN, calendar, failure and card flags.

    Every row is kept, copies and null users included.
    """
    parsed = attempts.select(
        "user_id",
        "transaction_id",
        parse_event_time("transaction_time").alias("event_time"),
        nan_to_null("amount_in_usd").alias("amount"),
        "failure_code",
        *[c for c in attempts.columns if c not in ("user_id", "transaction_id", "transaction_time", "amount_in_usd", "failure_code")],
    )
    parsed = event_calendar(parsed)
    return parsed.withColumns(
        {"is_failure": F.col("failure_code").isNotNull(), **{f: flag_token(f) for f in flags if f in attempts.columns}}
    )


def parse_purchase_rows(purchases: DataFrame) -> DataFrame:
    return event_calendar(
        purchases.select(
            "user_id",
            "transaction_id",
            parse_event_time("purchase_time").alias("event_time"),
            nan_to_null("purchase_amount_dollars").alias("amount"),
            *[c for c in purchases.columns if c not in ("user_id", "transaction_id", "purchase_time", "purchase_amount_dollars")],
        )
    )


#: Events of one user that a task takes at most, if the user's transactions allow it.
EVENTS_PER_SLICE = 200_000
#: Users whose events are spread, at most.  Any other user has less than a ten-thousandth of all events.
MOST_HEAVY = 10_000
#: One transaction in so many is counted to find heavy users.
_SAMPLED = 16


def heavy_users(events: DataFrame, id_col: str = config.ID_COL, per_slice: int = EVENTS_PER_SLICE) -> DataFrame:
    """Users with many events and the number of slices theirs are dealt into: ``user_id, slices``.

    Estimated from a fixed sixteenth of the transactions, reading ids only.
    The estimate decides how work is spread, never a result.
    """
    counted = events.where(F.col(id_col).isNotNull() & (F.pmod(F.xxhash64("transaction_id"), F.lit(_SAMPLED)) == 0))
    slices = F.ceil(F.count(F.lit(1)) * _SAMPLED / per_slice).cast("int").alias("slices")
    return counted.groupBy(id_col).agg(slices).where("slices > 1").orderBy(F.desc("slices"), id_col).limit(MOST_HEAVY)


def event_clock(
    events: DataFrame,
    anchors: DataFrame,
    days: float = config.WINDOW_DAYS,
    time_col: str = "event_time",
    id_col: str = config.ID_COL,
    per_slice: int = EVENTS_PER_SLICE,
) -> DataFrame:
    """Inner join of events to their user's signup, keeping ``0 <= event_day < days``.

    Rows of unknown users, users without a signup and rows without a time
    drop out.  The comparison runs on integer microseconds, so an event one
    second before the window's end stays and one at the end does not.

    The join is on the user and ``event_slice``.  Most users have one slice;
    a heavy user's transactions are dealt into several, and only such users'
    signups are copied, once per slice.  All events of one transaction share
    a slice.
    """
    heavy = F.broadcast(heavy_users(events, id_col, per_slice))  # MOST_HEAVY rows at most
    slices = F.coalesce("slices", F.lit(1))
    dealt = events.where(F.col(id_col).isNotNull() & F.col(time_col).isNotNull()).join(heavy, id_col, "left")
    dealt = dealt.withColumn("event_slice", F.pmod(F.xxhash64("transaction_id"), slices).cast("int")).drop("slices")
    copied = anchors.select(id_col, "signup").join(heavy, id_col, "left")
    copied = copied.withColumn("event_slice", F.explode(F.sequence(F.lit(0), slices - 1))).drop("slices")
    elapsed = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col("signup"))
    limit = int(round(days * MICROS_PER_DAY))
    return (
        dealt.join(copied, [id_col, "event_slice"], "inner")
        .where((elapsed >= 0) & (elapsed < F.lit(limit)))
        .withColumn("event_day", elapsed / F.lit(MICROS_PER_DAY))
    )


def mark_transactions(clocked: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """Adds ``opens_transaction``: is the row the first of its user's transaction?

    Counting these rows counts distinct transactions, in any window that
    starts at signup, without holding a user's transaction ids together.
    """
    own = Window.partitionBy(id_col, "event_slice", "transaction_id").orderBy("event_day")
    return clocked.withColumn("opens_transaction", F.col("transaction_id").isNotNull() & (F.row_number().over(own) == 1))
