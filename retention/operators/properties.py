"""Profile rows: one first-loaded row per user, signup calendar and cardinality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from retention import config
from retention.functions.parsing import parse_event_time

PROFILE_COLUMNS = ("subscription_start_date", "subscription_plan", "country_code", "acquisition_channel", "loaded_at")


def dedupe_properties(properties: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """Keep each user's first-loaded profile row and parse its signup time.

    The row with the smallest ``loaded_at`` wins; equal load times go to the
    smallest start-date text (nulls last), then to the remaining columns so
    that the choice never depends on file order.  One partial aggregate per
    task, then a shuffle on ``user_id``.
    """
    extra = [c for c in PROFILE_COLUMNS if c in properties.columns]
    keys = [F.col("loaded_at")]
    for c in ["subscription_start_date"] + [c for c in extra if c not in ("loaded_at", "subscription_start_date")]:
        keys += [F.col(c).isNull(), F.col(c)]
    order = F.struct(*keys)
    first = properties.groupBy(id_col).agg(F.min_by(F.struct(*[F.col(c) for c in extra]), order).alias("_row"))
    return first.select(
        id_col,
        parse_event_time(F.col("_row.subscription_start_date")).alias("signup"),
        *[F.col(f"_row.{c}").alias(c) for c in extra],
    )


def signup_anchors(first_rows: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """Users with a parseable signup: the clock origin of their events."""
    return first_rows.where(F.col("signup").isNotNull()).select(id_col, "signup")


def signup_calendar(first_rows: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """UTC weekday (Monday 0), hour and weekend mark of the signup; the absolute time is dropped."""
    return first_rows.select(id_col, *calendar_columns())


def calendar_columns() -> list[Column]:
    wd = F.weekday("signup")
    return [
        wd.cast("int").alias("signup_weekday"),
        F.hour("signup").cast("int").alias("signup_hour"),
        F.coalesce((wd >= 5).cast("int"), F.lit(0)).alias("signup_is_weekend"),
    ]


def property_cardinality(properties: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """Users with more than one profile row, with distinct signups and whether the plan changes."""
    signup = parse_event_time("subscription_start_date")
    plan = F.col("subscription_plan")
    return (
        properties.groupBy(id_col)
        .agg(
            F.count(F.lit(1)).alias("property_rows"),
            F.count_distinct(signup).alias("distinct_signups"),
            F.count_distinct(plan).alias("_plans"),
            F.max(plan.isNull().cast("int")).alias("_null_plan"),
        )
        .where(F.col("property_rows") > 1)
        .select(
            id_col,
            "property_rows",
            "distinct_signups",
            ((F.col("_plans") + F.col("_null_plan")) > 1).alias("plan_changes"),
        )
    )


class CardinalityError(ValueError):
    pass


class CheckedJoins:
    """Left joins that must neither repeat nor lose rows: every right side has one row per key at most.

    Rows are counted while the joined table is computed, so the check costs
    no scan of its own.  Call ``verify`` once the table has been written.
    Without ``count`` nothing is counted, so that later filters and column
    choices can move below the joins.
    """

    def __init__(self, left: DataFrame, count: bool = True):
        self._count = count
        self._counts: list[tuple[str, Observation]] = []
        self.table = self._counted(left, "the left side")

    def _counted(self, df: DataFrame, name: str) -> DataFrame:
        if not self._count:
            return df
        self._counts.append((name, Observation()))
        return df.observe(self._counts[-1][1], F.count(F.lit(1)).alias("rows"))

    def join(self, right: DataFrame, key: str | Sequence[str], name: str) -> None:
        self.table = self._counted(self.table.join(right, key, "left"), name)

    def verify(self) -> int:
        """The number of rows; raises CardinalityError and names the first join that changed it."""
        expected = self._counts[0][1].get["rows"]
        for name, count in self._counts[1:]:
            if count.get["rows"] != expected:
                raise CardinalityError(f"{expected} rows became {count.get['rows']} when joined with {name}: its keys repeat")
        return expected
