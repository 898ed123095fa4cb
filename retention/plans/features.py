"""Feature jobs: clocked events, feature families and the per-user feature table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retention import config
from retention.operators import features as FT
from retention.operators.clock import event_clock, mark_transactions, parse_attempt_rows, parse_purchase_rows
from retention.operators.lateness import arrived_in_time, event_features, feature_skew
from retention.operators.properties import CheckedJoins, calendar_columns, dedupe_properties, signup_anchors, signup_calendar
from retention.session import keep, prepare
from retention.sources.tables import SourceBundle, load_sources

ID = config.ID_COL


def sources(spark: SparkSession, root: str) -> SourceBundle:
    prepare(spark)
    return load_sources(spark, root)


def distinct_users(bundle: SourceBundle) -> DataFrame:
    """Subscribers with exact copies counted once."""
    return bundle.subscribers.select(ID, config.LABEL_COL, config.SPLIT_COL).dropDuplicates()


def first_properties(bundle: SourceBundle) -> DataFrame:
    return dedupe_properties(bundle.user_properties)


def anchors(bundle: SourceBundle) -> DataFrame:
    return signup_anchors(first_properties(bundle))


def clocked_attempts(bundle: SourceBundle, days: float = config.WINDOW_DAYS) -> DataFrame:
    return event_clock(parse_attempt_rows(bundle.payment_attempts), anchors(bundle), days)


def clocked_purchases(bundle: SourceBundle, days: float = config.WINDOW_DAYS) -> DataFrame:
    return event_clock(parse_purchase_rows(bundle.purchases), anchors(bundle), days)


def user_features(
    bundle: SourceBundle, days: float = config.WINDOW_DAYS, attempts: DataFrame | None = None, purchases: DataFrame | None = None
) -> DataFrame:
    """One row per distinct subscriber: id, split, label and the feature columns in contract order.

    Each family is aggregated on its own table first and then left-joined on
    ``user_id``, so the joins carry one row per user and inactive users stay
    with nulls.  All joins share the one key; adaptive execution chooses
    their algorithm at run time.  Attempt and purchase features that are
    already there can be handed in.
    """
    return _joined_features(bundle, days, attempts, purchases, count=False)[0]


def kept_user_features(bundle: SourceBundle, days: float = config.WINDOW_DAYS) -> DataFrame:
    """The table of `user_features`, written to the shared checkpoint folder; fails if a join repeated users."""
    table, joins = _joined_features(bundle, days, None, None, count=True)
    saved = keep(table)
    joins.verify()
    return saved


def _joined_features(
    bundle: SourceBundle, days: float, attempts: DataFrame | None, purchases: DataFrame | None, count: bool
) -> tuple[DataFrame, CheckedJoins]:
    profile = first_properties(bundle).select(ID, *config.PROPERTY_FEATURES, *calendar_columns())
    attempts = attempts if attempts is not None else FT.attempt_features(clocked_attempts(bundle, days), days)
    purchases = purchases if purchases is not None else FT.purchase_features(clocked_purchases(bundle, days), days)
    joins = CheckedJoins(distinct_users(bundle), count)
    joins.join(profile, ID, "profiles")
    joins.join(FT.quiz_features(bundle.quiz_answers), ID, "quiz features")
    joins.join(attempts, ID, "attempt features")
    joins.join(purchases, ID, "purchase features")
    return FT.cross_ratios(joins.table).select(ID, config.SPLIT_COL, config.LABEL_COL, *FT.feature_names(days)), joins


def features_by_window(bundle: SourceBundle, windows: Sequence[int]) -> dict[int, DataFrame]:
    """The feature table of every observation window; attempts and purchases are read and joined to signups once for all.

    Their features are kept in the shared checkpoint folder.
    """
    widest = max(windows)
    attempts = keep(FT.attempt_features_by_window(clocked_attempts(bundle, widest), windows))
    purchases = keep(FT.purchase_features_by_window(clocked_purchases(bundle, widest), windows))
    return {
        days: user_features(
            bundle, days,
            attempts.where(F.col("window_days") == days).select(ID, *FT.attempt_feature_names(days)),
            purchases.where(F.col("window_days") == days).select(ID, *FT.purchase_feature_names(days)),
        )
        for days in windows
    }


# ------------------------------------------------------------------ jobs
def parse_attempt_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts as typed rows with calendar flags, failure marks and card flags."""
    b = sources(spark, root)
    return parse_attempt_rows(b.payment_attempts).select(
        "user_id", "transaction_id", "event_time", "amount", "event_date", "event_hour", "weekday",
        "is_night", "is_weekend", "is_failure", *config.CARD_FLAGS,
    )


def event_clock_attempts(spark: SparkSession, root: str) -> DataFrame:
    """Payment attempts of each user's first 14 days, with elapsed days since signup."""
    b = sources(spark, root)
    return clocked_attempts(b).select(ID, "transaction_id", "event_time", "event_day")


def attempt_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-user attempt count, amount statistics and first/last day in the window."""
    c = clocked_attempts(sources(spark, root))
    return c.groupBy(ID).agg(*FT.attempt_activity_exprs()).select(
        ID, "attempt_count", "attempt_amount_sum", "attempt_amount_mean", "attempt_amount_std",
        "attempt_amount_max", "attempt_first_day", "attempt_last_day", "attempt_span_days",
    )


def attempt_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per-user distinct transactions, active dates, failure codes, brands, banks and card countries."""
    c = mark_transactions(clocked_attempts(sources(spark, root)))
    return c.groupBy(ID).agg(*FT.attempt_distinct_exprs()).select(
        ID, "attempt_unique_transactions", "attempt_active_days", "attempt_distinct_failures",
        "attempt_distinct_cards", "attempt_distinct_banks", "attempt_distinct_card_countries",
    )


def attempt_horizon_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative attempts and failures within 1, 3, 7 and 14 days of signup."""
    c = clocked_attempts(sources(spark, root))
    return c.groupBy(ID).agg(*FT.attempt_horizon_exprs())


def failure_code_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-user counts of the fixed failure codes in the window."""
    c = clocked_attempts(sources(spark, root))
    return c.groupBy(ID).agg(*FT.failure_code_exprs())


def attempt_flag_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per-user success/failure counts and rates, night and weekend shares and card-flag means."""
    c = clocked_attempts(sources(spark, root))
    return c.groupBy(ID).agg(*FT.flag_rate_exprs()).select(
        ID, "attempt_success_count", "attempt_failure_count", "attempt_success_rate", "attempt_failure_rate",
        "attempt_night_rate", "attempt_weekend_rate", *[f"{f}_rate" for f in config.CARD_FLAGS],
    )


def last_known_attempt_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-null value of each card and payment attribute per user in the window."""
    c = clocked_attempts(sources(spark, root))
    return c.groupBy(ID).agg(*FT.last_attribute_exprs())


def attempt_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The 52 payment-attempt features per user."""
    return FT.attempt_features(clocked_attempts(sources(spark, root)))


def purchase_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-user purchase counts, spend statistics, active days, types and last type in the window."""
    c = mark_transactions(clocked_purchases(sources(spark, root)))
    return c.groupBy(ID).agg(*FT.purchase_activity_exprs()).select(
        ID, "purchase_count", "purchase_unique_transactions", "purchase_active_days", "purchase_amount_sum",
        "purchase_amount_mean", "purchase_amount_std", "purchase_amount_max", "purchase_first_day",
        "purchase_last_day", "purchase_span_days", "purchase_type_nunique", "purchase_last_type",
    )


def purchase_horizon_totals(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative purchase count and spend within 1, 3, 7 and 14 days of signup."""
    c = clocked_purchases(sources(spark, root))
    return c.groupBy(ID).agg(*FT.purchase_horizon_exprs())


def purchase_features_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 purchase features per user."""
    return FT.purchase_features(clocked_purchases(sources(spark, root)))


def quiz_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Twelve onboarding-quiz features per user."""
    return FT.quiz_features(sources(spark, root).quiz_answers)


def dedupe_properties_job(spark: SparkSession, root: str) -> DataFrame:
    """One first-loaded profile row per user with the signup parsed to UTC."""
    return first_properties(sources(spark, root)).select(
        ID, "signup", "subscription_plan", "country_code", "acquisition_channel", "loaded_at"
    )


def signup_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    """Signup weekday, hour and weekend mark per user."""
    return signup_calendar(first_properties(sources(spark, root)))


def cross_ratios_job(spark: SparkSession, root: str) -> DataFrame:
    """The five attempt-and-purchase cross features for every distinct subscriber."""
    b = sources(spark, root)
    a = b.subscribers.select(ID).distinct()
    att = clocked_attempts(b).groupBy(ID).agg(
        F.count(F.lit(1)).alias("attempt_count"),
        F.count_if(F.col("is_failure")).alias("attempt_failure_count"),
        F.max("event_day").alias("attempt_last_day"),
        F.count_distinct("event_date").alias("attempt_active_days"),
    )
    pur = clocked_purchases(b).groupBy(ID).agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("purchase_amount_sum"),
        F.max("event_day").alias("purchase_last_day"),
        F.count_distinct("event_date").alias("purchase_active_days"),
    )
    t = a.join(att, ID, "left").join(pur, ID, "left")
    return FT.cross_ratios(t).select(ID, *FT.CROSS_FEATURE_NAMES)


def build_user_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per subscriber with profile, quiz, attempt, purchase and cross features, inactive users included."""
    return user_features(sources(spark, root))


def payment_recovery_job(spark: SparkSession, root: str) -> DataFrame:
    """Recovery of failed payments by later successful retries of the same transaction, per failure code."""
    from retention.operators.activity import payment_recovery

    return payment_recovery(parse_attempt_rows(sources(spark, root).payment_attempts))


def scoring_time_skew(spark: SparkSession, root: str) -> DataFrame:
    """Per attempt, purchase and cross feature: for how many users it changes when events that arrive late are missing.

    Users are scored when their window closes.  Events received later are in
    the training table but not in the features that the score was based on.
    """
    b = sources(spark, root)
    users = b.subscribers.select(ID).distinct().join(anchors(b), ID, "left_semi")
    attempts, purchases = clocked_attempts(b), clocked_purchases(b)
    return feature_skew(
        event_features(users, attempts, purchases),
        event_features(users, arrived_in_time(attempts), arrived_in_time(purchases)),
    )
