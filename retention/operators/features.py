"""Per-user feature families built from clocked events, the quiz and the profile.

Column names and their order are the feature contract of the models: 2
profile, 3 signup, 12 quiz, 52 payment-attempt, 20 purchase and 5 cross
features at a 14-day window (horizon columns that do not fit a shorter
window are left out: 82, 86 and 90 features at 1, 3 and 7 days).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retention import config
from retention.operators import activity as A
from retention.operators.clock import mark_transactions

ID = config.ID_COL


# ---------------------------------------------------------------- attempts
def attempt_activity_exprs() -> list[Column]:
    return A.activity_stats("attempt")


def attempt_distinct_exprs() -> list[Column]:
    return A.distinct_counts(
        {
            "attempt_unique_transactions": "transaction_id",
            "attempt_active_days": "event_date",
            "attempt_distinct_failures": "failure_code",
            "attempt_distinct_cards": "card_brand",
            "attempt_distinct_banks": "bank_name",
            "attempt_distinct_card_countries": "card_country",
        }
    )


def attempt_horizon_exprs(days: float = config.WINDOW_DAYS) -> list[Column]:
    return A.horizon_totals(
        {"attempt_count": F.lit(1).cast("long"), "attempt_failures": F.col("is_failure").cast("long")}, days
    )


def failure_code_exprs(codes: Sequence[str] = config.FAILURE_CODES) -> list[Column]:
    return A.code_counts("failure_code", codes)


def flag_rate_exprs(flags: Sequence[str] = config.CARD_FLAGS) -> list[Column]:
    n = F.count(F.lit(1))
    fail = F.count_if(F.col("is_failure"))
    ok = F.count_if(~F.col("is_failure"))
    return [
        ok.alias("attempt_success_count"),
        fail.alias("attempt_failure_count"),
        (ok / n).alias("attempt_success_rate"),
        (fail / n).alias("attempt_failure_rate"),
        F.avg(F.col("is_night").cast("double")).alias("attempt_night_rate"),
        F.avg(F.col("is_weekend").cast("double")).alias("attempt_weekend_rate"),
        *[F.avg(F.col(f)).alias(f"{f}_rate") for f in flags],
    ]


def last_attribute_exprs(columns: Sequence[str] = config.LAST_KNOWN_ATTRIBUTES) -> list[Column]:
    return A.last_known(columns, "attempt_last")


def attempt_feature_names(days: float = config.WINDOW_DAYS) -> list[str]:
    horizons = []
    for h in A.fitting_horizons(days):
        horizons += [f"attempt_count_d{h}", f"attempt_failures_d{h}"]
    return [
        "attempt_count",
        "attempt_unique_transactions",
        "attempt_active_days",
        "attempt_success_count",
        "attempt_failure_count",
        "attempt_failure_rate",
        "attempt_amount_sum",
        "attempt_amount_mean",
        "attempt_amount_std",
        "attempt_amount_max",
        "attempt_first_day",
        "attempt_last_day",
        "attempt_night_rate",
        "attempt_weekend_rate",
        "attempt_distinct_failures",
        "attempt_distinct_cards",
        "attempt_distinct_banks",
        "attempt_distinct_card_countries",
        *horizons,
        *[f"failure_{c}_count" for c in config.FAILURE_CODES],
        *[f"{f}_rate" for f in config.CARD_FLAGS],
        *[f"attempt_last_{c}" for c in config.LAST_KNOWN_ATTRIBUTES],
        "attempt_span_days",
        "attempt_success_rate",
    ]


def attempt_features(clocked_attempts: DataFrame, days: float = config.WINDOW_DAYS) -> DataFrame:
    """All payment-attempt features per user, in one aggregation over one pass of the attempts."""
    return _per_user(clocked_attempts, _attempt_exprs(days)).select(ID, *attempt_feature_names(days))


def _attempt_exprs(days: float) -> list[Column]:
    return [
        *attempt_activity_exprs(),
        *attempt_distinct_exprs(),
        *attempt_horizon_exprs(days),
        *failure_code_exprs(),
        *flag_rate_exprs(),
        *last_attribute_exprs(),
    ]


def _per_user(clocked: DataFrame, exprs: list[Column]) -> DataFrame:
    return mark_transactions(clocked).groupBy(ID).agg(*exprs)


def _per_window(clocked: DataFrame, exprs: list[Column], windows: Sequence[int]) -> DataFrame:
    """As `_per_user`, for several observation windows at once: each event counts in every window that it falls into."""
    holding = F.filter(F.array(*[F.lit(w) for w in sorted(windows)]), lambda w: F.col("event_day") < w)
    return mark_transactions(clocked).withColumn("window_days", F.explode(holding)).groupBy("window_days", ID).agg(*exprs)


def attempt_features_by_window(clocked_attempts: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Attempt features of every window in one pass: ``window_days, user_id`` and the columns of the widest window.

    The attempts are those of the widest window.  A row has columns of
    horizons beyond its own window too; ``attempt_feature_names`` of the
    window leaves them out.
    """
    widest = max(windows)
    return _per_window(clocked_attempts, _attempt_exprs(widest), windows).select("window_days", ID, *attempt_feature_names(widest))


def purchase_features_by_window(clocked_purchases: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Purchase features of every window in one pass, like those of attempts."""
    widest = max(windows)
    return _per_window(clocked_purchases, _purchase_exprs(widest), windows).select("window_days", ID, *purchase_feature_names(widest))


# ---------------------------------------------------------------- purchases
def purchase_feature_names(days: float = config.WINDOW_DAYS) -> list[str]:
    horizons = []
    for h in A.fitting_horizons(days):
        horizons += [f"purchase_count_d{h}", f"purchase_spend_d{h}"]
    return [
        "purchase_count",
        "purchase_unique_transactions",
        "purchase_active_days",
        "purchase_amount_sum",
        "purchase_amount_mean",
        "purchase_amount_std",
        "purchase_amount_max",
        "purchase_first_day",
        "purchase_last_day",
        "purchase_type_nunique",
        "purchase_last_type",
        *horizons,
        "purchase_span_days",
    ]


def purchase_activity_exprs() -> list[Column]:
    return (
        A.activity_stats("purchase")
        + A.distinct_counts(
            {
                "purchase_unique_transactions": "transaction_id",
                "purchase_active_days": "event_date",
                "purchase_type_nunique": "purchase_type",
            }
        )
        + [
            F.max_by(
                F.col("purchase_type"),
                F.when(
                    F.col("purchase_type").isNotNull(),
                    F.struct(F.col("event_time"), F.col("transaction_id"), F.col("purchase_type")),
                ),
            ).alias("purchase_last_type")
        ]
    )


def purchase_horizon_exprs(days: float = config.WINDOW_DAYS) -> list[Column]:
    return A.horizon_totals(
        {"purchase_count": F.lit(1).cast("long"), "purchase_spend": F.coalesce(F.col("amount"), F.lit(0.0))}, days
    )


def purchase_features(clocked_purchases: DataFrame, days: float = config.WINDOW_DAYS) -> DataFrame:
    """All purchase features per user, in one aggregation over one pass of the purchases."""
    return _per_user(clocked_purchases, _purchase_exprs(days)).select(ID, *purchase_feature_names(days))


def _purchase_exprs(days: float) -> list[Column]:
    return purchase_activity_exprs() + purchase_horizon_exprs(days)


# ---------------------------------------------------------------- quiz
QUIZ_FEATURE_NAMES = [
    "quiz_rows",
    "quiz_missing_answers",
    "quiz_answered",
    *[f"quiz_{a}" for a in config.QUIZ_ANSWERS],
    "quiz_cost_concern",
]


def cost_concern(text: Column, words: Sequence[str] = config.COST_WORDS) -> Column:
    """1 when the lower-cased text contains any of the words, else 0 (null gives 0)."""
    hit = F.lit(False)
    lowered = F.lower(text)
    for w in words:
        hit = hit | F.coalesce(F.contains(lowered, F.lit(w)), F.lit(False))
    return hit.cast("int")


def quiz_features(quizzes: DataFrame, answers: Sequence[str] = config.QUIZ_ANSWERS) -> DataFrame:
    """Submission count, answer completeness, first non-null answers and a cost-concern mark.

    There is no time filter: the quiz is answered at onboarding.
    """
    present = [a for a in answers if a in quizzes.columns]
    missing = sum((F.col(a).isNull().cast("int") for a in present), F.lit(0)) + F.lit(len(answers) - len(present))
    rows = quizzes.withColumn("_missing", missing)
    agg = rows.groupBy(ID).agg(
        F.count(F.lit(1)).alias("quiz_rows"),
        F.avg(F.col("_missing").cast("double")).alias("quiz_missing_answers"),
        F.avg((F.lit(len(answers)) - F.col("_missing")).cast("double")).alias("quiz_answered"),
        *A.first_known(present, "quiz", "submission_id"),
    )
    for a in answers:
        if a not in present:
            agg = agg.withColumn(f"quiz_{a}", F.lit(None).cast("string"))
    agg = agg.withColumn("quiz_cost_concern", cost_concern(F.col("quiz_frustration")))
    return agg.select(ID, *QUIZ_FEATURE_NAMES)


# ---------------------------------------------------------------- cross
CROSS_FEATURE_NAMES = [
    "attempts_per_purchase",
    "failures_per_purchase",
    "spend_per_attempt",
    "purchase_attempt_gap",
    "activity_days_total",
]


def cross_ratio_exprs() -> dict[str, Column]:
    """Five features combining attempts and purchases.

    Only the counts inside denominators are zero-filled, so a null
    numerator stays null; the gap and the active-day total fill both sides.
    """

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    return {
        "attempts_per_purchase": F.col("attempt_count") / (z("purchase_count") + 1),
        "failures_per_purchase": F.col("attempt_failure_count") / (z("purchase_count") + 1),
        "spend_per_attempt": F.col("purchase_amount_sum") / (z("attempt_count") + 1),
        "purchase_attempt_gap": F.coalesce(F.col("purchase_last_day"), F.lit(0.0))
        - F.coalesce(F.col("attempt_last_day"), F.lit(0.0)),
        "activity_days_total": (z("attempt_active_days") + z("purchase_active_days")).cast("long"),
    }


def cross_ratios(df: DataFrame) -> DataFrame:
    """Adds the cross features to a table holding the attempt and purchase columns they need."""
    return df.withColumns(cross_ratio_exprs())


def feature_names(days: float = config.WINDOW_DAYS) -> list[str]:
    return [
        *config.PROPERTY_FEATURES,
        "signup_weekday",
        "signup_hour",
        "signup_is_weekend",
        *QUIZ_FEATURE_NAMES,
        *attempt_feature_names(days),
        *purchase_feature_names(days),
        *CROSS_FEATURE_NAMES,
    ]


def feature_families(days: float = config.WINDOW_DAYS) -> dict[str, list[str]]:
    """The named families that studies switch on and off; a feature may be in several."""
    attempts, purchases = attempt_feature_names(days), purchase_feature_names(days)
    codes = [f"failure_{c}_count" for c in config.FAILURE_CODES]
    per_day = {side: [f"{side}_{what}_d{h}" for h in A.fitting_horizons(days) for what in parts]
               for side, parts in (("attempt", ("count", "failures")), ("purchase", ("count", "spend")))}
    timing = [f"{side}_{what}" for side in per_day for what in ("active_days", "first_day", "last_day", "span_days")]
    card_checks = ["is_3d_secure_rate", "is_3d_secure_authenticated_rate", "is_prepaid_rate",
                   *[f"attempt_last_{c}" for c in ("card_3d_secure_support", "card_funding", "cvc_check", "failure_code")]]
    failures = ["attempt_failure_count", "attempt_failure_rate", "attempt_distinct_failures", "failures_per_purchase",
                *[c for c in per_day["attempt"] if "failures" in c]]
    return {
        "basic": list(config.PROPERTY_FEATURES),
        "signup": ["signup_weekday", "signup_hour", "signup_is_weekend"],
        "quiz": QUIZ_FEATURE_NAMES,
        "attempts": [c for c in attempts if c not in codes],
        "purchase": [*purchases, "purchase_attempt_gap"],
        "temporal": per_day["attempt"] + per_day["purchase"] + timing,
        "payment": failures + codes + card_checks,
        "cross": CROSS_FEATURE_NAMES,
    }
