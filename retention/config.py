"""Default settings of the retention engine.

Every operator takes its column names, class lists and thresholds as
parameters; the values below are the defaults they fall back to.  They
describe the subscription data model: three first-month outcomes, a 14-day
observation window anchored at each user's signup, and fixed lists of
payment failure codes, card flags and card attributes.
"""

from __future__ import annotations

from dataclasses import dataclass

ID_COL = "user_id"
LABEL_COL = "churn_status"
SPLIT_COL = "split"

# Outcome classes in report order (not, vol, invol).
CLASSES = ("not_churned", "vol_churn", "invol_churn")
# The same classes in alphabetical order, which decides argmax ties.
CLASSES_ALPHABETICAL = tuple(sorted(CLASSES))
CHURN_CLASSES = ("vol_churn", "invol_churn")
BASE_CLASS = "not_churned"

WINDOW_DAYS = 14
# Cumulative horizons in days; only those that fit the window are built.
HORIZONS = (1, 3, 7, 14)

# Payment failure codes that get their own count column.
FAILURE_CODES = (
    "card_declined",
    "insufficient_funds",
    "incorrect_cvc",
    "expired_card",
    "authentication_required",
    "do_not_honor",
    "processing_error",
    "generic_decline",
)

# Loose-text card flags averaged into a per-user rate.
CARD_FLAGS = (
    "is_3d_secure",
    "is_3d_secure_authenticated",
    "is_prepaid",
    "is_virtual",
    "is_business",
)

# Flag text that reads as true, and as false, after trimming and lower-casing.
TRUE_TOKENS = ("true", "1", "yes")
FALSE_TOKENS = ("false", "0", "no")

# Card and payment attributes whose latest non-null value becomes a feature.
LAST_KNOWN_ATTRIBUTES = (
    "billing_address_country",
    "card_3d_secure_support",
    "card_brand",
    "card_country",
    "card_funding",
    "cvc_check",
    "digital_wallet",
    "payment_method_type",
    "bank_name",
    "bank_country",
    "failure_code",
)

# Onboarding quiz answers, in feature order.
QUIZ_ANSWERS = (
    "source",
    "flow_type",
    "team_size",
    "experience",
    "usage_plan",
    "frustration",
    "first_feature",
    "role",
)
# Words in the frustration answer that mark a cost concern.
COST_WORDS = ("cost", "price", "expensive")

# Profile columns copied from the first-loaded properties row into features.
PROPERTY_FEATURES = ("subscription_plan", "country_code")
# Profile categories used by distribution, drift and segment reports.
PROFILE_CATEGORIES = ("subscription_plan", "country_code", "acquisition_channel")

# Numeric and categorical churn drivers tested per churn type.
NUMERIC_DRIVERS = {
    "invol_churn": (
        "attempt_failure_rate",
        "attempt_failure_count",
        "failure_insufficient_funds_count",
        "failure_card_declined_count",
        "failure_incorrect_cvc_count",
        "failure_expired_card_count",
        "is_3d_secure_authenticated_rate",
        "attempt_success_rate",
    ),
    "vol_churn": (
        "quiz_cost_concern",
        "quiz_missing_answers",
        "attempt_count",
        "attempt_active_days",
        "purchase_count",
        "purchase_amount_sum",
        "activity_days_total",
    ),
}
CATEGORICAL_DRIVERS = {
    "invol_churn": (
        "attempt_last_failure_code",
        "attempt_last_cvc_check",
        "attempt_last_card_funding",
        "attempt_last_card_3d_secure_support",
    ),
    "vol_churn": (
        "quiz_frustration",
        "quiz_usage_plan",
        "quiz_experience",
        "quiz_role",
        "subscription_plan",
    ),
}

# Feature columns profiled per error transition.
NUMERIC_ERROR_FEATURES = (
    "attempt_count",
    "purchase_count",
    "attempt_failure_rate",
    "attempt_failure_count",
    "attempt_success_count",
    "attempt_active_days",
    "purchase_active_days",
    "activity_days_total",
    "attempt_last_day",
    "purchase_last_day",
)
CATEGORICAL_ERROR_FEATURES = (
    "country_code",
    "subscription_plan",
    "quiz_role",
    "quiz_frustration",
    "attempt_last_card_country",
    "attempt_last_bank_name",
    "attempt_last_card_funding",
    "attempt_last_card_3d_secure_support",
    "attempt_last_cvc_check",
    "attempt_last_failure_code",
)
# Feature columns compared between cohorts for drift.
DRIFT_FEATURES = (
    "country_code",
    "attempt_last_card_country",
    "attempt_last_bank_name",
    "attempt_last_billing_address_country",
    "attempt_last_card_3d_secure_support",
    "attempt_last_card_funding",
)

# Multiplier grid for the two churn classes: k / 10 for k = 5 .. 30.
MULTIPLIER_GRID_STEPS = tuple(range(5, 31))
MULTIPLIER_GRID_SCALE = 10

# Priority bands on the decision margin (inclusive upper bounds).
REVIEW_MARGIN = 0.10
MEDIUM_MARGIN = 0.25

FDR_ALPHA = 0.05


@dataclass(frozen=True)
class BoostSettings:
    """Settings of the boosted trees; ``random_strength`` scales the noise on split scores."""

    rounds: int = 650
    depth: int = 7
    rate: float = 0.06
    l2: float = 5.0
    random_strength: float = 0.5
    min_rows_per_leaf: int = 1
    subsample: float = 1.0
    max_bins: int = 32
    patience: int = 80
    seed: int = 42


MAIN_MODEL = BoostSettings()

# Most labelled rows that one boosted fit learns from.
FIT_ROWS = 100_000

# Named settings screened against each other.
SCREEN_SETTINGS = {
    "current": BoostSettings(rounds=300, depth=7, rate=0.06, l2=5.0, random_strength=0.5, patience=60),
    "depth_6": BoostSettings(rounds=300, depth=6, rate=0.06, l2=5.0, random_strength=0.5, patience=60),
    "depth_8": BoostSettings(rounds=300, depth=8, rate=0.06, l2=5.0, random_strength=0.5, patience=60),
    "slower_regularized": BoostSettings(rounds=450, depth=7, rate=0.04, l2=10.0, random_strength=1.0, patience=60),
}

ENSEMBLE_SEEDS = (42, 139, 236)
REFIT_MIN_ROUNDS = 120
