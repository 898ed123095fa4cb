"""DuckDB reference queries for the feature jobs in ``features.py``."""

from retention import config
from retention.operators.lateness import EVENT_FEATURES
from retention.plans.sql_fragments import CLOCKED_ATTEMPTS, CLOCKED_PURCHASES, FIRST_PROPS, flag, nan_null, parsed_time

_FLAGS = ", ".join(f"{flag(f)} AS {f}" for f in config.CARD_FLAGS)

PARSED_ATTEMPT_ROWS_SQL = f"""
WITH p AS (
  SELECT user_id, transaction_id, {parsed_time('transaction_time')} AS event_time,
         {nan_null('amount_in_usd')} AS amount, failure_code, {_FLAGS}
  FROM payment_attempts
)
SELECT user_id, transaction_id, event_time, amount, CAST(event_time AS DATE) AS event_date,
       CAST(hour(event_time) AS INTEGER) AS event_hour, CAST(isodow(event_time) - 1 AS INTEGER) AS weekday,
       hour(event_time) BETWEEN 0 AND 5 AS is_night, isodow(event_time) - 1 >= 5 AS is_weekend,
       failure_code IS NOT NULL AS is_failure, {', '.join(config.CARD_FLAGS)}
FROM p
"""

CLOCKED_ATTEMPTS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id, transaction_id, event_time, event_day FROM clocked
"""

ATTEMPT_ACTIVITY_STATS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id, count(*) AS attempt_count, coalesce(sum(amount), 0.0) AS attempt_amount_sum,
       avg(amount) AS attempt_amount_mean, stddev_samp(amount) AS attempt_amount_std,
       max(amount) AS attempt_amount_max, min(event_day) AS attempt_first_day,
       max(event_day) AS attempt_last_day, max(event_day) - min(event_day) AS attempt_span_days
FROM clocked GROUP BY user_id
"""

ATTEMPT_DISTINCT_PROFILE_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id, count(DISTINCT transaction_id) AS attempt_unique_transactions,
       count(DISTINCT event_date) AS attempt_active_days,
       count(DISTINCT failure_code) AS attempt_distinct_failures,
       count(DISTINCT card_brand) AS attempt_distinct_cards,
       count(DISTINCT bank_name) AS attempt_distinct_banks,
       count(DISTINCT card_country) AS attempt_distinct_card_countries
FROM clocked GROUP BY user_id
"""

_HORIZON_ATTEMPTS = ",\n       ".join(
    f"sum(CASE WHEN event_day < {h} THEN 1 END) AS attempt_count_d{h}, "
    f"sum(CASE WHEN event_day < {h} THEN CAST(failure_code IS NOT NULL AS BIGINT) END) AS attempt_failures_d{h}"
    for h in config.HORIZONS
)
ATTEMPT_HORIZON_TOTALS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id, {_HORIZON_ATTEMPTS}
FROM clocked GROUP BY user_id
"""

_CODES = ",\n       ".join(
    f"count(*) FILTER (WHERE lower(failure_code) = '{c}') AS failure_{c}_count" for c in config.FAILURE_CODES
)
FAILURE_CODE_COUNTS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id, {_CODES}
FROM clocked GROUP BY user_id
"""

_FLAG_RATES = ",\n       ".join(f"avg({flag(f)}) AS {f}_rate" for f in config.CARD_FLAGS)
ATTEMPT_FLAG_RATES_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id,
       count(*) FILTER (WHERE failure_code IS NULL) AS attempt_success_count,
       count(*) FILTER (WHERE failure_code IS NOT NULL) AS attempt_failure_count,
       (count(*) FILTER (WHERE failure_code IS NULL)) / count(*) AS attempt_success_rate,
       (count(*) FILTER (WHERE failure_code IS NOT NULL)) / count(*) AS attempt_failure_rate,
       avg(CASE WHEN hour(event_time) BETWEEN 0 AND 5 THEN 1.0 ELSE 0.0 END) AS attempt_night_rate,
       avg(CASE WHEN isodow(event_time) >= 6 THEN 1.0 ELSE 0.0 END) AS attempt_weekend_rate,
       {_FLAG_RATES}
FROM clocked GROUP BY user_id
"""

_LAST = ",\n       ".join(
    f"arg_max({c}, (event_time, transaction_id, {c})) FILTER (WHERE {c} IS NOT NULL) AS attempt_last_{c}"
    for c in config.LAST_KNOWN_ATTRIBUTES
)
LAST_KNOWN_ATTEMPT_ATTRIBUTES_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}
SELECT user_id, {_LAST}
FROM clocked GROUP BY user_id
"""

PURCHASE_ACTIVITY_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_PURCHASES}
SELECT user_id, count(*) AS purchase_count, count(DISTINCT transaction_id) AS purchase_unique_transactions,
       count(DISTINCT event_date) AS purchase_active_days, coalesce(sum(amount), 0.0) AS purchase_amount_sum,
       avg(amount) AS purchase_amount_mean, stddev_samp(amount) AS purchase_amount_std,
       max(amount) AS purchase_amount_max, min(event_day) AS purchase_first_day,
       max(event_day) AS purchase_last_day, max(event_day) - min(event_day) AS purchase_span_days,
       count(DISTINCT purchase_type) AS purchase_type_nunique,
       arg_max(purchase_type, (event_time, transaction_id, purchase_type)) FILTER (WHERE purchase_type IS NOT NULL)
           AS purchase_last_type
FROM clocked_p GROUP BY user_id
"""

_HORIZON_PURCHASES = ",\n       ".join(
    f"sum(CASE WHEN event_day < {h} THEN 1 END) AS purchase_count_d{h}, "
    f"sum(CASE WHEN event_day < {h} THEN coalesce(amount, 0.0) END) AS purchase_spend_d{h}"
    for h in config.HORIZONS
)
PURCHASE_HORIZON_TOTALS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_PURCHASES}
SELECT user_id, {_HORIZON_PURCHASES}
FROM clocked_p GROUP BY user_id
"""

_MISSING = " + ".join(f"CAST({a} IS NULL AS INTEGER)" for a in config.QUIZ_ANSWERS)
_FIRST = ",\n       ".join(
    f"arg_min({a}, submission_id) FILTER (WHERE {a} IS NOT NULL) AS quiz_{a}" for a in config.QUIZ_ANSWERS
)
QUIZ_FEATURES_SQL = f"""
WITH q AS (SELECT *, {_MISSING} AS missing FROM quiz_answers),
agg AS (
  SELECT user_id, count(*) AS quiz_rows, avg(missing) AS quiz_missing_answers, avg(8 - missing) AS quiz_answered,
         {_FIRST}
  FROM q GROUP BY user_id
)
SELECT *, CAST(coalesce(contains(lower(quiz_frustration), 'cost') OR contains(lower(quiz_frustration), 'price')
          OR contains(lower(quiz_frustration), 'expensive'), false) AS INTEGER) AS quiz_cost_concern
FROM agg
"""

DEDUPED_PROPERTIES_SQL = f"""
WITH {FIRST_PROPS}
SELECT user_id, signup, subscription_plan, country_code, acquisition_channel,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM first_props
"""

SIGNUP_CALENDAR_SQL = f"""
WITH {FIRST_PROPS}
SELECT user_id, CAST(isodow(signup) - 1 AS INTEGER) AS signup_weekday, CAST(hour(signup) AS INTEGER) AS signup_hour,
       CASE WHEN isodow(signup) - 1 >= 5 THEN 1 ELSE 0 END AS signup_is_weekend
FROM first_props
"""

PROPERTY_CARDINALITY_SQL = f"""
SELECT user_id, count(*) AS property_rows,
       count(DISTINCT {parsed_time('subscription_start_date')}) AS distinct_signups,
       count(DISTINCT subscription_plan) + max(CAST(subscription_plan IS NULL AS INTEGER)) > 1 AS plan_changes
FROM user_properties GROUP BY user_id HAVING count(*) > 1
"""

CROSS_RATIOS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS}, {CLOCKED_PURCHASES},
users AS (SELECT DISTINCT user_id FROM subscribers),
a AS (SELECT user_id, count(*) AS ac, count(*) FILTER (WHERE failure_code IS NOT NULL) AS af,
             max(event_day) AS al, count(DISTINCT event_date) AS ad FROM clocked GROUP BY user_id),
p AS (SELECT user_id, count(*) AS pc, coalesce(sum(amount), 0.0) AS ps, max(event_day) AS pl,
             count(DISTINCT event_date) AS pd FROM clocked_p GROUP BY user_id)
SELECT u.user_id,
       a.ac / (coalesce(p.pc, 0) + 1) AS attempts_per_purchase,
       a.af / (coalesce(p.pc, 0) + 1) AS failures_per_purchase,
       p.ps / (coalesce(a.ac, 0) + 1) AS spend_per_attempt,
       coalesce(p.pl, 0.0) - coalesce(a.al, 0.0) AS purchase_attempt_gap,
       CAST(coalesce(a.ad, 0) + coalesce(p.pd, 0) AS BIGINT) AS activity_days_total
FROM users u LEFT JOIN a ON u.user_id = a.user_id LEFT JOIN p ON u.user_id = p.user_id
"""

PAYMENT_RECOVERY_SQL = f"""
WITH r AS (
  SELECT user_id, transaction_id, {parsed_time('transaction_time')} AS t, failure_code FROM payment_attempts
  WHERE user_id IS NOT NULL AND transaction_id IS NOT NULL
),
r2 AS (SELECT * FROM r WHERE t IS NOT NULL),
f AS (
  SELECT user_id, transaction_id, min(t) AS failed_at FROM r2 WHERE failure_code IS NOT NULL GROUP BY ALL
),
fc AS (
  SELECT f.user_id, f.transaction_id, f.failed_at, min(lower(r2.failure_code)) AS failure_code
  FROM f JOIN r2 ON f.user_id = r2.user_id AND f.transaction_id = r2.transaction_id AND r2.t = f.failed_at
  WHERE r2.failure_code IS NOT NULL GROUP BY ALL
),
rec AS (
  SELECT fc.*, (SELECT min(s.t) FROM r2 s WHERE s.user_id = fc.user_id AND s.transaction_id = fc.transaction_id
                AND s.failure_code IS NULL AND s.t > fc.failed_at) AS recovered_at
  FROM fc
)
SELECT failure_code, count(*) AS failed_transactions, count(recovered_at) AS recovered_transactions,
       count(recovered_at) / count(*) AS recovery_rate,
       avg((epoch_us(recovered_at) - epoch_us(failed_at)) / 3600000000.0) AS mean_hours_to_recovery
FROM rec GROUP BY failure_code
"""

_PARTS = (ATTEMPT_ACTIVITY_STATS_SQL, ATTEMPT_DISTINCT_PROFILE_SQL, ATTEMPT_HORIZON_TOTALS_SQL, FAILURE_CODE_COUNTS_SQL,
          ATTEMPT_FLAG_RATES_SQL, LAST_KNOWN_ATTEMPT_ATTRIBUTES_SQL, PURCHASE_ACTIVITY_SQL, PURCHASE_HORIZON_TOTALS_SQL, CROSS_RATIOS_SQL)


def _event_features(attempts: str, purchases: str) -> str:
    """All event features per anchored user, over the given tables instead of the whole ones."""
    joins = " ".join(f"LEFT JOIN ({part}) AS part{k} USING (user_id)" for k, part in enumerate(_PARTS))
    text = f"SELECT * FROM (SELECT DISTINCT user_id FROM subscribers) AS u SEMI JOIN anchors USING (user_id) {joins}"
    return text.replace("FROM payment_attempts t", f"FROM {attempts} t").replace("FROM purchases t", f"FROM {purchases} t")


def _in_time(table: str) -> str:
    return (f"SELECT t.* FROM {table} t JOIN anchors USING (user_id) "
            "WHERE epoch_us(t.received_at) - epoch_us(anchors.signup) < 14 * 86400000000")


def _skew(feature: str) -> str:
    text = feature.startswith("attempt_last_") and feature != "attempt_last_day" or feature == "purchase_last_type"
    apart = "true" if text else f"abs(c.{feature} - o.{feature}) > 0.000001"
    return (f"SELECT '{feature}' AS feature, count(*) AS users, "
            f"count(*) FILTER (WHERE c.{feature} IS DISTINCT FROM o.{feature} AND coalesce({apart}, true)) AS changed_users, "
            f"count(*) FILTER (WHERE c.{feature} IS NOT NULL AND o.{feature} IS NULL) AS missing_users "
            "FROM complete c JOIN on_time o USING (user_id)")


SCORING_TIME_SKEW_SQL = f"""
WITH {FIRST_PROPS},
attempts_in_time AS MATERIALIZED ({_in_time('payment_attempts')}),
purchases_in_time AS MATERIALIZED ({_in_time('purchases')}),
complete AS MATERIALIZED ({_event_features('payment_attempts', 'purchases')}),
on_time AS MATERIALIZED ({_event_features('attempts_in_time', 'purchases_in_time')})
{' UNION ALL '.join(map(_skew, EVENT_FEATURES))}
"""
