"""DuckDB reference queries for the analysis jobs in ``analysis.py``."""

from retention.plans import features_sql as FS
from retention.plans.cohorts_sql import COHORT_CTES, STACKED_COHORTS_SQL

_PROF = """
prof AS (
  SELECT u.user_id, coalesce(p.subscription_plan, 'unknown') AS subscription_plan,
         coalesce(p.country_code, 'unknown') AS country_code,
         coalesce(p.acquisition_channel, 'unknown') AS acquisition_channel
  FROM (SELECT DISTINCT user_id FROM subscribers) u LEFT JOIN first_props p ON u.user_id = p.user_id
)"""

_PROFILE = f"""
{COHORT_CTES}, {_PROF},
tagged AS (SELECT c.cohort, p.* FROM cohorts c JOIN prof p ON c.user_id = p.user_id),
long AS (
  SELECT cohort, 'subscription_plan' AS feature, subscription_plan AS value FROM tagged
  UNION ALL SELECT cohort, 'country_code', country_code FROM tagged
  UNION ALL SELECT cohort, 'acquisition_channel', acquisition_channel FROM tagged
),
dist AS (
  SELECT feature, cohort, value, count(*) AS count,
         count(*) / sum(count(*)) OVER (PARTITION BY feature, cohort) AS share
  FROM long GROUP BY feature, cohort, value
)"""

COHORT_DISTRIBUTION_SQL = f"""
WITH {_PROFILE}
SELECT feature, cohort, value, count, share FROM dist
"""

_DRIFT = f"""
{_PROFILE},
sizes AS (SELECT feature, cohort, sum(count) AS size FROM dist GROUP BY ALL),
base AS (SELECT feature, value, share AS q FROM dist WHERE cohort = 'historical_train'),
pairs AS (SELECT feature, cohort, size FROM sizes WHERE cohort <> 'historical_train'),
cells AS (
  SELECT coalesce(c.feature, b.feature) AS feature, coalesce(c.cohort, b.cohort) AS cohort,
         coalesce(c.share, 0.0) AS p, coalesce(b.q, 0.0) AS q
  FROM (SELECT * FROM dist WHERE cohort <> 'historical_train') c
  FULL OUTER JOIN (SELECT p.feature, p.cohort, b.value, b.q FROM pairs p JOIN base b ON p.feature = b.feature) b
    ON c.feature = b.feature AND c.cohort = b.cohort AND c.value = b.value
),
drift AS (
  SELECT cl.feature, cl.cohort,
         sum(CASE WHEN p > 0 THEN p * log2(p / ((p + q) / 2)) ELSE 0.0 END
             + CASE WHEN q > 0 THEN q * log2(q / ((p + q) / 2)) ELSE 0.0 END) / 2 AS divergence
  FROM cells cl GROUP BY cl.feature, cl.cohort
)"""

CATEGORICAL_DRIFT_SQL = f"""
WITH {_DRIFT}
SELECT d.feature, d.cohort, d.divergence, CAST(p.size AS BIGINT) AS cohort_size,
       CAST(coalesce(bs.size, 0) AS BIGINT) AS base_size
FROM drift d JOIN pairs p ON d.feature = p.feature AND d.cohort = p.cohort
LEFT JOIN (SELECT feature, size FROM sizes WHERE cohort = 'historical_train') bs ON d.feature = bs.feature
"""

TOP_DRIFT_SQL = f"""
WITH {_DRIFT}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY divergence DESC, feature, cohort) AS INTEGER) AS rank, feature, cohort, divergence
  FROM drift
) WHERE rank <= 10
"""

_ROLES = f"""
{COHORT_CTES},
last_roles AS (SELECT user_id, role, churn_status FROM folds WHERE fold = 2)"""

NUMERIC_EFFECTS_SQL = f"""
WITH {_ROLES},
pc AS (SELECT user_id, count(*) AS n FROM purchases GROUP BY user_id),
qc AS (SELECT user_id, count(*) AS n FROM quiz_answers GROUP BY user_id),
fc AS (SELECT user_id, count(*) FILTER (WHERE failure_code IS NOT NULL) AS n FROM payment_attempts GROUP BY user_id),
u AS (
  SELECT r.user_id, r.role, r.churn_status, CAST(coalesce(pc.n, 0) AS DOUBLE) AS purchase_rows,
         CAST(coalesce(qc.n, 0) AS DOUBLE) AS quiz_rows, CAST(coalesce(fc.n, 0) AS DOUBLE) AS failed_attempt_rows
  FROM last_roles r LEFT JOIN pc ON r.user_id = pc.user_id LEFT JOIN qc ON r.user_id = qc.user_id
       LEFT JOIN fc ON r.user_id = fc.user_id
),
long AS (
  SELECT role, churn_status, 'purchase_rows' AS feature, purchase_rows AS value FROM u
  UNION ALL SELECT role, churn_status, 'quiz_rows', quiz_rows FROM u
  UNION ALL SELECT role, churn_status, 'failed_attempt_rows', failed_attempt_rows FROM u
),
typed AS (
  SELECT t.ct AS churn_type, l.* FROM long l, (VALUES ('vol_churn'), ('invol_churn')) t(ct)
  WHERE l.churn_status IN (t.ct, 'not_churned')
),
g AS (
  SELECT churn_type, feature, role,
         coalesce(avg(value) FILTER (WHERE churn_status = churn_type), 0.0)
           - coalesce(avg(value) FILTER (WHERE churn_status = 'not_churned'), 0.0) AS effect,
         count(*) FILTER (WHERE churn_status = churn_type) AS support, stddev_pop(value) AS sd
  FROM typed WHERE role IN ('train', 'evaluation') GROUP BY ALL
)
SELECT d.churn_type, d.feature, d.effect AS discovery_effect, v.effect AS validation_effect,
       CASE WHEN v.sd IS NULL OR v.sd = 0 THEN 0.0 ELSE v.effect / v.sd END AS validation_standardized_effect,
       sign(d.effect) = sign(v.effect) AS replicated, v.support
FROM g d JOIN g v ON d.churn_type = v.churn_type AND d.feature = v.feature
WHERE d.role = 'train' AND v.role = 'evaluation'
"""

DISCOVERED_SEGMENTS_SQL = f"""
WITH {_ROLES}, {_PROF},
disc AS (SELECT r.churn_status, p.* FROM last_roles r JOIN prof p ON r.user_id = p.user_id WHERE r.role = 'train'),
long AS (
  SELECT churn_status, 'subscription_plan' AS feature, subscription_plan AS value FROM disc
  UNION ALL SELECT churn_status, 'country_code', country_code FROM disc
  UNION ALL SELECT churn_status, 'acquisition_channel', acquisition_channel FROM disc
),
types AS (SELECT * FROM (VALUES ('vol_churn'), ('invol_churn')) t(churn_type)),
shares AS (SELECT churn_type, count(*) FILTER (WHERE churn_status = churn_type) / count(*) AS share FROM disc, types GROUP BY churn_type),
seg AS (
  SELECT churn_type, feature, value, count(*) AS support,
         count(*) FILTER (WHERE churn_status = churn_type) / count(*) AS rate
  FROM long, types GROUP BY ALL
),
scored AS (SELECT s.*, s.rate / sh.share AS lift FROM seg s JOIN shares sh ON s.churn_type = sh.churn_type WHERE support >= 100)
SELECT churn_type, feature, value, support, rate, lift FROM (
  SELECT *, row_number() OVER (PARTITION BY churn_type, feature ORDER BY abs(lift - 1) DESC, support DESC, value) AS r FROM scored
) WHERE r <= 5
"""

_NUMERIC_PARTS = (
    FS.SIGNUP_CALENDAR_SQL, FS.QUIZ_FEATURES_SQL, FS.ATTEMPT_ACTIVITY_STATS_SQL, FS.ATTEMPT_DISTINCT_PROFILE_SQL, FS.ATTEMPT_HORIZON_TOTALS_SQL,
    FS.FAILURE_CODE_COUNTS_SQL, FS.ATTEMPT_FLAG_RATES_SQL, FS.PURCHASE_ACTIVITY_SQL, FS.PURCHASE_HORIZON_TOTALS_SQL, FS.CROSS_RATIOS_SQL,
)
_IS_NUMERIC = (
    "c NOT IN ('cohort', 'user_id', 'purchase_last_type', 'quiz_source', 'quiz_flow_type', 'quiz_team_size', 'quiz_experience', "
    "'quiz_usage_plan', 'quiz_frustration', 'quiz_first_feature', 'quiz_role')"
)
_NUMERIC_VALUES = " UNION ALL ".join(
    f"""SELECT cohort, feature, value FROM (
  SELECT cohort, CAST(COLUMNS(lambda c: {_IS_NUMERIC}) AS DOUBLE) FROM (
    SELECT t.cohort, p.* FROM tagged t LEFT JOIN ({part}) p ON t.user_id = p.user_id)
) UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cohort))))"""
    for part in _NUMERIC_PARTS
)

# The distance is taken at every value that occurs, from running shares of both cohorts.
NUMERIC_DRIFT_SQL = f"""
WITH tagged AS MATERIALIZED ({STACKED_COHORTS_SQL}),
long AS MATERIALIZED (SELECT cohort, feature, value IS NULL AS missing, coalesce(value, 0) AS value FROM ({_NUMERIC_VALUES})),
sizes AS (SELECT feature, cohort, count(*) AS size, avg(value) AS mean, avg(missing::INT) AS share FROM long GROUP BY ALL),
pairs AS (
  SELECT c.feature, c.cohort, c.mean AS cohort_mean, b.mean AS base_mean, c.share AS cohort_missing, b.share AS base_missing,
         c.size AS cohort_size, b.size AS base_size
  FROM sizes c JOIN sizes b ON c.feature = b.feature AND b.cohort = 'historical_train' WHERE c.cohort <> 'historical_train'
),
steps AS (
  SELECT p.feature, p.cohort, round(l.value, 9) AS value,
         sum(CASE WHEN l.cohort = p.cohort THEN p.base_size ELSE -p.cohort_size END) AS step
  FROM pairs p JOIN long l ON l.feature = p.feature AND l.cohort IN (p.cohort, 'historical_train') GROUP BY ALL
),
gaps AS (SELECT feature, cohort, sum(step) OVER (PARTITION BY feature, cohort ORDER BY value) AS gap FROM steps),
widest AS (SELECT feature, cohort, max(abs(gap)) AS gap FROM gaps GROUP BY ALL)
SELECT p.feature, p.cohort, gap / (cohort_size::DOUBLE * base_size) AS distance,
       cohort_mean, base_mean, cohort_missing, base_missing, cohort_size, base_size
FROM pairs p JOIN widest w ON p.feature = w.feature AND p.cohort = w.cohort
"""
