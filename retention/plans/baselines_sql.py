"""DuckDB reference queries for the jobs in ``baselines.py``."""

from retention.plans.cohorts_sql import COHORT_CTES

_LAST = f"""
{COHORT_CTES},
last_roles AS (SELECT f.user_id, f.role, f.churn_status FROM folds f WHERE f.fold = 2),
train_prof AS (SELECT p.* FROM last_roles r JOIN first_props p ON r.user_id = p.user_id WHERE r.role = 'train')"""

ONE_HOT_VOCABULARY_SQL = f"""
WITH {_LAST},
long AS (SELECT 'subscription_plan' AS feature, coalesce(subscription_plan, 'unknown') AS level FROM train_prof
         UNION ALL SELECT 'country_code', coalesce(country_code, 'unknown') FROM train_prof)
SELECT feature, level, count(*) AS train_count, count(*) < 5 AS pooled FROM long GROUP BY feature, level
"""

ORDINAL_ENCODE_SQL = f"""
WITH {_LAST},
levels AS (SELECT level, CAST(row_number() OVER (ORDER BY level) - 1 AS INTEGER) AS code
           FROM (SELECT DISTINCT coalesce(subscription_plan, 'unknown') AS level FROM train_prof)),
u AS (SELECT DISTINCT user_id FROM subscribers)
SELECT u.user_id, CAST(CASE WHEN p.user_id IS NULL THEN -1 ELSE coalesce(l.code, -1) END AS INTEGER) AS plan_code
FROM u LEFT JOIN first_props p ON u.user_id = p.user_id
LEFT JOIN levels l ON coalesce(p.subscription_plan, 'unknown') = l.level
"""

MAJORITY_BASELINE_SQL = f"""
WITH {_LAST},
maj AS (SELECT churn_status AS majority FROM last_roles WHERE role = 'train'
        GROUP BY churn_status ORDER BY count(*) DESC, churn_status LIMIT 1)
SELECT r.user_id, r.churn_status AS actual, maj.majority AS predicted FROM last_roles r, maj WHERE r.role = 'evaluation'
"""

MODAL_CARD_BRAND_SQL = """
WITH c AS (SELECT user_id, card_brand, count(*) AS n FROM payment_attempts WHERE user_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY card_brand IS NULL, n DESC, card_brand) AS k FROM c)
SELECT user_id, coalesce(card_brand, 'unknown') AS modal_card_brand FROM r WHERE k = 1
"""

SECURE_TRUE_RATE_SQL = """
WITH t AS (SELECT user_id, lower(regexp_replace(is_3d_secure, '^\\s+|\\s+$', '', 'g')) AS tok
           FROM payment_attempts WHERE user_id IS NOT NULL)
SELECT user_id,
       coalesce(CAST(count(*) FILTER (WHERE tok IN ('true', '1', 'yes')) AS DOUBLE)
                / nullif(count(*) FILTER (WHERE tok IN ('true', '1', 'yes', 'false', '0', 'no')), 0), 0.0) AS true_rate,
       count(*) FILTER (WHERE tok IN ('true', '1', 'yes', 'false', '0', 'no')) AS recognized
FROM t GROUP BY user_id
"""
