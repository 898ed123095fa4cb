"""DuckDB reference queries for the cohort jobs in ``cohorts.py``."""

from retention.plans.sql_fragments import FIRST_PROPS

_LABELLED = f"""
{FIRST_PROPS},
labelled_users AS (
  SELECT DISTINCT s.user_id, s.churn_status, p.signup
  FROM subscribers s JOIN first_props p ON s.user_id = p.user_id
  WHERE s.split = 'train' AND p.signup IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY signup, user_id) - 1 AS r, count(*) OVER () AS n FROM labelled_users),
blocked AS (SELECT *, n // 6 AS b FROM ranked),
fold_rows AS (
  SELECT f.fold, user_id, churn_status, signup, r,
         CASE WHEN r < n - (4 - f.fold) * b THEN 'train'
              WHEN r < n - (4 - f.fold) * b + b THEN 'tuning'
              WHEN r < n - (4 - f.fold) * b + 2 * b THEN 'evaluation' END AS role
  FROM blocked, (VALUES (0), (1), (2)) f(fold)
),
folds AS (SELECT * FROM fold_rows WHERE role IS NOT NULL)"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH {_LABELLED}
SELECT CAST(fold AS INTEGER) AS fold, user_id, role, signup FROM folds
"""

FOLD_BOUNDS_SQL = f"""
WITH {_LABELLED},
agg AS (
  SELECT fold, role, count(*) AS rows, min(signup) AS first_signup, max(signup) AS last_signup,
         min(r) AS lo, max(r) AS hi,
         CASE role WHEN 'train' THEN 0 WHEN 'tuning' THEN 1 ELSE 2 END AS o
  FROM folds GROUP BY fold, role
)
SELECT CAST(fold AS INTEGER) AS fold, role, rows, first_signup, last_signup,
       CASE WHEN role = 'train' THEN true
            ELSE coalesce(lo > lag(hi) OVER (PARTITION BY fold ORDER BY o), false) END AS ordered
FROM agg
"""

# Fold rows, then every distinct subscriber with its last-fold cohort (CTE ``cohorts``).
COHORT_CTES = f"""{_LABELLED},
cohort_users AS (SELECT DISTINCT user_id, split FROM subscribers),
last_fold AS (SELECT user_id, role FROM folds WHERE fold = 2),
cohorts AS (
  SELECT u.user_id,
         CASE WHEN u.split = 'test' THEN 'test'
              WHEN l.role = 'train' THEN 'historical_train'
              WHEN l.role = 'tuning' THEN 'tuning'
              WHEN l.role = 'evaluation' THEN 'final_evaluation'
              ELSE 'unused' END AS cohort
  FROM cohort_users u LEFT JOIN last_fold l ON u.user_id = l.user_id
)"""

STACKED_COHORTS_SQL = f"""
WITH {COHORT_CTES}
SELECT user_id, cohort FROM cohorts
"""

CUTOFF_SPLIT_SQL = f"""
WITH {FIRST_PROPS},
lab AS (
  SELECT DISTINCT s.user_id, p.signup FROM subscribers s JOIN first_props p ON s.user_id = p.user_id
  WHERE s.split = 'train' AND p.signup IS NOT NULL
),
c AS (SELECT max(signup) - INTERVAL 30 DAY AS cutoff FROM lab)
SELECT user_id, CASE WHEN signup < cutoff THEN 'train' ELSE 'validation' END AS side, signup FROM lab, c
"""

SUBSCRIBER_CHECKS_SQL = """
WITH d AS (SELECT DISTINCT user_id, churn_status, split FROM subscribers),
v AS (SELECT user_id, count(*) AS variants FROM d GROUP BY user_id),
per AS (
  SELECT split, count(*) AS rows, count(DISTINCT user_id) AS distinct_users,
         count(*) FILTER (WHERE CASE WHEN split = 'train'
                                     THEN churn_status IS NULL OR churn_status NOT IN ('not_churned', 'vol_churn', 'invol_churn')
                                     WHEN split = 'test' THEN churn_status IS NOT NULL ELSE false END) AS bad_labels
  FROM subscribers GROUP BY split
),
dd AS (
  SELECT d.split, count(*) AS distinct_rows, count(DISTINCT CASE WHEN v.variants > 1 THEN d.user_id END) AS conflicting_ids
  FROM d JOIN v ON d.user_id = v.user_id GROUP BY d.split
)
SELECT per.split, rows, distinct_users, rows - distinct_rows AS repeated_rows, conflicting_ids, bad_labels
FROM per LEFT JOIN dd ON per.split = dd.split
"""

SOURCE_COUNTS_SQL = """
SELECT 'subscribers' AS table_name, count(*) AS rows, count(DISTINCT user_id) AS distinct_users,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user_ids FROM subscribers
UNION ALL SELECT 'user_properties', count(*), count(DISTINCT user_id), count(*) FILTER (WHERE user_id IS NULL) FROM user_properties
UNION ALL SELECT 'quiz_answers', count(*), count(DISTINCT user_id), count(*) FILTER (WHERE user_id IS NULL) FROM quiz_answers
UNION ALL SELECT 'payment_attempts', count(*), count(DISTINCT user_id), count(*) FILTER (WHERE user_id IS NULL) FROM payment_attempts
UNION ALL SELECT 'purchases', count(*), count(DISTINCT user_id), count(*) FILTER (WHERE user_id IS NULL) FROM purchases
"""
