"""Shared DuckDB SQL pieces for the reference queries that test the jobs.

The reference queries read the source tables as views under their own
names and restate each job's result independently of Spark.
"""

# A source time with an explicit offset, as a UTC timestamp; anything else is null.
def parsed_time(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}[+-]\\d{{2}}:\\d{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S%z') AT TIME ZONE 'UTC' END"
    )


def nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def flag(col: str) -> str:
    return f"CASE WHEN lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) IN ('true', '1', 'yes') THEN 1.0 ELSE 0.0 END"


FIRST_PROPS = f"""
props_ranked AS (
  SELECT *, {parsed_time('subscription_start_date')} AS signup,
         row_number() OVER (PARTITION BY user_id ORDER BY loaded_at,
             subscription_start_date NULLS LAST, subscription_plan NULLS LAST,
             country_code NULLS LAST, acquisition_channel NULLS LAST) AS rn
  FROM user_properties
),
first_props AS (SELECT * FROM props_ranked WHERE rn = 1),
anchors AS (SELECT user_id, signup FROM first_props WHERE signup IS NOT NULL)"""


def clocked(table: str, time_col: str, amount_col: str, days: int = 14, name: str = "clocked") -> str:
    limit = days * 86400000000
    return f"""
{name}_rows AS (
  SELECT t.*, {parsed_time(time_col)} AS event_time, {nan_null(amount_col)} AS amount
  FROM {table} t
),
{name} AS (
  SELECT r.*, a.signup, (epoch_us(r.event_time) - epoch_us(a.signup)) / 86400000000.0 AS event_day,
         CAST(r.event_time AS DATE) AS event_date
  FROM {name}_rows r JOIN anchors a ON r.user_id = a.user_id
  WHERE r.event_time IS NOT NULL
    AND epoch_us(r.event_time) - epoch_us(a.signup) >= 0
    AND epoch_us(r.event_time) - epoch_us(a.signup) < {limit}
)"""


CLOCKED_ATTEMPTS = clocked("payment_attempts", "transaction_time", "amount_in_usd")
CLOCKED_PURCHASES = clocked("purchases", "purchase_time", "purchase_amount_dollars", name="clocked_p")
