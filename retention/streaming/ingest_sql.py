"""DuckDB reference queries for the tables that the streaming jobs write."""

from retention.plans.sql_fragments import CLOCKED_ATTEMPTS, FIRST_PROPS, nan_null, parsed_time

CLEAN_ATTEMPTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM payment_attempts),
p AS (SELECT *, {parsed_time('transaction_time')} AS event_time FROM d)
SELECT user_id, transaction_id, event_time, {nan_null('amount_in_usd')} AS amount_in_usd, failure_code, card_brand,
       bank_name, card_country, received_at AT TIME ZONE 'UTC' AS received_at
FROM p WHERE user_id IS NOT NULL AND event_time IS NOT NULL
"""

PAYMENT_WARNINGS_SQL = f"""
WITH {FIRST_PROPS}, {CLOCKED_ATTEMPTS},
coded AS (
  SELECT user_id, received_at, CASE lower(failure_code)
    WHEN 'insufficient_funds' THEN 'insufficient_funds' WHEN 'card_declined' THEN 'card_declined'
    WHEN 'incorrect_cvc' THEN 'card_details' WHEN 'expired_card' THEN 'card_details' END AS warning
  FROM clocked
)
SELECT user_id, warning, min(received_at) AT TIME ZONE 'UTC' AS warned_at FROM coded WHERE warning IS NOT NULL GROUP BY ALL
"""
