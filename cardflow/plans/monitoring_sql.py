"""DuckDB SQL for the final results of the streaming jobs."""

from cardflow.plans.common_sql import ACCEPTED, DECIDED, MERCHANT, total
from cardflow.plans.messaging_sql import DECODED_MESSAGES

_MESSAGES = f"({DECODED_MESSAGES}) JOIN topic_messages USING (message_offset)"

MESSAGES_WITHOUT_RESENDS = f"""
SELECT message_offset, transaction_id, payload FROM {_MESSAGES}
QUALIFY transaction_id IS NULL
     OR message_offset = min(message_offset) OVER (PARTITION BY transaction_id)
"""

DAILY_MESSAGE_LAG = f"""
SELECT received_at::DATE AS received_day, count(*) AS messages,
       count(*) FILTER (lag IS NULL) AS untimed,
       count(*) FILTER (lag > 60) AS over_minute,
       count(*) FILTER (lag > 3600) AS over_hour,
       count(*) FILTER (lag > 86400) AS over_day,
       max(lag) AS max_lag_seconds
FROM (SELECT received_at, date_diff('second', timestamp, received_at) AS lag FROM {_MESSAGES})
GROUP BY ALL
"""

HOURLY_DECLINE_RATES = f"""
SELECT date_trunc('hour', timestamp) AS hour_start, card_type_id, count(*) AS decisions,
       count(*) FILTER (status = 'declined') AS declined, declined / decisions AS decline_rate,
       {total("amount", ACCEPTED)} AS accepted_amount
FROM stream_transactions LEFT JOIN cards USING (card_id)
WHERE {DECIDED} AND timestamp IS NOT NULL
GROUP BY hour_start, card_type_id
"""

VELOCITY_ALERTS = f"""
SELECT card_id, window_start, count(*) AS transaction_count, {total("amount")} AS total_amount
FROM (
    SELECT card_id, amount, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot,
           unnest([slot, slot - INTERVAL 5 MINUTE]) AS window_start
    FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
)
GROUP BY ALL HAVING count(*) >= 5
"""

CARD_SESSIONS = f"""
WITH paused AS (
    SELECT *, date_diff('second', lag(timestamp) OVER card, timestamp) AS pause
    FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
    WINDOW card AS (PARTITION BY card_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY card_id ORDER BY timestamp) AS visit
    FROM paused
)
SELECT card_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS transaction_count, {total("amount")} AS total_amount
FROM numbered GROUP BY card_id, visit
"""

DECLINE_RETRIES = f"""
WITH attempts AS (
    SELECT *, {MERCHANT} AS merchant FROM stream_transactions WHERE amount > 0
)
SELECT d.transaction_id AS declined_id, r.transaction_id AS retry_id,
       date_diff('second', d.timestamp, r.timestamp) AS gap_seconds
FROM attempts d JOIN attempts r USING (card_id, merchant)
WHERE d.status = 'declined' AND r.{ACCEPTED} AND d.transaction_id <> r.transaction_id
  AND gap_seconds BETWEEN 1 AND 900
QUALIFY row_number() OVER (PARTITION BY declined_id ORDER BY gap_seconds, retry_id) = 1
"""

LIVE_BALANCES = f"""
SELECT card_id, count(amount) AS hold_count,
       (current_balance + {total("amount")})::DECIMAL(18, 2) AS live_balance,
       (credit_limit - live_balance)::DECIMAL(18, 2) AS available
FROM cards
LEFT JOIN (
    SELECT DISTINCT transaction_id, card_id, amount FROM stream_transactions
    WHERE {ACCEPTED} AND transaction_id IS NOT NULL
) USING (card_id)
GROUP BY card_id, current_balance, credit_limit
"""
