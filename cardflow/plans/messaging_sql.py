"""DuckDB SQL for published and decoded messages."""

from cardflow.plans.common_sql import parse_or_null
from cardflow.schemas import ID, MONEY, TIME, TRANSACTIONS

_TEXT_FIELDS = ", ".join(
    f"'{name}', coalesce(raw.{name}, '')" for name in TRANSACTIONS.columns
)

FILE_MESSAGES = f"""
SELECT coalesce(raw.transaction_id, '') AS transaction_id,
       {parse_or_null("raw.timestamp", TIME)} AS timestamp,
       json_object({_TEXT_FIELDS})::VARCHAR AS payload
FROM raw_card_transactions raw
WHERE {parse_or_null("raw.timestamp", TIME)} IS NOT NULL
"""

TABLE_MESSAGES = """
SELECT row_number() OVER (ORDER BY timestamp NULLS FIRST, transaction_id) AS message_no,
       transaction_id, card_id,
       json_object(
           'transaction_id', transaction_id, 'card_id', card_id, 'merchant_name', merchant_name,
           'timestamp', strftime(timestamp, '%Y-%m-%d %H:%M:%S'), 'amount', amount::VARCHAR,
           'location', location, 'transaction_type', transaction_type,
           'related_transaction_id', related_transaction_id
       )::VARCHAR AS payload
FROM card_transactions
"""

DECODED_MESSAGES = f"""
SELECT message_offset, body IS NOT NULL AS is_object,
       {parse_or_null("(body ->> 'transaction_id')", ID)} AS transaction_id,
       {parse_or_null("(body ->> 'card_id')", ID)} AS card_id,
       body ->> 'merchant_name' AS merchant_name,
       {parse_or_null("(body ->> 'timestamp')", TIME)} AS timestamp,
       CASE WHEN NOT json_exists(body, 'amount') THEN 0
            ELSE {parse_or_null("(body ->> 'amount')", MONEY)} END::DECIMAL(12, 2) AS amount,
       body ->> 'location' AS location,
       body ->> 'transaction_type' AS transaction_type,
       body ->> 'related_transaction_id' AS related_transaction_id
FROM (
    SELECT message_offset,
           CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload END AS body
    FROM topic_messages
)
"""
