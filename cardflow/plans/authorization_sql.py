"""DuckDB reference queries for transaction and message authorization."""

from cardflow.plans.common_sql import authorization_ctes, near, screening_query
from cardflow.plans.messaging_sql import DECODED_MESSAGES
from cardflow.plans.monitoring_sql import MESSAGES_WITHOUT_RESENDS
from cardflow.schemas import DECISIONS, TRANSACTIONS

_TABLE_DECISIONS_CTE = (
    f"WITH RECURSIVE {authorization_ctes('decisions', 'card_transactions')}"
)
_TOPIC_DECISIONS_CTE = f"WITH RECURSIVE {authorization_ctes('decisions', f'({DECODED_MESSAGES})', 'message_offset')}"

SCREENED_TRANSACTIONS = f"""
SELECT transaction_id, customer_id, home_zip, merchant_zip,
       2 * abs(amount) >= credit_limit AS large_amount, {near()} AS location_ok
FROM ({screening_query("card_transactions")})
"""

TABLE_DECISIONS = (
    f"{_TABLE_DECISIONS_CTE} SELECT {', '.join(DECISIONS.columns)} FROM decisions"
)

EXPLAINED_DECLINES = f"""
{_TABLE_DECISIONS_CTE}
SELECT transaction_id, card_id,
       CASE WHEN large_amount THEN 'amount' WHEN far_away THEN 'location' ELSE 'limit' END AS reason,
       large_amount, far_away, over_limit, (credit_limit - balance)::DECIMAL(18, 2) AS available
FROM decisions WHERE status = 'declined'
"""

MESSAGE_DECISIONS = f"""
{_TOPIC_DECISIONS_CTE}
SELECT message_offset, transaction_id, card_id, amount, status, pending_balance FROM decisions
"""

MESSAGE_DECISIONS_PER_CARD = f"""
{_TOPIC_DECISIONS_CTE}
SELECT card_id,
       count(*) FILTER (status = 'pending') AS pending_count,
       count(*) FILTER (status = 'declined') AS declined_count,
       max(message_offset) AS last_offset,
       arg_max(pending_balance, message_offset) AS pending_balance
FROM decisions GROUP BY card_id
"""

DEDUPLICATED_MESSAGE_DECISIONS = f"""
WITH RECURSIVE firsts AS (
    SELECT * FROM ({DECODED_MESSAGES}) SEMI JOIN ({MESSAGES_WITHOUT_RESENDS}) USING (message_offset)
),
{authorization_ctes("decisions", "firsts", "message_offset")}
SELECT message_offset, transaction_id, card_id, amount, status, pending_balance FROM decisions
"""

_REJECTION_REASON = """CASE
    WHEN card_id IS NULL THEN 'bad_card_id'
    WHEN amount IS NULL THEN 'bad_amount'
    WHEN NOT known THEN 'unknown_card'
    WHEN credit_limit IS NULL OR current_balance IS NULL THEN 'incomplete_card'
    WHEN home_zip IS NULL THEN 'no_home_zip'
    WHEN merchant_zip IS NULL THEN 'no_location' END"""

REJECTED_TRANSACTIONS = f"""
SELECT {", ".join(TRANSACTIONS.columns)}, {_REJECTION_REASON} AS reason
FROM ({screening_query("card_transactions")}) WHERE reason IS NOT NULL
"""

REJECTED_MESSAGES = f"""
SELECT message_offset, if(is_object, {_REJECTION_REASON}, 'malformed') AS reason, payload
FROM ({screening_query(f"({DECODED_MESSAGES})")}) JOIN topic_messages USING (message_offset)
WHERE reason IS NOT NULL
"""
