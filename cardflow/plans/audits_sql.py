"""DuckDB reference queries for the decision log audits."""

from cardflow.plans.common_sql import (
    ACCEPTED,
    near,
    screening_query,
    settlement_ctes,
    total,
)

SUSPECT_DECISIONS = f"""
SELECT transaction_id, card_id, amount,
       CASE WHEN status IS NULL OR NOT {ACCEPTED} THEN 'unknown_status'
            WHEN NOT known THEN 'unknown_card'
            WHEN 2 * abs(amount) >= credit_limit THEN 'large_amount'
            WHEN NOT {near()} THEN 'far_away'
            WHEN pending_balance > credit_limit THEN 'over_limit' END AS finding
FROM ({screening_query("stream_transactions")})
WHERE status IS DISTINCT FROM 'declined' AND finding IS NOT NULL
"""

BALANCE_MISMATCHES = f"""
WITH logged AS (
    SELECT card_id, transaction_id AS last_transaction_id, pending_balance AS logged_balance
    FROM stream_transactions WHERE transaction_id IS NOT NULL AND pending_balance IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY card_id ORDER BY transaction_id DESC, pending_balance DESC) = 1
),
settled AS (
    SELECT card_id,
           (current_balance + {total("amount", ACCEPTED)})::DECIMAL(18, 2) AS settled_balance
    FROM cards JOIN stream_transactions USING (card_id) GROUP BY card_id, current_balance
)
SELECT *, (settled_balance - logged_balance)::DECIMAL(18, 2) AS difference
FROM logged JOIN settled USING (card_id)
WHERE settled_balance IS DISTINCT FROM logged_balance
"""

DOUBLE_POSTINGS = f"""
SELECT card_id, count(*) FILTER (copy = 2) AS repeated_postings, count(*) AS extra_copies,
       {total("-amount")} AS correction
FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, card_id, amount) AS copy
    FROM stream_transactions
    WHERE {ACCEPTED} AND transaction_id IS NOT NULL AND card_id IS NOT NULL AND amount IS NOT NULL
)
WHERE copy > 1 GROUP BY card_id
"""

CONTROL_TOTALS = f"""
WITH {settlement_ctes()}
SELECT CASE WHEN status = 'declined' THEN 'declined'
            WHEN status IS NULL OR NOT {ACCEPTED} THEN 'unknown_status'
            WHEN card_id IN (SELECT card_id FROM cut WHERE new_balance IS NOT NULL) THEN 'posted'
            WHEN card_id IN (SELECT card_id FROM cut) THEN 'no_balance'
            WHEN card_id IN (SELECT card_id FROM cards) THEN 'no_owner'
            ELSE 'unknown_card' END AS fate,
       count(*) AS row_count, {total("amount")} AS total_amount
FROM stream_transactions GROUP BY fate
"""
