"""DuckDB SQL for the settlement results."""

from cardflow.plans.common_sql import settlement_ctes, csv_round_trip_columns
from cardflow.plans.serving_sql import LOADED_DECISIONS
from cardflow.schemas import CARDS, CUSTOMERS, DECISION_LOG

_APPROVED = """
    SELECT * REPLACE (if(status = 'pending', 'approved', status) AS status)
    FROM stream_transactions"""

APPROVED_TRANSACTIONS = (
    f"SELECT {csv_round_trip_columns(DECISION_LOG)} FROM ({_APPROVED})"
)

SETTLED_CARDS = f"""
WITH {settlement_ctes()}
SELECT {csv_round_trip_columns(CARDS)}
FROM (SELECT * REPLACE (new_limit AS credit_limit, new_balance AS current_balance) FROM cut)
"""

CUSTOMERS_SETTLED_FROM_KEYED_LOG = f"""
WITH keyed AS ({LOADED_DECISIONS}), {settlement_ctes("keyed")}
SELECT {csv_round_trip_columns(CUSTOMERS)}
FROM (SELECT * REPLACE (credit_score + score_change AS credit_score) FROM rescored)
"""

CUSTOMER_UTILIZATION = f"""
WITH {settlement_ctes()}
SELECT customer_id, card_count, total_balance, total_limit,
       CASE WHEN score_change <> 0
            THEN (100 * total_balance)::DOUBLE / total_limit::DOUBLE END AS utilization,
       score_change, credit_score + score_change AS new_score
FROM rescored
"""

LIMIT_CUTS = f"""
WITH {settlement_ctes()}
SELECT card_id, customer_id, score_change, credit_limit AS old_limit, new_limit, new_balance,
       coalesce(new_balance > new_limit, false) AS over_limit
FROM cut WHERE score_change < 0
"""

RESULT_PREVIEW = f"""
WITH {settlement_ctes()},
shown AS (
    SELECT 'batch_transactions' AS result_name, transaction_id AS id, status FROM ({_APPROVED})
    UNION ALL BY NAME
    SELECT 'cards_updated' AS result_name, card_id AS id, new_balance AS balance FROM cut
    UNION ALL BY NAME
    SELECT 'customers_updated' AS result_name, customer_id AS id,
           credit_score + score_change AS credit_score
    FROM rescored
)
SELECT result_name,
       row_number() OVER (PARTITION BY result_name ORDER BY id, status NULLS FIRST)::INT AS row_no,
       id, status, balance, credit_score
FROM shown WHERE id IS NOT NULL
QUALIFY row_no <= 5
"""
