"""DuckDB SQL for the results of the end-to-end processing cycle."""

from cardflow.plans.common_sql import authorization_ctes, settlement_ctes
from cardflow.plans.serving_sql import VALIDATED_DELIVERY
from cardflow.schemas import DELIVERY_TABLES

_CYCLE_CTES = f"WITH RECURSIVE {authorization_ctes('decisions', 'card_transactions')}, {settlement_ctes('decisions')}"

CARDS_AFTER_CYCLE = f"""
{_CYCLE_CTES}
SELECT card_id, customer_id, new_limit AS credit_limit, new_balance AS current_balance,
       credit_score + score_change AS credit_score
FROM cut
"""

CUSTOMERS_AFTER_CYCLE = f"""
{_CYCLE_CTES}
SELECT customer_id,
       count(*) FILTER (status = 'pending') AS approved_count,
       count(*) FILTER (status = 'declined') AS declined_count,
       total_balance, credit_score + score_change AS credit_score
FROM rescored LEFT JOIN decisions USING (customer_id)
GROUP BY ALL
"""

_PUBLISHED_CARDS = f"""
{_CYCLE_CTES}
SELECT card_id, cut.customer_id,
       count(*) FILTER (status = 'pending') AS approved_count,
       count(*) FILTER (status = 'declined') AS declined_count,
       new_limit AS credit_limit, new_balance AS current_balance, credit_score + score_change AS credit_score
FROM cut LEFT JOIN decisions USING (card_id)
GROUP BY ALL
"""
_LOADED_TABLES = ", ".join(
    f"{table.name} AS (SELECT * FROM loaded_{table.name})" for table in DELIVERY_TABLES
)

CARDS_OF_TWO_PERIODS = f"""
SELECT 1 AS period, * FROM ({_PUBLISHED_CARDS})
UNION ALL
(WITH {VALIDATED_DELIVERY}, {_LOADED_TABLES} SELECT 2, * FROM ({_PUBLISHED_CARDS}))
"""
