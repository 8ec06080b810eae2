"""DuckDB SQL for the what-if analyses."""

from cardflow.plans.common_sql import (
    MONTH,
    reduced_limit,
    decidable_query,
    authorization_ctes,
    near,
    score_change,
    settlement_ctes,
    total,
)

POLICY_OUTCOMES = f"""
WITH RECURSIVE policies AS (
    SELECT amount_pct, unnest([0, 1, 2]) AS zip_prefix FROM (SELECT unnest([25, 50, 75]) AS amount_pct)
),
steps AS MATERIALIZED ({decidable_query("card_transactions")}),
walk(amount_pct, zip_prefix, card_id, step, balance, passed, moved) AS (
    SELECT amount_pct, zip_prefix, card_id, step, current_balance::DECIMAL(18, 2),
           NULL::BOOLEAN, amount
    FROM steps, policies WHERE step = 1
    UNION ALL
    SELECT amount_pct, zip_prefix, card_id, step + 1, if(ok, balance + amount, balance), ok, amount
    FROM (
        SELECT *, 100 * abs(amount) < amount_pct * credit_limit AND {near("zip_prefix")}
                  AND balance + amount <= credit_limit AS ok
        FROM walk JOIN steps USING (card_id, step)
    )
),
today AS (SELECT card_id, step, passed AS usual FROM walk WHERE amount_pct = 50 AND zip_prefix = 1)
SELECT amount_pct, zip_prefix, count(*) FILTER (passed) AS accepted,
       count(*) FILTER (NOT passed) AS declined, {total("moved", "passed")} AS accepted_amount,
       count(*) FILTER (passed <> usual) AS changed
FROM policies LEFT JOIN walk USING (amount_pct, zip_prefix) LEFT JOIN today USING (card_id, step)
GROUP BY ALL
"""

ORDER_DEPENDENT_DECISIONS = f"""
WITH RECURSIVE {authorization_ctes("arrival", "card_transactions", "transaction_id")},
{authorization_ctes("event", "card_transactions")}
SELECT transaction_id, card_id, amount, arrival.status AS arrival_status, event.status AS event_status
FROM arrival JOIN event USING (transaction_id, card_id, amount)
WHERE arrival.status <> event.status
"""

LIMIT_SHORTFALLS = f"""
WITH RECURSIVE {authorization_ctes("decisions", "card_transactions")},
tried(card_id, tried_limit) AS (
    SELECT DISTINCT card_id, credit_limit::DECIMAL(18, 2) FROM decisions
    UNION ALL
    SELECT card_id, max(reached)::DECIMAL(18, 2)
    FROM (
        SELECT card_id, tried_limit, current_balance + sum(amount) OVER (PARTITION BY card_id ORDER BY step) AS reached
        FROM decisions JOIN tried USING (card_id) WHERE 2 * abs(amount) < tried_limit AND NOT far_away
    )
    WHERE reached > tried_limit GROUP BY card_id
)
SELECT card_id, credit_limit, max(tried_limit) AS needed_limit, arg_min(transaction_id, step) AS first_declined_id
FROM decisions JOIN tried USING (card_id)
WHERE over_limit AND NOT large_amount AND NOT far_away
GROUP BY ALL
"""


def _monthly_cycle_ctes(month: int) -> str:
    transactions = (
        f"(SELECT * FROM card_transactions WHERE {MONTH} = make_date(2025, {month}, 1))"
    )
    return f"""
{authorization_ctes(f"decisions{month}", transactions, cards=f"state{month - 1}")},
{settlement_ctes(f"decisions{month}", f"state{month - 1}", str(month))},
state{month} AS MATERIALIZED (
    SELECT card_id, customer_id, new_limit AS credit_limit, new_balance AS current_balance,
           score + score_change AS score
    FROM cut{month}
)"""


CARDS_AFTER_MONTHLY_CYCLES = f"""
WITH RECURSIVE state0 AS (
    SELECT cards.*, credit_score AS score FROM cards JOIN customers USING (customer_id)
),
{", ".join(map(_monthly_cycle_ctes, range(1, 7)))}
SELECT card_id, credit_limit, current_balance, score AS credit_score FROM state6
"""

PROJECTED_LIMITS = f"""
WITH RECURSIVE walk(customer_id, cuts, credit_limit, current_balance) AS (
    SELECT customer_id, 0, credit_limit::DECIMAL(18, 2), current_balance
    FROM cards WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT customer_id, cuts + 1, {reduced_limit("credit_limit", "change")} AS new_limit, current_balance
    FROM (
        SELECT *, sum(current_balance) OVER owner AS balances, sum(credit_limit) OVER owner AS limits,
               {score_change("balances", "limits")} AS change
        FROM walk WINDOW owner AS (PARTITION BY customer_id)
    )
    QUALIFY bool_or(new_limit <> credit_limit) OVER (PARTITION BY customer_id)
),
totals AS (SELECT customer_id, cuts, sum(credit_limit)::DECIMAL(18, 2) AS limits FROM walk GROUP BY ALL)
SELECT customer_id, max(cuts) AS rounds, arg_min(limits, cuts) AS opening_limit,
       arg_max(limits, cuts) AS final_limit
FROM totals GROUP BY customer_id
"""
