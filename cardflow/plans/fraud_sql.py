"""DuckDB SQL for fraud signals and link analysis."""

from cardflow.plans.common_sql import (
    DECIDED,
    ISSUE_DAY,
    MERCHANT,
    MONTH,
    region_of,
    total,
    parse_or_null,
)
from cardflow.schemas import ID

MATCHED_REFUNDS = f"""
WITH judged AS (
    SELECT c.transaction_id, {parse_or_null("c.related_transaction_id", ID)} AS original_id,
           c.amount, o.amount AS charged,
           CASE WHEN original_id IS NULL THEN 'bad_reference'
                WHEN o.transaction_id IS NULL THEN 'not_found'
                WHEN o.amount IS NULL OR o.amount <= 0 THEN 'not_a_charge'
                WHEN coalesce(o.card_id <> c.card_id, true) THEN 'other_card'
                WHEN c.timestamp < o.timestamp THEN 'before_charge' END AS flaw
    FROM card_transactions c
    LEFT JOIN card_transactions o ON o.transaction_id = {parse_or_null("c.related_transaction_id", ID)}
    WHERE c.amount < 0 AND trim(c.related_transaction_id, ' ') <> ''
),
plausible AS (
    SELECT *, sum(-amount) OVER (PARTITION BY original_id ORDER BY transaction_id) AS refunded
    FROM judged WHERE flaw IS NULL
)
SELECT transaction_id, original_id, if(refunded > charged, 'excess', 'matched') AS outcome,
       refunded::DECIMAL(18, 2) AS refunded_so_far
FROM plausible
UNION ALL
SELECT transaction_id, original_id, flaw, NULL FROM judged WHERE flaw IS NOT NULL
"""

USE_OUTSIDE_VALIDITY = f"""
SELECT card_id,
       CASE WHEN timestamp::DATE < {ISSUE_DAY} THEN 'before_issue'
            WHEN regexp_full_match(expiration_date, '(0[1-9]|1[0-2])/[0-9][0-9]')
             AND strftime(timestamp, '%Y%m') > '20' || expiration_date[4:5] || expiration_date[1:2]
            THEN 'expired' END AS problem,
       count(*) AS transaction_count, {total("amount")} AS total_amount,
       min(timestamp) AS first_used, max(timestamp) AS last_used
FROM card_transactions JOIN cards USING (card_id)
WHERE problem IS NOT NULL GROUP BY card_id, problem
"""

DOUBLE_CHARGES = f"""
SELECT transaction_id, lag(transaction_id) OVER swipes AS previous_id, card_id, amount,
       date_diff('second', lag(timestamp) OVER swipes, timestamp) AS gap_seconds
FROM card_transactions
WHERE card_id IS NOT NULL AND timestamp IS NOT NULL AND amount > 0 AND {MERCHANT} IS NOT NULL
WINDOW swipes AS (PARTITION BY card_id, {MERCHANT}, amount ORDER BY timestamp, transaction_id)
QUALIFY gap_seconds <= 120
"""

CARD_VELOCITY = """
SELECT transaction_id, card_id,
       count(*) OVER last_hour AS count_1h, count(*) OVER last_day AS count_24h,
       (sum(if(amount > 0, amount, 0)) OVER last_day)::DECIMAL(18, 2) AS charges_24h,
       date_diff('second', lag(timestamp) OVER in_order, timestamp) AS seconds_since_previous
FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
WINDOW in_order AS (PARTITION BY card_id ORDER BY timestamp, transaction_id),
       last_hour AS (PARTITION BY card_id ORDER BY timestamp RANGE INTERVAL 3599 SECOND PRECEDING),
       last_day AS (PARTITION BY card_id ORDER BY timestamp RANGE INTERVAL 86399 SECOND PRECEDING)
"""

REGION_HOPS = f"""
SELECT transaction_id, customer_id, lag(transaction_id) OVER travel AS previous_id,
       lag(region) OVER travel AS from_region, region AS to_region,
       date_diff('second', lag(timestamp) OVER travel, timestamp) AS gap_seconds
FROM (SELECT *, {region_of("location")} AS region FROM card_transactions JOIN cards USING (card_id))
WHERE amount > 0 AND timestamp IS NOT NULL AND region IS NOT NULL AND customer_id IS NOT NULL
WINDOW travel AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
QUALIFY from_region <> to_region AND gap_seconds <= 3600
"""

DECLINE_STREAKS = """
WITH decisions AS (
    SELECT card_id, transaction_id, count(*) = count(*) FILTER (status = 'declined') AS declined
    FROM stream_transactions WHERE card_id IS NOT NULL AND transaction_id IS NOT NULL
    GROUP BY card_id, transaction_id
),
runs AS (
    SELECT *, max(transaction_id) OVER (PARTITION BY card_id) AS final_id,
           row_number() OVER (PARTITION BY card_id ORDER BY transaction_id)
           - row_number() OVER (PARTITION BY card_id, declined ORDER BY transaction_id) AS run
    FROM decisions
)
SELECT card_id, min(transaction_id) AS first_id, max(transaction_id) AS last_id,
       count(*) AS streak_length, last_id = final_id AS still_open
FROM runs WHERE declined GROUP BY card_id, run, final_id HAVING count(*) >= 3
"""

RECURRING_CHARGES = f"""
WITH regular AS (
    SELECT card_id, {MERCHANT} AS merchant, amount, {MONTH} AS billed
    FROM card_transactions
    WHERE card_id IS NOT NULL AND timestamp IS NOT NULL AND amount > 0 AND merchant IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1
),
runs AS (
    SELECT *, year(billed) * 12 + month(billed)
              - row_number() OVER (PARTITION BY card_id, merchant, amount ORDER BY billed) AS run
    FROM regular
)
SELECT card_id, merchant, amount, min(billed) AS first_month, max(billed) AS last_month,
       count(*)::INT AS month_count
FROM runs GROUP BY card_id, merchant, amount, run HAVING count(*) >= 3
"""

AMOUNT_OUTLIERS = """
WITH charges AS (SELECT transaction_id, card_id, amount FROM card_transactions WHERE amount > 0),
medians AS (
    SELECT card_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount
    FROM charges GROUP BY card_id HAVING count(*) >= 10
),
spreads AS (
    SELECT card_id, median_amount,
           list_sort(list(abs(amount - median_amount)))[(count(*) + 1) // 2]::DECIMAL(12, 2)
           AS median_deviation
    FROM charges JOIN medians USING (card_id) GROUP BY card_id, median_amount
)
SELECT * FROM charges JOIN spreads USING (card_id)
WHERE amount > median_amount + 30 * median_deviation
"""

TRANSACTION_CHAINS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT transaction_id, {parse_or_null("related_transaction_id", ID)} AS parent, amount
    FROM card_transactions WHERE parent IN (SELECT transaction_id FROM card_transactions)
),
family(transaction_id, root_id, depth, amount) AS (
    SELECT transaction_id, transaction_id, 0, amount
    FROM card_transactions ANTI JOIN links USING (transaction_id)
    UNION ALL
    SELECT links.transaction_id, root_id, depth + 1, links.amount
    FROM family JOIN links ON links.parent = family.transaction_id
),
nets AS (SELECT root_id, {total("amount")} AS net_amount FROM family GROUP BY root_id)
SELECT transaction_id, root_id, depth, net_amount
FROM links LEFT JOIN family USING (transaction_id) LEFT JOIN nets USING (root_id)
"""

CUSTOMER_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, unnest(['phone', 'email', 'address']) AS kind,
           unnest([regexp_replace(phone_number, '[^0-9]', '', 'g'),
                   lower(trim(email, ' ')), lower(trim(address, ' '))]) AS contact
    FROM customers
),
links AS MATERIALIZED (
    SELECT a.customer_id AS source, b.customer_id AS target
    FROM contacts a JOIN contacts b USING (kind, contact) WHERE contact <> ''
),
reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM customers
    UNION
    SELECT customer_id, target FROM reached JOIN links ON source = other
),
members AS (SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id)
SELECT * FROM members JOIN (
    SELECT group_id, count(DISTINCT customer_id) AS group_size,
           {total("credit_limit")} AS group_limit
    FROM members LEFT JOIN cards USING (customer_id) GROUP BY group_id
) USING (group_id)
"""

_RISK_ITERATION_CTES = ", ".join(f"""
    merchants{n} AS (
        SELECT merchant, count(*) AS card_count, avg(score) AS risk
        FROM edges JOIN scores{n - 1} USING (card_id) GROUP BY merchant
    ),
    scores{n} AS (
        SELECT card_id, 0.15 * min(scores0.score) + 0.85 * avg(risk) AS score
        FROM edges JOIN merchants{n} USING (merchant) JOIN scores0 USING (card_id) GROUP BY card_id
    )""" for n in range(1, 11))

MERCHANT_RISK = f"""
WITH visits AS (
    SELECT card_id, {MERCHANT} AS merchant, status FROM stream_transactions
    WHERE {DECIDED} AND card_id IS NOT NULL AND merchant IS NOT NULL
),
edges AS MATERIALIZED (SELECT DISTINCT card_id, merchant FROM visits),
scores0 AS MATERIALIZED (
    SELECT card_id, avg((status = 'declined')::INT) AS score FROM visits GROUP BY card_id
),
{_RISK_ITERATION_CTES}
SELECT * FROM merchants10
"""
