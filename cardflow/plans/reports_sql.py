"""DuckDB SQL for the card, merchant and portfolio reports."""

from cardflow.plans.common_sql import (
    ACCEPTED,
    DECIDED,
    ISSUE_DAY,
    MERCHANT,
    MONTH,
    POSTINGS,
    region_of,
    settlement_ctes,
    total,
)

MONTHLY_STATEMENTS = f"""
WITH calendar AS (
    SELECT card_id, current_balance, make_date(2025, unnest(range(1, 7)), 1) AS month_start FROM cards
)
SELECT card_id, month_start,
       (current_balance + {total("amount", "timestamp < month_start")})::DECIMAL(18, 2)
       AS opening_balance,
       {total("amount", f"{MONTH} = month_start AND amount > 0")} AS charges,
       {total("-amount", f"{MONTH} = month_start AND amount < 0")} AS credits,
       count(*) FILTER ({MONTH} = month_start) AS posting_count,
       (opening_balance + charges - credits)::DECIMAL(18, 2) AS closing_balance
FROM calendar LEFT JOIN ({POSTINGS}) USING (card_id)
GROUP BY card_id, month_start, current_balance
"""

AGED_BALANCES = f"""
WITH entries AS (
    SELECT card_id, amount, DATE '2025-06-30' - timestamp::DATE AS age FROM ({POSTINGS}) WHERE age >= 0
    UNION ALL SELECT card_id, current_balance, NULL FROM cards
),
debts AS (
    SELECT *, least(greatest(amount, 0), greatest(0,
        sum(greatest(amount, 0)) OVER (PARTITION BY card_id ORDER BY age DESC NULLS FIRST ROWS UNBOUNDED PRECEDING)
        + sum(least(amount, 0)) OVER (PARTITION BY card_id))) AS unpaid
    FROM entries WHERE card_id IN (SELECT card_id FROM cards WHERE current_balance IS NOT NULL)
)
SELECT card_id, {total("unpaid", "age <= 30")} AS days_0_30,
       {total("unpaid", "age BETWEEN 31 AND 60")} AS days_31_60,
       {total("unpaid", "age BETWEEN 61 AND 90")} AS days_61_90,
       {total("unpaid", "age > 90")} AS days_over_90, {total("unpaid", "age IS NULL")} AS opening_unpaid,
       greatest(-sum(amount), 0)::DECIMAL(18, 2) AS unused_credit, {total("amount")} AS balance
FROM debts GROUP BY card_id
"""

TIER_MIGRATIONS = f"""
WITH balances AS (
    SELECT card_id, customer_id, credit_limit, month_start,
           current_balance + {total("amount", "timestamp < month_start")} AS balance
    FROM (SELECT *, make_date(2025, unnest(range(1, 8)), 1) AS month_start FROM cards)
    LEFT JOIN ({POSTINGS}) USING (card_id)
    GROUP BY card_id, customer_id, credit_limit, month_start, current_balance
),
tiers AS (
    SELECT customer_id, month_start, 1 + len([pct FOR pct IN [10, 20, 30, 50, 70] IF 100 * owed > pct * lent]) AS tier
    FROM (SELECT customer_id, month_start, sum(balance) AS owed, sum(credit_limit) AS lent FROM balances GROUP BY ALL)
    JOIN customers USING (customer_id) WHERE owed IS NOT NULL AND lent > 0
)
SELECT a.month_start, a.tier::INT AS from_tier, b.tier::INT AS to_tier, count(*) AS customer_count,
       count(*) / sum(count(*)) OVER (PARTITION BY a.month_start, a.tier) AS share
FROM tiers a JOIN tiers b ON a.customer_id = b.customer_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
GROUP BY a.month_start, a.tier, b.tier
"""

AVERAGE_DAILY_BALANCES = f"""
WITH calendar AS (
    SELECT *, DATE '2025-01-01' + unnest(range(181))::INT AS day
    FROM cards WHERE current_balance IS NOT NULL
),
balances AS (
    SELECT card_id, day, credit_limit,
           current_balance + {total("amount", "timestamp::DATE <= day")} AS balance
    FROM calendar LEFT JOIN ({POSTINGS}) USING (card_id)
    GROUP BY card_id, day, credit_limit, current_balance
)
SELECT card_id, sum(balance)::DOUBLE / 181 AS average_balance,
       max(balance)::DECIMAL(18, 2) AS peak_balance,
       first(day ORDER BY balance DESC, day) AS peak_day,
       sum((balance > credit_limit)::INT)::INT AS days_over_limit
FROM balances GROUP BY card_id
"""

MERCHANT_DECLINE_RATES = f"""
SELECT {MERCHANT} AS merchant, count(*) AS decisions,
       count(*) FILTER (status = 'declined') AS declined, declined / decisions AS decline_rate,
       count(DISTINCT card_id) FILTER (status = 'declined') AS declined_cards,
       {total("amount", "status = 'declined' AND amount > 0")} AS lost_amount
FROM stream_transactions WHERE {DECIDED} AND merchant IS NOT NULL
GROUP BY merchant
"""

TOP_MERCHANTS = f"""
WITH sales AS (
    SELECT {region_of("location")} AS region, {MONTH} AS month_start, {MERCHANT} AS merchant,
           {total("amount")} AS charges
    FROM ({POSTINGS}) WHERE amount > 0 GROUP BY ALL
)
SELECT region, month_start,
       row_number() OVER (market ORDER BY charges DESC, merchant)::INT AS rank_no, merchant, charges,
       charges::DOUBLE / (sum(charges) OVER market)::DOUBLE AS spend_share
FROM sales WHERE region IS NOT NULL AND merchant IS NOT NULL
WINDOW market AS (PARTITION BY region, month_start)
QUALIFY rank_no <= 10
"""

MERCHANT_PAIRS = f"""
WITH uses AS (
    SELECT DISTINCT customer_id, {MERCHANT} AS merchant
    FROM card_transactions JOIN cards USING (card_id)
    WHERE amount > 0 AND customer_id IS NOT NULL AND merchant IS NOT NULL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY merchant) AS reach FROM uses)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS shared_customers,
       count(*) * (SELECT count(DISTINCT customer_id) FROM uses) / (a.reach * b.reach) AS lift
FROM sized a JOIN sized b USING (customer_id) WHERE a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.reach, b.reach HAVING count(*) >= 10
"""

MERCHANT_NAME_VARIANTS = f"""
WITH names AS (
    SELECT {MERCHANT} AS merchant, count(*) AS row_count, length(merchant) AS size,
           [left(merchant, i) || substring(merchant, i + 2) FOR i IN range(size)] AS deletions
    FROM card_transactions WHERE merchant IS NOT NULL GROUP BY merchant
)
SELECT a.merchant, a.row_count, b.merchant AS usual_name, b.row_count AS usual_count
FROM names a JOIN names b ON b.row_count > a.row_count AND abs(a.size - b.size) <= 1
WHERE list_contains(a.deletions, b.merchant) OR list_contains(b.deletions, a.merchant)
   OR list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.deletions, b.deletions)])
QUALIFY row_number() OVER (PARTITION BY a.merchant ORDER BY b.row_count DESC, b.merchant) = 1
"""

REGION_FLOWS = f"""
SELECT *, total_amount::DOUBLE / (sum(total_amount) OVER home)::DOUBLE AS home_share
FROM (
    SELECT {region_of("address")} AS home_region, {region_of("location")} AS merchant_region,
           count(*) AS charge_count, count(DISTINCT card_id) AS card_count,
           {total("amount")} AS total_amount
    FROM card_transactions LEFT JOIN cards USING (card_id) LEFT JOIN customers USING (customer_id)
    WHERE amount > 0 GROUP BY ALL
)
WINDOW home AS (PARTITION BY home_region)
"""

PORTFOLIO_EXPOSURE = f"""
WITH {settlement_ctes()},
placed AS (
    SELECT *, {region_of("address")} AS home_region
    FROM posted LEFT JOIN customers USING (customer_id)
)
SELECT ['type_region', 'type', 'region', 'all'][grouping(card_type_id, home_region) + 1] AS grouped_by,
       card_type_id, home_region, count(*) AS card_count,
       {total("credit_limit")} AS total_limit, {total("new_balance")} AS total_balance,
       count(*) FILTER (new_balance > credit_limit) AS over_limit_cards,
       CASE WHEN total_limit > 0
            THEN (100 * total_balance)::DOUBLE / total_limit::DOUBLE END AS utilization
FROM placed GROUP BY CUBE (card_type_id, home_region) HAVING count(*) > 0
"""

CARD_TYPE_ELIGIBILITY = f"""
WITH {settlement_ctes()}
SELECT card_type_id,
       CASE WHEN credit_score < credit_score_min THEN 'below'
            WHEN credit_score > credit_score_max THEN 'above' ELSE 'within' END AS fit_before,
       CASE WHEN credit_score + score_change < credit_score_min THEN 'below'
            WHEN credit_score + score_change > credit_score_max THEN 'above'
            ELSE 'within' END AS fit_after,
       count(*) AS card_count
FROM cut JOIN credit_card_types USING (card_type_id)
WHERE credit_score IS NOT NULL GROUP BY ALL
"""

REWARDS_AND_FEES = f"""
WITH spending AS (
    SELECT card_id, card_type_id, {total("amount", f"{ACCEPTED} AND amount > 0")} AS spent
    FROM cards LEFT JOIN stream_transactions USING (card_id) GROUP BY ALL
)
SELECT card_type_id, name, count(card_id) AS card_count, {total("spent")} AS charges,
       {total("round(spent::DECIMAL(30, 2) * rewards_rate, 2)")} AS rewards,
       (count(card_id) * coalesce(annual_fee, 0))::DECIMAL(18, 2) AS fees
FROM credit_card_types LEFT JOIN spending USING (card_type_id)
GROUP BY card_type_id, name, annual_fee
"""

COHORT_ACTIVITY = f"""
WITH cohorts AS (
    SELECT card_id, date_trunc('quarter', {ISSUE_DAY})::DATE AS cohort_start,
           count(*) OVER (PARTITION BY cohort_start) AS cohort_cards
    FROM cards WHERE cohort_start IS NOT NULL
)
SELECT cohort_start, {MONTH} AS month_start, cohort_cards, count(DISTINCT card_id) AS active_cards,
       active_cards / cohort_cards AS active_share, {total("amount")} AS total_amount
FROM card_transactions JOIN cohorts USING (card_id)
WHERE amount > 0 AND timestamp IS NOT NULL
GROUP BY cohort_start, month_start, cohort_cards
"""
