"""DuckDB expressions and CTEs shared by the jobs' SQL queries."""

from __future__ import annotations

from cardflow.schemas import TEXT, TIME, Field, Table

_SPACE = r"\t-\r\x{85}\p{Z}"
_EVENT_ORDER = "timestamp NULLS FIRST, transaction_id"

ACCEPTED = "status IN ('pending', 'approved')"
DECIDED = "status IN ('pending', 'approved', 'declined')"
MERCHANT = "nullif(lower(trim(merchant_name, ' ')), '')"
MONTH = "date_trunc('month', timestamp)::DATE"


def zip_of(address: str) -> str:
    return f"nullif(regexp_extract({address}, '([^{_SPACE}]+)[{_SPACE}]*$', 1), '')"


def region_of(address: str) -> str:
    return (
        f"CASE WHEN length({zip_of(address)}) >= 5 THEN left({zip_of(address)}, 1) END"
    )


def total(amount: str, condition: str = "true") -> str:
    return f"coalesce(sum({amount}) FILTER ({condition}), 0)::DECIMAL(18, 2)"


def parse_or_null(expr: str, spark_type: str) -> str:
    """Return SQL that parses a string as the given type, yielding null if it is empty or invalid."""
    if spark_type == TEXT:
        return f"nullif({expr}, '')"
    if spark_type == TIME:
        pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
        target_type = "TIMESTAMP"
        expr = f"CASE WHEN ltrim({expr}, ' ') NOT LIKE '0000%' THEN {expr} END"
    else:
        pattern = r"-?\d+(\.\d+)?" if "decimal" in spark_type else r"-?\d+"
        target_type = spark_type
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *{pattern} *') "
        f"THEN try_cast(trim({expr}, ' ') AS {target_type}) END"
    )


def is_bad(field: Field) -> str:
    """Return a SQL predicate that is true when a raw string value is invalid or too long."""
    if field.type == TEXT:
        return f"coalesce(length({field.name}) > {field.max_length}, false)"
    return f"(coalesce({field.name}, '') <> '' AND {parse_or_null(field.name, field.type)} IS NULL)"


def delivered(table: Table, source: str | None = None) -> str:
    """Build a query that casts raw delivery rows to the table's schema and adds a ``bad`` flag."""
    columns = ", ".join(
        f"{parse_or_null(f'raw.{f.name}', f.type)} AS {f.name}" for f in table.fields
    )
    invalid_condition = " OR ".join(map(is_bad, table.fields))
    return f"SELECT {columns}, {invalid_condition} AS bad FROM {source or 'raw_' + table.name} raw"


def csv_round_trip_columns(table: Table) -> str:
    """Return the table's select list, converting empty strings to null."""
    return ", ".join(
        f"nullif({f.name}, '') AS {f.name}" if f.type == TEXT else f.name
        for f in table.fields
    )


def near(prefix_length: str = "1") -> str:
    return (
        "coalesce(length(home_zip) >= 5 AND length(merchant_zip) >= 5 "
        f"AND left(home_zip, {prefix_length}) = left(merchant_zip, {prefix_length}), false)"
    )


def screening_query(transactions: str, cards: str = "cards") -> str:
    """Build a query that enriches transactions with the card, customer, and home and merchant ZIP codes."""
    return f"""
    SELECT t.*, c.card_id IS NOT NULL AS known, c.customer_id, c.credit_limit, c.current_balance,
           {zip_of("o.address")} AS home_zip, {zip_of("t.location")} AS merchant_zip
    FROM {transactions} t
    LEFT JOIN {cards} c ON c.card_id = t.card_id
    LEFT JOIN customers o ON o.customer_id = c.customer_id"""


def decidable_query(
    transactions: str, order_by: str = _EVENT_ORDER, cards: str = "cards"
) -> str:
    """Build a query for transactions that pass screening, with ``step`` as the row number per card."""
    return f"""
    SELECT *, 2 * abs(amount) >= credit_limit AS large_amount, NOT {near()} AS far_away,
           row_number() OVER (PARTITION BY card_id ORDER BY {order_by}) AS step
    FROM ({screening_query(transactions, cards)})
    WHERE amount IS NOT NULL AND credit_limit IS NOT NULL AND current_balance IS NOT NULL
      AND home_zip IS NOT NULL AND merchant_zip IS NOT NULL"""


def authorization_ctes(
    name: str, transactions: str, order_by: str = _EVENT_ORDER, cards: str = "cards"
) -> str:
    """Build the recursive authorization CTEs. The final CTE, ``name``, holds the decisions."""
    return f"""
{name}_rows AS MATERIALIZED ({decidable_query(transactions, order_by, cards)}),
{name}_walk(card_id, step, balance) AS (
    SELECT card_id, step, current_balance::DECIMAL(18, 2) FROM {name}_rows WHERE step = 1
    UNION ALL
    SELECT card_id, step + 1,
           if(large_amount OR far_away OR balance + amount > credit_limit,
              balance, balance + amount)
    FROM {name}_walk JOIN {name}_rows USING (card_id, step)
),
{name} AS (
    SELECT *, balance + amount > credit_limit AS over_limit,
           if(large_amount OR far_away OR over_limit, 'declined', 'pending') AS status,
           if(status = 'pending', balance + amount, balance)::DECIMAL(18, 2) AS pending_balance
    FROM {name}_rows JOIN {name}_walk USING (card_id, step)
)"""


def score_change(balance: str, limit: str) -> str:
    return f"""CASE
        WHEN {balance} IS NULL OR {limit} IS NULL OR {limit} <= 0 THEN 0
        WHEN {balance} <= 0.1 * {limit} THEN 15
        WHEN {balance} <= 0.2 * {limit} THEN 10
        WHEN {balance} <= 0.3 * {limit} THEN 5
        WHEN {balance} <= 0.5 * {limit} THEN -5
        WHEN {balance} <= 0.7 * {limit} THEN -15
        ELSE -25 END"""


def reduced_limit(limit: str, score_delta: str) -> str:
    """Return SQL that reduces a credit limit after a score drop, rounding half-even to the nearest 100.

    DuckDB rounds ties away from zero, so ties that should round toward zero are handled explicitly.
    """
    factor = f"CASE {score_delta} WHEN -5 THEN 0.95 WHEN -15 THEN 0.90 ELSE 0.85 END"
    scaled_limit = f"({limit}::DECIMAL(30, 2) * {factor})"
    return f"""CASE
        WHEN {score_delta} >= 0 THEN {limit}
        WHEN abs({scaled_limit}) % 200 = 50 THEN {scaled_limit} - {scaled_limit} % 200
        ELSE round({scaled_limit}, -2) END::DECIMAL(18, 2)"""


def settlement_ctes(
    decision_log: str = "stream_transactions", cards: str = "cards", suffix: str = ""
) -> str:
    """Build the ``posted``, ``rescored`` and ``cut`` CTEs, appending ``suffix`` to each name."""
    return f"""
posted{suffix} AS (
    SELECT c.*, (current_balance + coalesce(moved, 0))::DECIMAL(18, 2) AS new_balance
    FROM {cards} c
    LEFT JOIN (SELECT card_id, sum(amount) AS moved FROM {decision_log} WHERE {ACCEPTED} GROUP BY ALL)
    USING (card_id)
),
rescored{suffix} AS (
    SELECT *, {score_change("total_balance", "total_limit")} AS score_change
    FROM customers
    JOIN (
        SELECT customer_id, count(*) AS card_count,
               sum(new_balance)::DECIMAL(18, 2) AS total_balance,
               sum(credit_limit)::DECIMAL(18, 2) AS total_limit
        FROM posted{suffix} GROUP BY ALL
    ) USING (customer_id)
),
cut{suffix} AS (
    SELECT p.*, r.credit_score, score_change,
           {reduced_limit("credit_limit", "score_change")} AS new_limit
    FROM posted{suffix} p JOIN rescored{suffix} r USING (customer_id)
)"""


UNIQUE_KEY_LOG = """
    SELECT * FROM stream_transactions WHERE transaction_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1"""

POSTINGS = f"""
    SELECT * FROM stream_transactions
    WHERE {ACCEPTED} AND amount IS NOT NULL AND timestamp IS NOT NULL"""

ISSUE_DAY = r"""CASE
    WHEN regexp_full_match(issue_date, '\d{4}-\d\d-\d\d') AND issue_date >= '0001'
    THEN try_cast(issue_date AS DATE) END"""
