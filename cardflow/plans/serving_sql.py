"""DuckDB SQL for the state of the serving tables after loads and merges."""

from cardflow.plans.common_sql import (
    ACCEPTED,
    UNIQUE_KEY_LOG,
    delivered,
    is_bad,
    settlement_ctes,
    csv_round_trip_columns,
    total,
    parse_or_null,
)
from cardflow.schemas import (
    CARDS,
    CUSTOMERS,
    DECISION_LOG,
    DELIVERY_TABLES,
    ID,
    TEXT,
    Table,
)


def _is_overlong(table: Table) -> str:
    return " OR ".join(is_bad(field) for field in table.fields if field.type == TEXT)


def _violates_foreign_key(key: str, parent_table: str) -> str:
    return f"({key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent_table} WHERE {key} IS NOT NULL))"


def _is_orphan(table: Table, prefix: str) -> str:
    return (
        " OR ".join(
            _violates_foreign_key(p.key, prefix + p.name) for p in table.parents
        )
        or "false"
    )


def _has_bad_key(key: str) -> str:
    return f"{key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1"


# Maps each serving table to the input table whose schema it shares.
_SCHEMA_SOURCES = {
    **{table.name: table.name for table in (*DELIVERY_TABLES, DECISION_LOG)},
    "customers_updated": "customers",
    "cards_updated": "cards",
    "batch_transactions": "stream_transactions",
}

EMPTY_SERVING_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, row_number() OVER ()::INT AS column_no, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           0::BIGINT AS row_count
    FROM (DESCRIBE {source_table})""" for name, source_table in _SCHEMA_SOURCES.items())

_LOAD_FILES = ", ".join(
    f"file1_{table.name} AS (SELECT *, {_is_overlong(table)} AS bad FROM {table.name}), "
    f"file2_{table.name} AS ({delivered(table)})"
    for table in DELIVERY_TABLES
)
_LOAD_CHECKS = " UNION ALL ".join(f"""
    SELECT {attempt} AS attempt, '{table.name}' AS table_name, count(*) AS rows_read,
           count(*) FILTER (refused) AS bad_rows
    FROM (
        SELECT bad OR {_has_bad_key(table.key)} OR {_is_orphan(table, f"file{attempt}_")} AS refused
        FROM file{attempt}_{table.name}
    )""" for attempt in (1, 2) for table in DELIVERY_TABLES)

LOAD_ATTEMPTS = f"""
WITH {_LOAD_FILES},
judged AS (SELECT *, sum(bad_rows) OVER (PARTITION BY attempt) = 0 AS committed FROM ({_LOAD_CHECKS}))
SELECT *, coalesce(arg_max(rows_read, attempt) FILTER (committed) OVER so_far, 0) AS rows_stored
FROM judged WINDOW so_far AS (PARTITION BY table_name ORDER BY attempt)
"""

LOADED_DECISIONS = f"""
SELECT {csv_round_trip_columns(DECISION_LOG)} FROM ({UNIQUE_KEY_LOG}) WHERE NOT ({_is_overlong(DECISION_LOG)})
"""

VALIDATED_DELIVERY = ", ".join(
    f"""
    triaged_{table.name} AS (
        SELECT *, CASE
            WHEN bad THEN 'bad_value'
            WHEN {table.key} IS NULL THEN 'missing_key'
            WHEN count(*) OVER (PARTITION BY {table.key}, bad) > 1 THEN 'duplicate_key'
            WHEN {_is_orphan(table, "loaded_")} THEN 'orphan'
            ELSE 'loaded' END AS outcome
        FROM ({delivered(table, f"(SELECT DISTINCT {csv_round_trip_columns(table.as_text(''))} FROM raw_{table.name})")})
    ),
    loaded_{table.name} AS (SELECT * FROM triaged_{table.name} WHERE outcome = 'loaded')"""
    for table in DELIVERY_TABLES
)

QUARANTINE_OUTCOMES = f"WITH {VALIDATED_DELIVERY}" + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, outcome, count(*) AS row_count
    FROM triaged_{table.name} GROUP BY outcome""" for table in DELIVERY_TABLES)

_PUBLISH_CHECKS = " UNION ALL ".join(f"""
    SELECT {attempt} AS attempt, 'customers_updated' AS table_name, count(*) AS rows_offered,
           0 AS bad_rows, {total("annual_income")} AS money
    FROM rescored{attempt}
    UNION ALL
    SELECT {attempt}, 'cards_updated', count(*), count(*) FILTER (bad), {total("new_balance")}
    FROM (SELECT *, {_violates_foreign_key("card_type_id", "credit_card_types")} AS bad FROM cut{attempt})
    UNION ALL
    SELECT {attempt}, 'batch_transactions', count(*), count(*) FILTER (bad),
           {total("amount", ACCEPTED)}
    FROM (
        SELECT *, {_has_bad_key("transaction_id")} OR {_violates_foreign_key("card_id", f"cut{attempt}")} AS bad
        FROM log{attempt}
    )""" for attempt in (1, 2))

PUBLISH_ATTEMPTS = f"""
WITH log1 AS (
    SELECT * FROM ({UNIQUE_KEY_LOG})
    WHERE card_id IN (SELECT card_id FROM cards JOIN customers USING (customer_id))
),
log2 AS (SELECT * FROM stream_transactions),
{settlement_ctes("log1", suffix="1")},
{settlement_ctes("log2", suffix="2")},
judged AS (
    SELECT *, sum(bad_rows) OVER (PARTITION BY attempt) = 0 AS committed FROM ({_PUBLISH_CHECKS})
)
SELECT * EXCLUDE (money),
       coalesce(arg_max(rows_offered, attempt) FILTER (committed) OVER so_far, 0) AS rows_stored,
       coalesce(arg_max(money, attempt) FILTER (committed) OVER so_far, 0) AS money_stored
FROM judged WINDOW so_far AS (PARTITION BY table_name ORDER BY attempt)
"""

MERGED_CARDS = f"""
WITH accepted AS (
    SELECT * FROM (
        SELECT DISTINCT * EXCLUDE (bad) FROM ({delivered(CARDS)})
        WHERE NOT bad AND card_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY card_id) = 1
),
changed AS (SELECT * FROM accepted EXCEPT SELECT * FROM cards)
SELECT *, if(card_id IN (SELECT card_id FROM cards), 'updated', 'inserted') AS action FROM changed
UNION ALL
SELECT *, 'kept' FROM cards ANTI JOIN changed USING (card_id)
"""

_HAS_BAD_HISTORY = " OR ".join(
    is_bad(f) for f in CUSTOMERS.fields if f.name in ("address", "credit_score")
)

CUSTOMER_VERSIONS = f"""
WITH known AS (SELECT customer_id, nullif(address, '') AS address, credit_score FROM customers),
accepted AS (
    SELECT * FROM (
        SELECT DISTINCT {parse_or_null("customer_id", ID)} AS id, nullif(address, ''),
               {parse_or_null("credit_score", "int")}
        FROM raw_customers WHERE NOT ({_HAS_BAD_HISTORY})
    )
    WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
),
versions AS (
    SELECT *, 1 AS delivery FROM known
    UNION ALL
    SELECT *, 2 FROM (SELECT * FROM accepted EXCEPT SELECT * FROM known)
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY delivery)::INT AS version,
       address, credit_score, delivery = max(delivery) OVER (PARTITION BY customer_id) AS is_current
FROM versions
"""

POSTED_BALANCES = f"""
SELECT card_id, (current_balance + {total("amount")})::DECIMAL(18, 2) AS current_balance,
       count(amount) AS posted_rows, max(batch_no) AS last_batch
FROM cards
LEFT JOIN (
    SELECT card_id, amount,
           CASE WHEN timestamp < '2025-03-01' THEN 1 WHEN timestamp < '2025-05-01' THEN 2
                ELSE 3 END AS batch_no
    FROM stream_transactions WHERE {ACCEPTED} AND amount IS NOT NULL
) USING (card_id)
GROUP BY card_id, cards.current_balance
"""

ARCHIVE_TOTALS = f"""
SELECT event_day, count(*) AS row_count, count(*) FILTER (latest_day > event_day) AS late_rows,
       {total("amount")} AS total_amount
FROM (
    SELECT amount, timestamp::DATE AS event_day,
           max(timestamp::DATE) OVER (ORDER BY transaction_id) AS latest_day
    FROM card_transactions
)
GROUP BY event_day
"""
