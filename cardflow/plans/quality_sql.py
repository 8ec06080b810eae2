"""DuckDB SQL for the data quality checks on a delivery."""

from cardflow.plans.common_sql import delivered, is_bad, parse_or_null
from cardflow.schemas import CARDS, DECISION_LOG, DELIVERY_TABLES, TEXT, TRANSACTIONS

_TYPED_COLUMNS = ", ".join(
    f"CASE WHEN NOT {is_bad(f)} THEN {parse_or_null(f.name, f.type)} END AS {f.name}"
    for f in TRANSACTIONS.fields
)
_BAD_COLUMN_NAMES = ", ".join(
    f"CASE WHEN {is_bad(f)} THEN '{f.name}' END" for f in TRANSACTIONS.fields
)

CONFORMED_TRANSACTIONS = f"""
SELECT {_TYPED_COLUMNS}, concat_ws(',', {_BAD_COLUMN_NAMES}) AS bad_columns FROM raw_card_transactions
"""

COLUMN_CONFORMANCE = " UNION ALL ".join(f"""
    SELECT 'raw_{table.name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
           count(*) FILTER (coalesce({field.name}, '') = '') AS missing,
           count(*) FILTER ({field.type != TEXT} AND {is_bad(field)}) AS invalid,
           count(*) FILTER ({field.type == TEXT} AND {is_bad(field)}) AS overlong
    FROM raw_{table.name}""" for table in DELIVERY_TABLES for field in table.fields)

_KEYS = [
    (f"raw_{table.name}", f"({delivered(table)})", table.key)
    for table in DELIVERY_TABLES
]

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {key} AS key_value,
           if({key} IS NULL, 'missing', 'duplicate') AS problem, count(*) AS row_count
    FROM {source} GROUP BY {key} HAVING count(*) > 1 OR {key} IS NULL"""
    for name, source, key in [
        *_KEYS,
        (DECISION_LOG.name, DECISION_LOG.name, DECISION_LOG.key),
    ]
)

_FOREIGN_KEYS = [
    foreign_key
    for child in DELIVERY_TABLES
    for parent in child.parents
    for foreign_key in (
        (child.name, child.name, parent.name, parent.key),
        (
            f"raw_{child.name}",
            f"({delivered(child)})",
            f"({delivered(parent)})",
            parent.key,
        ),
    )
] + [(DECISION_LOG.name, DECISION_LOG.name, CARDS.name, CARDS.key)]

ORPHANED_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS child_table, '{key}' AS column_name, {key} AS missing_key,
           count(*) AS row_count
    FROM {child_source} ANTI JOIN {parent_source} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for name, child_source, parent_source, key in _FOREIGN_KEYS
)
