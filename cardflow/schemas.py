"""Card issuer table schemas: columns, string length limits, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(12,2)"
# Sums need extra precision because they can overflow MONEY.
TOTAL = "decimal(18,2)"


@dataclass(frozen=True)
class Field:
    """A column with its Spark type and, for strings, its maximum length in code points."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table schema. The first field is the primary key; foreign keys use the parent's key name."""

    name: str
    fields: tuple[Field, ...]
    parents: tuple[Table, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def renamed(self, name: str, parents: tuple[Table, ...] = ()) -> Table:
        """Return a table with the same fields and the given name and parents."""
        return Table(name, self.fields, parents)

    def as_text(self, name: str, *extra_columns: str) -> Table:
        """Return a table with the same columns, plus any extras, as unconstrained strings."""
        return Table(
            name,
            tuple(Field(column, TEXT) for column in (*self.columns, *extra_columns)),
        )

    def with_totals(self, *columns: str) -> Table:
        """Return a copy with the given money columns widened to hold sums."""
        fields = (
            replace(f, type=TOTAL) if f.name in columns else f for f in self.fields
        )
        return replace(self, fields=tuple(fields))


CUSTOMERS = Table(
    "customers",
    (
        Field("customer_id", ID),
        Field("name", TEXT, 255),
        Field("phone_number", TEXT, 50),
        Field("address", TEXT, 500),
        Field("email", TEXT, 255),
        Field("credit_score", "int"),
        Field("annual_income", MONEY),
    ),
)

CARD_TYPES = Table(
    "credit_card_types",
    (
        Field("card_type_id", ID),
        Field("name", TEXT, 100),
        Field("credit_score_min", "int"),
        Field("credit_score_max", "int"),
        Field("credit_limit_min", MONEY),
        Field("credit_limit_max", MONEY),
        Field("annual_fee", MONEY),
        Field("rewards_rate", "decimal(6,4)"),
    ),
)

CARDS = Table(
    "cards",
    (
        Field("card_id", ID),
        Field("customer_id", ID),
        Field("card_type_id", ID),
        Field("card_number", TEXT, 50),
        Field("expiration_date", TEXT, 10),
        Field("credit_limit", MONEY),
        Field("current_balance", MONEY),
        Field("issue_date", TEXT, 10),
    ),
    parents=(CUSTOMERS, CARD_TYPES),
)

TRANSACTIONS = Table(
    "card_transactions",
    (
        Field("transaction_id", ID),
        Field("card_id", ID),
        Field("merchant_name", TEXT, 255),
        Field("timestamp", TIME),
        Field("amount", MONEY),
        Field("location", TEXT, 500),
        Field("transaction_type", TEXT, 50),
        Field("related_transaction_id", TEXT, 50),
    ),
    parents=(CARDS,),
)

DECISION_LOG = Table(
    "stream_transactions",
    (*TRANSACTIONS.fields, Field("status", TEXT, 50), Field("pending_balance", MONEY)),
)

MESSAGES = Table(
    "topic_messages",
    (Field("message_offset", ID), Field("received_at", TIME), Field("payload", TEXT)),
)

CUSTOMERS_UPDATED = CUSTOMERS.renamed("customers_updated")
_EMPTY_CARDS_UPDATED = CARDS.renamed("cards_updated", (CUSTOMERS_UPDATED, CARD_TYPES))
_EMPTY_BATCH_TRANSACTIONS = DECISION_LOG.renamed(
    "batch_transactions", (_EMPTY_CARDS_UPDATED,)
)

# Result tables are created with their source schemas. The jobs that populate them compute
# balances, so they read and write those columns with wider precision to avoid overflow.
DECISIONS = DECISION_LOG.with_totals("pending_balance")
CARDS_UPDATED = _EMPTY_CARDS_UPDATED.with_totals("credit_limit", "current_balance")
BATCH_TRANSACTIONS = _EMPTY_BATCH_TRANSACTIONS.with_totals("pending_balance")

REJECTIONS = Table(
    "set_aside_transactions", (*TRANSACTIONS.fields, Field("reason", TEXT))
)

# Each group lists parents before their children.
DELIVERY_TABLES = (CUSTOMERS, CARD_TYPES, CARDS, TRANSACTIONS)
RESULT_TABLES = (CUSTOMERS_UPDATED, CARDS_UPDATED, BATCH_TRANSACTIONS)
SERVING_TABLES = (
    *DELIVERY_TABLES,
    DECISION_LOG,
    CUSTOMERS_UPDATED,
    _EMPTY_CARDS_UPDATED,
    _EMPTY_BATCH_TRANSACTIONS,
)
