"""Small edge-case tables: nulls, ties, duplicates, orphaned foreign keys and a skewed card with a third of all rows.

All names, contact details and malformed messages are synthetic. Values are drawn from short lists
so that they collide and fall exactly on thresholds.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from cardflow.schemas import (
    CARD_TYPES,
    CARDS,
    CUSTOMERS,
    DECISION_LOG,
    DELIVERY_TABLES,
    MESSAGES,
    TRANSACTIONS,
)
from cardflow.sources.dataset import raw_name
from tests.support import make_arrow_table

LOCATIONS = [
    *["1 Elm Row, Ash, XB 11513"] * 12,
    "2 Oak Way, Yew, XB 19999-0001 \t",
    '3 "Fir", Bay\\, XB\u00a01ABCD',
    "4 Ivy\nLane,\r\nXC\u300021513",
    "5 Box Close, XC 22222",
    "6 Short St 1151",
    "7 Cart Rd \U0001f6d2\U0001f6d2123",
    "8 Few Rd \U0001f6d2\U0001f6d21",
    "\u00a0 ",
    "",
]
MERCHANTS = [
    *["Corner Café"] * 5,
    " CORNER CAFÉ ",
    "Corner Cafe",
    "Corner Caf",
    "\tCorner Café",
    *["Fuel & Co, Ltd."] * 3,
    "Fuel & Co, Ltd",
    'The "Shop"',
    "x",
    "\U0001f6d2",
    "  ",
    "",
]
AMOUNTS = [
    "0.00",
    "0.01",
    *["10.00"] * 8,
    "49.99",
    "100.00",
    "250.00",
    "400.00",
    "499.99",
    "500.00",
]
AMOUNTS += ["9999999999.99", "-10.00", "-10.00", "-100.00", "-499.99", "-500.00"]
TIMES = [
    datetime(2024, 12, 31, 23, 59, 59),
    *(datetime(2025, month, 1) for month in range(1, 8)),
    *[datetime(2025, 3, 9, 2, 0)] * 3,
    datetime(2025, 5, 31, 23, 45),
    datetime(2025, 6, 30, 23, 59, 59),
]
DELAYS = [0, 0, 0, 1, 120, 121, 300, 900, 901, 1800, 1801, 3600, 3601, 86399, 86400]
STATUSES = [*["pending"] * 6, *["declined"] * 6, "approved", "PENDING", "pending ", ""]
BAD_TEXT = [
    "",
    " ",
    "n/a",
    "12,5",
    "$4.0",
    "NaN",
    "1e3",
    "+7",
    "7.",
    "7\n",
    "\u0663",
    "9" * 20,
    "x" * 501,
]
BAD_TEXT += [
    "2025-02-30 10:00:00",
    "2025-01-01T10:00:00",
    "0000-01-01 00:00:00",
    "2025-01-01 24:00:00",
]


def write_edge_case_tables(output_dir, seed=1):
    generator = _DataGenerator(seed)
    typed_tables = {
        CUSTOMERS: generator.customers(range(1, 41)),
        CARD_TYPES: generator.card_types(range(1, 6)),
        CARDS: generator.cards(range(1, 61)),
        TRANSACTIONS: generator.transactions(900),
        DECISION_LOG: generator.decisions(700),
        MESSAGES: generator.messages(500),
    }
    next_delivery = {
        CUSTOMERS: typed_tables[CUSTOMERS][:15] + generator.customers(range(16, 51)),
        CARD_TYPES: generator.card_types(range(1, 6)),
        CARDS: typed_tables[CARDS][:20] + generator.cards(range(21, 81)),
        TRANSACTIONS: generator.transactions(300),
    }
    raw_tables = {
        table.as_text(raw_name(table)): generator.delivered(next_delivery[table])
        for table in DELIVERY_TABLES
    }
    for table, rows in {**typed_tables, **raw_tables}.items():
        generator.random.shuffle(rows)
        pq.write_table(
            make_arrow_table(table, rows), output_dir / f"{table.name}.parquet"
        )


class _DataGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def sometimes(self, probability):
        return self.random.random() < probability

    def pick(self, values):
        return None if self.sometimes(0.04) else self.random.choice(values)

    def customers(self, ids):
        rows = [
            {
                "customer_id": customer_id,
                "name": self.pick(["Ada, Jr.", ' B "Bo" ', "C\\", ""]),
                "phone_number": self.pick(
                    [
                        f"555-{customer_id}",
                        f"555-{customer_id}",
                        f"(555) {customer_id + 1}",
                        "none",
                    ]
                ),
                "address": self.pick(
                    [f"{customer_id}{location}" for location in LOCATIONS]
                    + LOCATIONS[-4:]
                ),
                "email": self.pick(
                    [
                        f"{customer_id}@mail.example",
                        f" {customer_id + 2}@MAIL.example",
                        " ",
                        "5551",
                    ]
                ),
                "credit_score": self.pick([590, 600, 650, 700, 845]),
                "annual_income": self.pick([0, 20000, "55000.50", 250000]),
            }
            for customer_id in ids
        ]
        rows[0]["address"] = LOCATIONS[0]
        return rows

    def card_types(self, ids):
        return [
            {
                "card_type_id": card_type_id,
                "name": self.pick(["Plain", "", "Gold"]),
                "credit_score_min": self.pick([600, 650, None]),
                "credit_score_max": self.pick([700, 850, None]),
                "credit_limit_min": self.pick([0, 1000]),
                "credit_limit_max": self.pick([5000]),
                "annual_fee": self.pick([0, "79.99", None]),
                "rewards_rate": self.pick(["0.0125", "0.0005", None]),
            }
            for card_type_id in ids
        ]

    def cards(self, ids):
        rows = [
            {
                "card_id": card_id,
                "customer_id": 2 if self.sometimes(0.3) else self.pick(range(1, 43)),
                "card_type_id": self.pick([1, 2, 3, 4]),
                "card_number": self.pick([f"0000-{card_id}", ""]),
                "expiration_date": self.pick(
                    ["02/25", "05/25", "12/29", "13/25", "2/25", "02/25\n"]
                ),
                "credit_limit": self.pick(
                    [1000, 1000, 1000, 3000, 160, "1234.56", 25000, 0, -300]
                ),
                "current_balance": self.pick(
                    [0, 100, 300, "300.01", 700, 1000, 1050, 9000, -50]
                ),
                "issue_date": self.pick(
                    [
                        "2024-12-31",
                        "2025-03-09",
                        "2025-02-30",
                        "2025-3-9",
                        " 2025-01-01",
                    ]
                ),
            }
            for card_id in ids
        ]
        rows[0] |= {"customer_id": 1, "credit_limit": 1000, "current_balance": 1050}
        return rows

    def transactions(self, count):
        rows = []
        for txn_id in range(0, 3 * count, 3):
            base_time = self.pick(TIMES)
            related_ids = [
                str(txn_id - 3),
                str(txn_id - 3),
                f" 00{txn_id - 6} ",
                str(txn_id + 3),
                str(txn_id),
                "0",
                "1",
                "#3",
                "",
                " ",
            ]
            rows.append(
                {
                    "transaction_id": txn_id,
                    "card_id": 1 if self.sometimes(1 / 3) else self.pick(range(1, 64)),
                    "merchant_name": self.pick(MERCHANTS),
                    "timestamp": base_time
                    and base_time + timedelta(seconds=self.random.choice(DELAYS)),
                    "amount": self.pick(AMOUNTS),
                    "location": self.pick(LOCATIONS),
                    "transaction_type": self.pick(["purchase", "REFUND", ""]),
                    "related_transaction_id": self.pick(related_ids),
                }
            )
        rows[0] |= {
            "card_id": 1,
            "amount": "100.00",
            "timestamp": TIMES[0],
            "related_transaction_id": None,
        }
        for row, month in zip(rows[1:], (11, 12, 13, 14, 14, 15, 16, 17)):
            billed_at = datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 15)
            row |= {
                "card_id": 2,
                "merchant_name": "Monthly Media",
                "amount": "9.99",
                "timestamp": billed_at,
            }
        return rows

    def decisions(self, count):
        def add_decision(row):
            return row | {
                "status": self.pick(STATUSES),
                "pending_balance": self.pick([0, 1000, "1000.01"]),
            }

        rows = [add_decision(row) for row in self.transactions(count)]
        rows[20]["merchant_name"] = "m" * 256
        resent_rows = [add_decision(row) for row in self.random.sample(rows, 60)]
        for row in resent_rows[:30]:
            row["timestamp"] = row["timestamp"] and row["timestamp"] + timedelta(
                seconds=1
            )
        for row in self.random.sample(rows, 10):
            row["transaction_id"] = None
        return rows + resent_rows + self.random.choices(rows[:10], k=60)

    def messages(self, count):
        payloads = [self.payload(row) for row in self.transactions(count)]
        payloads += self.random.sample(payloads, 40)
        self.random.shuffle(payloads)
        return [
            {
                "message_offset": 2 * i,
                "received_at": self.random.choice(TIMES),
                "payload": payload,
            }
            for i, payload in enumerate(payloads)
        ]

    def payload(self, row):
        if self.sometimes(0.5):
            fields = {name: self.spell(value) or "" for name, value in row.items()}
        else:
            fields = row | {"tip": {"amount": "2.00", "card_id": 5}}
        fields = {
            name: value for name, value in fields.items() if not self.sometimes(0.02)
        }
        text = json.dumps(fields, default=str, ensure_ascii=self.sometimes(0.5))
        malformed_payloads = [
            None,
            "",
            "null",
            "ping",
            text[:-9],
            f"[{text}]",
            text + "}",
            text + text,
        ]
        return self.random.choice(malformed_payloads) if self.sometimes(0.06) else text

    def spell(self, value):
        if self.sometimes(0.02):
            return self.random.choice(BAD_TEXT)
        if value is None:
            return self.random.choice([None, ""])
        if isinstance(value, int) and value >= 0 and self.sometimes(0.1):
            return f" 0{value} "
        return f"{value}5" if value in AMOUNTS and self.sometimes(0.1) else str(value)

    def delivered(self, rows):
        duplicates = self.random.sample(rows, len(rows) // 8)
        raw_rows = [
            {name: self.spell(value) for name, value in row.items()}
            for row in rows + duplicates
        ]
        return raw_rows + self.random.choices(raw_rows[:3], k=len(rows) // 3)
