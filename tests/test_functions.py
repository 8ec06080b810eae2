"""Edge-case tests for column expressions."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardflow.functions import parsing, rules, text, times
from cardflow.policy import STANDARD_SETTLEMENT
from cardflow.schemas import ID, MONEY, TEXT, TIME, Field, Table
from tests.support import at, make_df


def evaluate(spark, expression, values, value_type=TEXT):
    """Evaluate the expression with ``values`` as column ``x`` and return a dict mapping each value to its result."""
    df = make_df(
        spark,
        Table("values", (Field("x", value_type),)),
        [{"x": value} for value in values],
    )
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


def test_zip_code_is_last_token_split_on_unicode_whitespace(spark):
    expected = {
        "1 Elm Row, XB 11513": "11513",
        "XB 11513 \t\n": "11513",
        "XB\u00a011513-0001": "11513-0001",
        "a\nb\u3000c": "c",
        "alone": "alone",
        "zero\u200bwidth": "zero\u200bwidth",
        " \u00a0": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, text.extract_zip_code("x"), expected) == expected


def test_region_requires_five_code_points(spark):
    emoji = "\U0001f6d2"
    expected = {
        "XB 01513 ": "0",
        "XB aBCDE": "a",
        "LONGER 1151": None,
        emoji * 5: emoji,
        emoji * 4: None,
        None: None,
    }
    assert evaluate(spark, text.region("x"), expected) == expected


@pytest.mark.parametrize(
    ("field_type", "valid", "invalid"),
    [
        (
            ID,
            {
                "007": 7,
                " -5 ": -5,
                "-0": 0,
                str(2**63 - 1): 2**63 - 1,
                "0" * 40 + "1": 1,
            },
            ["+7", "7.0", "7\n", "\t7", "1e3", "\u0663", str(2**63), " "],
        ),
        ("int", {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            MONEY,
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "3": 3,
                "0.004" + "9" * 50: 0,
            },
            ["9999999999.995", ".5", "5.", "12,5", "$4.0", "NaN", "1e2"],
        ),
        (
            TIME,
            {" 2025-03-09 02:30:00 ": at(0), "0001-01-02 00:00:00": datetime(1, 1, 2)},
            [
                "2025-02-29 00:00:00",
                "2025-01-01",
                "2025-01-01T10:00:00",
                "0000-01-01 00:00:00",
                "2025-01-01 24:00:00",
            ],
        ),
    ],
)
def test_parsing_enforces_format_of_field_type(spark, field_type, valid, invalid):
    field = Field("x", field_type)
    missing = ["", None]
    values = [*valid, *invalid, *missing]
    assert evaluate(spark, parsing.parse(field), values) == valid | dict.fromkeys(
        invalid + missing
    )
    assert evaluate(spark, parsing.is_invalid(field), values) == {
        value: value in invalid for value in values
    }


def test_card_dates_require_exact_format(spark):
    expiry_dates = {
        "02/28": date(2028, 2, 29),
        "13/28": None,
        "2/28": None,
        "ab/cd": None,
        "02/28\n": None,
    }
    assert evaluate(spark, parsing.parse_expiry("x"), expiry_dates) == expiry_dates
    issue_dates = {
        "2024-02-29": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-2-9": None,
        " 2025-01-01": None,
    }
    assert evaluate(spark, parsing.parse_date("x"), issue_dates) == issue_dates


def test_timestamps_ignore_daylight_saving(spark):
    assert evaluate(spark, times.format_timestamp("x"), [at(0)], TIME) == {
        at(0): "2025-03-09 02:30:00"
    }
    seconds = evaluate(spark, times.epoch_seconds("x"), [at(-3600), at(3600)], TIME)
    assert seconds[at(3600)] - seconds[at(-3600)] == 7200


def test_score_tier_upper_bound_is_inclusive(spark):
    at_bounds = {
        "-50": 15,
        "100": 15,
        "200": 10,
        "300": 5,
        "500": -5,
        "700": -15,
        None: 0,
    }
    above_bounds = {
        "100.01": 10,
        "200.01": 5,
        "300.01": -5,
        "500.01": -15,
        "700.01": -25,
    }
    change = rules.score_change(F.col("x"), F.lit(Decimal(1000)), STANDARD_SETTLEMENT)
    assert (
        evaluate(spark, change, at_bounds | above_bounds, MONEY)
        == at_bounds | above_bounds
    )


def test_score_is_unchanged_without_positive_limit(spark):
    change = rules.score_change(F.lit(Decimal(5)), F.col("x"), STANDARD_SETTLEMENT)
    assert set(evaluate(spark, change, [0, -100, None], MONEY).values()) == {0}


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        (5, {"1234.56": Decimal("1234.56"), None: None}),
        (-5, {"3000": 2800, "1000": 1000, "160": 200, "-3000": -2800, None: None}),
        (-9, {"10000": 9500}),
        (-10, {"10000": 9000}),
        (-19, {"10000": 9000}),
        (-20, {"10000": 8500}),
    ],
)
def test_reduced_limit_is_rounded_half_even_to_hundreds(spark, change, expected):
    new_limit = rules.reduce_limit(F.col("x"), F.lit(change), STANDARD_SETTLEMENT)
    assert evaluate(spark, new_limit, expected, MONEY) == expected
