"""Tests for running the pipeline and its stages from the CLI. All customer and card data is synthetic."""

import time
from decimal import Decimal
from uuid import uuid4

import pytest

from cardflow.cli import main
from cardflow.plans.catalog import all_jobs
from cardflow.schemas import (
    CARD_TYPES,
    CARDS,
    CARDS_UPDATED,
    CUSTOMERS,
    TRANSACTIONS,
)
from cardflow.sources.jdbc import JdbcStore
from tests.support import collect_sorted_rows

CSV_LINES_BY_TABLE = {
    CUSTOMERS: [
        '1,Ada,555-0100,"1 Elm Row, Ash, XB 11513",ada@mail.example,700,50000.0'
    ],
    CARD_TYPES: ["1,Plain,300,850,0,5000,0,0.005"],
    CARDS: ["7,1,1,0000-0000-0000-0007,06/29,2100.0,7.2,2024-01-01"],
    TRANSACTIONS: [
        '3,7,Shop,2025-04-01 12:00:00,900,"2 Oak Way, XB 12000",purchase,',
        '1,7,Shop,2025-04-01 10:00:00,900,"2 Oak Way, XB 12000",purchase,',
        '2,7,Shop,2025-04-01 11:00:00,900,"2 Oak Way, XB 12000",purchase,',
        "4,7,Shop,2025-04-01 13:00:00,1,,purchase,",
    ],
}
NEEDS_INPUT_FILES = {
    "run",
    "run-with-serving",
    "load",
    "load-good-rows",
    "produce-file",
    "settle-files",
}


def write_csv_files(directory, lines_by_table):
    directory.mkdir(exist_ok=True)
    for table, lines in lines_by_table.items():
        (directory / f"{table.name}.csv").write_text(
            "\r\n".join([",".join(table.columns), *lines])
        )


def make_single_charge_input(balance, transaction_id, amount):
    return {
        CARDS: [f"7,1,1,0000-0000-0000-0007,06/29,1000,{balance},2024-01-01"],
        TRANSACTIONS: [
            f"{transaction_id},7,Shop,2025-04-01 12:00:00,{amount},XB 12000,purchase,"
        ],
    }


@pytest.fixture
def cardflow(spark, tmp_path):
    """Return a CLI runner. Each command gets its own catalog database to simulate a separate application."""
    write_csv_files(tmp_path, CSV_LINES_BY_TABLE)

    def run_command(command, *options):
        delivery_args = (
            ["--delivery", str(tmp_path)] if command in NEEDS_INPUT_FILES else []
        )
        return main(
            [
                command,
                "--workspace",
                str(tmp_path),
                "--database",
                f"d{uuid4().hex}",
                *delivery_args,
                *options,
            ]
        )

    return run_command


def test_consumer_does_not_resume_after_reload(tmp_path, cardflow, caplog):
    assert [
        cardflow(command) for command in "load produce consume load consume".split()
    ] == [0, 0, 0, 0, 1]
    assert "another load" in caplog.text
    assert cardflow("consume", "--state-folder", str(tmp_path / "fresh")) == 0


def test_pipeline_runs_against_jdbc_database(spark, tmp_path, cardflow):
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    options_path = tmp_path / "derby.json"
    options_path.write_text('{"pushDownPredicate": "false"}')
    jdbc_args = ("--jdbc-url", url, "--jdbc-options", str(options_path))
    assert [
        cardflow(command, *jdbc_args) for command in ("reset", "run-with-serving")
    ] == [0, 0]
    cards = JdbcStore(spark, url).read(CARDS_UPDATED)
    assert collect_sorted_rows(cards, "credit_limit", "current_balance") == [
        (1800, Decimal("1807.20"))
    ]


def test_orphan_record_fails_run_unless_lenient(tmp_path, cardflow, caplog):
    (tmp_path / "no_types.csv").write_text(",".join(CARD_TYPES.columns))
    empty_card_types_args = ("--file", "credit_card_types=no_types.csv")
    assert cardflow("run", *empty_card_types_args) == 1
    assert "orphans=1" in caplog.text
    assert cardflow("load", "--lenient", *empty_card_types_args) == 0


def test_jobs_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    assert (
        main(
            [
                "job",
                "conformance_report",
                "--data",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 31
