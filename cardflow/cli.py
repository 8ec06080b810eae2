"""The command line: run the cycle, one of its stages, or a ready-made job."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import SparkSession

from cardflow.cycle import Cycle, LoadRefused, Periods, StaleConsumer
from cardflow.operators import publishing
from cardflow.operators.loading import LoadReport
from cardflow.plans.catalog import all_jobs
from cardflow.session import build_session
from cardflow.sources.csv_files import CsvFolder
from cardflow.sources.jdbc import JdbcStore
from cardflow.sources.store import CatalogStore
from cardflow.sources.topic import KafkaTopic, Topic


class _Workspace:
    """Provides the store, files and topic configured by the command-line arguments."""

    def __init__(self, spark: SparkSession, arguments: argparse.Namespace):
        self._spark = spark
        self._arguments = arguments
        self.results = CsvFolder(spark, f"{arguments.workspace}/results")
        self.periods = Periods(spark, arguments.workspace)

    @cached_property
    def cycle(self) -> Cycle:
        arguments = self._arguments
        if arguments.jdbc_url:
            store = JdbcStore(self._spark, arguments.jdbc_url, arguments.jdbc_options)
        else:
            store = CatalogStore(
                self._spark, f"{arguments.workspace}/store", arguments.database
            )
        return Cycle(store, self.results, strict=not arguments.lenient)

    @property
    def delivery(self) -> CsvFolder:
        arguments = self._arguments
        file_names = dict(pair.split("=", 1) for pair in arguments.file)
        return CsvFolder(
            self._spark, arguments.delivery, not arguments.no_line_breaks, file_names
        )

    @property
    def topic(self) -> Topic:
        arguments = self._arguments
        if arguments.kafka_servers:
            return KafkaTopic(
                self._spark,
                arguments.kafka_servers,
                arguments.kafka_topic,
                arguments.kafka_options,
            )
        return self.periods.topic

    def consume(self) -> None:
        arguments = self._arguments
        consumer = self.cycle.consumer(
            arguments.state_folder or self.periods.consumer_folder,
            arguments.drop_resends,
        )
        if arguments.follow is None:
            consumer.drain(self.topic.stream())
        else:
            consumer.follow(self.topic.stream(), arguments.follow, arguments.until_idle)

    def list_superseded(self) -> None:
        store = self.cycle.store
        table_folders = (
            store.superseded_folders() if isinstance(store, CatalogStore) else []
        )
        for folder in (
            *table_folders,
            *self.results.superseded_folders(),
            *self.periods.superseded_folders(),
        ):
            print(folder)


_Stage = tuple[str, Callable[[_Workspace], object]]

_STAGES_WITH_DELIVERY: dict[str, _Stage] = {
    "run": (
        "run the cycle through a topic and files",
        lambda w: w.cycle.run(w.delivery),
    ),
    "run-with-serving": (
        "run the cycle through serving tables",
        lambda w: w.cycle.run_with_serving(w.delivery),
    ),
    "load": ("load the four files, all or nothing", lambda w: w.cycle.load(w.delivery)),
    "load-good-rows": (
        "load the four files, and quarantine their bad rows",
        lambda w: w.cycle.load_good_rows(w.delivery),
    ),
    "produce-file": (
        "send the transaction file to the topic",
        lambda w: publishing.publish_file(w.delivery, w.topic, w.results),
    ),
    "settle-files": (
        "settle the decision file to result files",
        lambda w: w.cycle.settle_files(w.delivery),
    ),
}

_STAGES: dict[str, _Stage] = {
    **_STAGES_WITH_DELIVERY,
    "reset": (
        "begin a period, with empty tables, topic and consumer",
        lambda w: w.cycle.reset(w.periods),
    ),
    "produce": (
        "send the stored transactions to the topic",
        lambda w: w.cycle.produce(w.topic),
    ),
    "consume": ("decide the topic's messages to the decision file", _Workspace.consume),
    "authorize": (
        "decide the stored transactions to the decision table",
        lambda w: w.cycle.authorize_in_store(),
    ),
    "load-decisions": (
        "load the decision file into the decision table",
        lambda w: w.cycle.load_decisions(),
    ),
    "settle-tables": (
        "settle the decision table to result files",
        lambda w: w.cycle.settle_tables(),
    ),
    "settle": (
        "settle the decision table to result tables",
        lambda w: w.cycle.settle_in_store(),
    ),
    "publish": (
        "load the result files into the result tables",
        lambda w: w.cycle.publish_results(),
    ),
    "superseded": (
        "list the folders that nothing uses any more, for clearing",
        _Workspace.list_superseded,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if a load or settlement is rejected, or a stale consumer cannot resume."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    arguments = _build_parser().parse_args(argv)
    return arguments.run(arguments)


def _run_stage(arguments: argparse.Namespace) -> int:
    _, stage = _STAGES[arguments.command]
    try:
        result = stage(_Workspace(build_session(), arguments))
    except LoadRefused as exc:
        result = exc.report
    except StaleConsumer as exc:
        logging.error(
            "%s. Begin a period with reset, or name another --state-folder", exc
        )
        return 1
    if isinstance(result, LoadReport) and not result.committed:
        logging.error(
            "The input was refused, and the tables made from it are unchanged"
        )
        return 1
    return 0


def _run_job(arguments: argparse.Namespace) -> int:
    result = all_jobs()[arguments.name](build_session(), arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)
    return 0


def _list_jobs(_: argparse.Namespace) -> int:
    for name, job in all_jobs().items():
        print(f"{name:30}{job.__doc__.splitlines()[0]}")
    return 0


def _read_json_file(path: str) -> dict[str, str]:
    return json.loads(Path(path).read_text())


def _build_parser() -> argparse.ArgumentParser:
    workspace_parser = argparse.ArgumentParser(add_help=False)
    workspace_parser.add_argument(
        "--workspace", required=True, help="shared folder for tables, topic and results"
    )
    workspace_parser.add_argument(
        "--lenient",
        action="store_true",
        help="report bad values and orphans, but load them",
    )
    workspace_parser.add_argument(
        "--database", default="cardflow", help="catalog database of the serving tables"
    )
    workspace_parser.add_argument(
        "--jdbc-url", help="keep the serving tables in this database instead"
    )
    workspace_parser.add_argument(
        "--jdbc-options",
        type=_read_json_file,
        help="JSON file with user, password and the like",
    )
    workspace_parser.add_argument(
        "--kafka-servers", help="use a Kafka topic on these brokers instead of a folder"
    )
    workspace_parser.add_argument("--kafka-topic", default="transactions")
    workspace_parser.add_argument(
        "--kafka-options", type=_read_json_file, help="JSON file with options for Kafka"
    )

    delivery_parser = argparse.ArgumentParser(add_help=False)
    delivery_parser.add_argument(
        "--delivery", required=True, help="folder with the four CSV files"
    )
    delivery_parser.add_argument(
        "--file",
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="another file name",
    )
    delivery_parser.add_argument(
        "--no-line-breaks",
        action="store_true",
        help="no field spans lines, which saves a pass",
    )

    consumer_parser = argparse.ArgumentParser(add_help=False)
    consumer_parser.add_argument(
        "--state-folder",
        help="keep the consumer's state here instead of in the period's folder",
    )
    consumer_parser.add_argument(
        "--drop-resends",
        action="store_true",
        help="decide only a transaction's first message",
    )
    consumer_parser.add_argument(
        "--follow",
        type=float,
        metavar="SECONDS",
        help="go on looking for messages this often",
    )
    consumer_parser.add_argument(
        "--until-idle",
        type=float,
        default=float("inf"),
        metavar="SECONDS",
        help="stop following after such a pause",
    )

    parser = argparse.ArgumentParser(prog="cardflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (summary, _) in _STAGES.items():
        parents = (
            [workspace_parser, delivery_parser]
            if name in _STAGES_WITH_DELIVERY
            else [workspace_parser]
        )
        parents += [consumer_parser] if name == "consume" else []
        subparsers.add_parser(name, help=summary, parents=parents).set_defaults(
            run=_run_stage
        )

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        run=_list_jobs
    )
    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job over a folder of Parquet tables"
    )
    job_parser.add_argument("name", choices=all_jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder with the tables")
    job_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, a few rows are shown",
    )
    job_parser.set_defaults(run=_run_job)
    return parser
