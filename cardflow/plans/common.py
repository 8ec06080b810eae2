"""Date ranges for the standard jobs, and helpers to export stored tables as a CSV delivery."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardflow.functions.times import Period
from cardflow.schemas import Table
from cardflow.session import map_concurrently
from cardflow.sources.csv_files import CsvFolder
from cardflow.sources.dataset import split_single_file
from cardflow.sources.scratch import Scratch, scratch_path

REPORTING_PERIOD = Period(date(2025, 1, 1), date(2025, 6, 30))

# Models are trained on the first five months and evaluated on the sixth.
TRAINING_PERIOD = Period(date(2025, 1, 1), date(2025, 5, 31))
HOLDOUT_PERIOD = Period(date(2025, 6, 1), date(2025, 6, 30))


def export_csv(table_dfs: Mapping[Table, DataFrame], scratch: Scratch) -> CsvFolder:
    """Export tables unchanged as compressed CSV for jobs that read file input."""
    folder = CsvFolder(scratch.spark, scratch.new_path("delivery"), compressed=True)
    folder.write_all({table: split_single_file(df) for table, df in table_dfs.items()})
    return folder


def export_single_files(
    table_dfs: Mapping[Table, DataFrame], scratch: Scratch
) -> CsvFolder:
    """Export tables like ``export_csv``, but as one uncompressed file per table."""
    folder = CsvFolder(scratch.spark, scratch.new_path("delivery"))
    map_concurrently(lambda item: folder.create_single_file(*item), table_dfs.items())
    return folder


def result_folder(spark: SparkSession, *, compressed: bool = False) -> CsvFolder:
    """Return a new output folder that is retained until the application exits."""
    output_path = scratch_path(spark, "results")
    logging.getLogger(__name__).info("Result files go to %s", output_path)
    return CsvFolder(spark, output_path, compressed=compressed)
