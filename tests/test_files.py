"""Tests for CSV files, the directory-backed topic and scratch space."""

import csv
import gzip
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from cardflow.plans.common import export_csv
from cardflow.schemas import (
    CARDS,
    CUSTOMERS,
    ID,
    TEXT,
    TRANSACTIONS,
    Field,
    Table,
)
from cardflow.sources import scratch
from cardflow.sources.filesystem import FileSystem
from tests.support import at, get_final_plan, collect_sorted_rows

NOTES = Table("notes", (Field("id", ID), Field("left", TEXT), Field("right", TEXT)))


def test_csv_export_is_compressed_and_read_back_in_one_pass(spark, configure):
    configure({"spark.sql.files.maxPartitionBytes": "401"})
    text = ' é,"\r\n\n' * 5
    df = spark.range(2000, numPartitions=2).withColumns(
        {"left": F.lit(text), "right": F.lit("b")}
    )
    with scratch.Scratch(spark) as scratch_space:
        csv_files = export_csv({NOTES: df}, scratch_space)
        assert (
            FileSystem(spark, csv_files.folder).size(csv_files.folder)
            < 2000 * len(text) / 3
        )
        assert collect_sorted_rows(csv_files.read(NOTES)) == [
            (n, text, "b") for n in range(2000)
        ]
        assert "MapInArrow" not in get_final_plan(csv_files.read_text(NOTES))


def test_scratch_space_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    shared_dir = scratch.shared_folder(spark)
    fs = FileSystem(spark, shared_dir)
    persistent_df = scratch.materialize(spark.range(2))
    with scratch.Scratch(spark) as scratch_space:
        part_file = scratch_space.materialize(spark.range(3)).inputFiles()[0]
        assert fs.absolute(part_file).startswith(fs.absolute(shared_dir))
    assert not fs.exists(part_file)
    assert persistent_df.count() == 2


def test_cluster_requires_shared_checkpoint_dir():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))
