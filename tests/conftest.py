"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from hypothesis import Phase, settings

from cardflow.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import LARGE_DATA_CONF

# Skip shrinking, which can take minutes when each example runs a job or a tokenizer.
_PHASES = (Phase.explicit, Phase.generate)
settings.register_profile(
    "repeatable", deadline=None, derandomize=True, database=None, phases=_PHASES
)
settings.load_profile("repeatable")


# Tests on tiny tables run fastest with small buffers, few files and only the C1 JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)
_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.leafNodeDefaultParallelism": "2",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    path_conf = {
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"{_JVM_OPTIONS} -Dderby.system.home={temp_dir}",
    }
    session = build_session("local[*]", _SETTINGS | path_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables, in sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)
