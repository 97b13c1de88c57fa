"""Shared fixtures. The TEST_DATA_DIR environment variable points to the sample extracts."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_extracts
from tests.support import HOT_GROUP_CONF, FAST_STARTUP_JVM_OPTIONS
from turnstile.lake.catalog import Lake
from turnstile.operators.blocks import BLOCK_ROWS_SETTING
from turnstile.session import session_builder, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries. The session and JVM time zones differ; both use DST."""
    os.environ["TZ"] = "Europe/Berlin"
    session = (
        session_builder("turnstile tests")
        .master("local[4, 2]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "4")
        # Let the sessions of streaming queries and concurrent tests share compiled code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample extracts for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small extracts with nulls, duplicates, ties and edge-case values."""
    return write_edge_case_extracts(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def lake(spark) -> Lake:
    """Create an empty lake."""
    return Lake.scratch(spark)


@pytest.fixture
def hot_groups(spark):
    """Force small groups through the skew-handling code path for hot keys."""
    with settings(spark, HOT_GROUP_CONF):
        yield


@pytest.fixture
def small_blocks(spark):
    """Reduce the block size so a few dozen sales exercise the code path for millions of rows."""
    with settings(spark, {BLOCK_ROWS_SETTING: 40}):
        yield


@pytest.fixture
def rebalanced(spark, monkeypatch) -> list[tuple[str, ...]]:
    """Record the partition columns of each ``rebalance`` hint, to track writes that shuffle."""
    df_class = type(spark.range(0))
    recorded_columns = []
    original_hint = df_class.hint

    def record_hint(df, name, *columns):
        if name == "rebalance":
            recorded_columns.append(columns)
        return original_hint(df, name, *columns)

    monkeypatch.setattr(df_class, "hint", record_hint)
    return recorded_columns
