"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from turnstile import files
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.operators.ordered import HOT_GROUP_SETTING
from turnstile.schemas import SCHEMAS
from turnstile.scratch import scratch_scope
from turnstile.session import create_literal_df, settings

# Lower the hot-group threshold so that small tables exercise the sliced code path for skewed groups.
HOT_GROUP_CONF = {
    HOT_GROUP_SETTING: 12,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

_MAX_CONCURRENT_CASES = 4

# Map DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


class SimulatedCrash(Exception):
    """Raised to simulate a job crashing partway through an operation."""


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def table(spark: SparkSession, extract: str, *records: Mapping) -> DataFrame:
    """Create a DataFrame with an extract's schema. Omitted columns are null; pass times as ISO strings."""
    return create_literal_df(spark, records, SCHEMAS[extract])


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    names = [column.split()[0] for column in schema.split(", ")]
    return create_literal_df(spark, [dict(zip(names, row)) for row in rows], schema)


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_sql(data_dir: str | Path, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query over a directory of extracts."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection.sql(sql)


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and rounding error in doubles."""
    expected = run_sql(data_dir, sql)
    duckdb_types = [str(dtype).lower() for dtype in expected.types]
    assert result.dtypes == [
        (n, _SPARK_TYPES.get(t, t)) for n, t in zip(expected.columns, duckdb_types)
    ]
    double_mask = [dtype == "double" for _, dtype in result.dtypes]

    def sort_and_split(rows: Iterable[tuple]) -> tuple[list, list]:
        split_rows = [
            (
                [value for value, is_double in zip(row, double_mask) if not is_double],
                [value for value, is_double in zip(row, double_mask) if is_double],
            )
            for row in rows
        ]
        split_rows.sort(key=lambda row: [(value is None, value) for value in row[0]])
        return [exact for exact, _ in split_rows], [
            value for _, row_doubles in split_rows for value in row_doubles
        ]

    (exact, doubles), (expected_exact, expected_doubles) = sort_and_split(
        result.collect()
    ), sort_and_split(expected.fetchall())
    assert exact == expected_exact
    assert doubles == [
        None if n is None else pytest.approx(n, rel=1e-9) for n in expected_doubles
    ]


def assert_job_matches_sql(
    spark: SparkSession,
    job: Callable,
    data_dir: str | Path,
    sql: str,
    conf_overrides: Mapping,
) -> None:
    """Run a job in a new session with config overrides and check it with ``assert_matches_sql``."""
    session = spark.newSession()
    with settings(session, conf_overrides), scratch_scope():
        assert_matches_sql(job(session, str(data_dir)), data_dir, sql)


def run_cases_concurrently(
    request: pytest.FixtureRequest, test: Callable, check: Callable
) -> dict[Any, Future]:
    """Run ``check`` on each selected parameter of a test and return futures keyed by parameter.

    Jobs on small tables spend most of their time in query planning, so several run concurrently.
    """
    selected = [item for item in request.session.items if item.function is test]
    cases = [value for item in selected for value in item.callspec.params.values()]
    with ThreadPoolExecutor(_MAX_CONCURRENT_CASES) as pool:
        return {case: pool.submit(check, case) for case in cases}


def stored_files(lake: Lake, lake_table: Table) -> set[str]:
    return set(lake.read(lake_table).inputFiles())


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def simulate_new_process(monkeypatch: pytest.MonkeyPatch) -> None:
    """Reset the registry of created directories to simulate a new process."""
    monkeypatch.setattr(files, "_made_folders", set())


def crash_on_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, call: int = 1
) -> None:
    """Patch a function to raise ``SimulatedCrash`` on the given call; other calls run normally."""
    original = getattr(target, name)
    call_counter = iter(range(1, 1_000_000))

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


def final_plan(result: DataFrame, capsys: pytest.CaptureFixture) -> str:
    """Execute the query and return its final physical plan after adaptive query execution."""
    result.collect()
    capsys.readouterr()
    result.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
