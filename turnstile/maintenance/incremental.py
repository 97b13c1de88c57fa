"""Incremental loads that ingest only new source rows.

Sales arrive late and ids are only roughly ordered, so neither the maximum id nor the latest
timestamp works as a high-water mark. The ids are compared instead, which reads one column from
each side. Rows with an existing id are skipped; corrections arrive through the change logs.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import files
from turnstile.lake.catalog import Lake, LakeError
from turnstile.lake.formats import get_bronze_format
from turnstile.lake.journal import Journal
from turnstile.lake.tables import (
    GOLD_TABLES,
    Table,
    applied_changes,
    increment_table,
    raw,
    refined,
)
from turnstile.lake.writes import append, replace
from turnstile.maintenance.erased import ERASED_USERS
from turnstile.operators.joins import filter_new_keys
from turnstile.plans.full_run import build_lake_with_all_layers
from turnstile.plans.gold import append_to_gold
from turnstile.plans.loads import transform_to_silver
from turnstile.quality.sales import REJECTED_SALES
from turnstile.reports.monthly import MONTHLY_TOTALS_SQL, refresh_monthly_report
from turnstile.schemas import ENTITIES, INCREMENTAL_EXTRACTS, get_key_column
from turnstile.scratch import materialize, scratch_scope
from turnstile.session import map_concurrently, union_all
from turnstile.sources.extracts import FileSource, get_extract_path
from turnstile.sources.registry import read_source, register, get_source_entry

SALES_LOAD_JOURNAL = Journal("sales_loads", "run_number int")
UPDATE_JOURNAL = Journal("updates", "run_number int")


@scratch_scope()
def load_new_sales(lake: Lake, source: DataFrame) -> int:
    """Append all rows whose salesid is not yet in ``raw_sales`` and return the run number.

    Appended rows store the run number in ``load_run``. If a run is interrupted while publishing,
    the next call completes that same run.
    """
    table = raw("sales", get_bronze_format(lake.spark))
    run_number = _get_next_run_number(lake, SALES_LOAD_JOURNAL)
    if lake.exists(table):
        source = filter_new_keys(source, lake.read(table), "salesid")
    marker_path = f"{lake.state_folder()}/sales_loads/{run_number}"
    append(lake, table, source.withColumn("load_run", F.lit(run_number)), marker_path)
    SALES_LOAD_JOURNAL.note(lake, run_number=run_number)
    return run_number


@scratch_scope()
def update_lake(lake: Lake) -> DataFrame:
    """Load new source rows through all layers of an existing lake and return the monthly report.

    This is the daily alternative to a full run. It scans the id columns, but its joins and writes
    scale only with the new rows. Each layer loads its missing rows from the previous layer, so rows
    that other jobs wrote to bronze are included. The next call completes an interrupted run with
    the same rows. Existing gold rows are not updated for late-arriving buyers or events; use
    ``repair_gold`` for that.
    """
    required_tables = [*map(raw, ENTITIES), *map(refined, ENTITIES), *GOLD_TABLES]
    if missing := [table.name for table in required_tables if not lake.exists(table)]:
        raise LakeError(
            f"only a built lake can be updated, and this lacks {', '.join(missing)}"
        )
    run_number = _get_next_run_number(lake, UPDATE_JOURNAL)

    def get_marker_path(table: Table) -> str:
        return f"{lake.state_folder()}/updates/{run_number}/{table.name}"

    map_concurrently(
        lake.spark,
        lambda entity: _append_to_bronze_and_silver(lake, entity, get_marker_path),
        ENTITIES,
    )
    new_sales = lake.read(increment_table("sales"))
    if not new_sales.isEmpty():
        append_to_gold(lake, new_sales, get_marker_path)
    UPDATE_JOURNAL.note(lake, run_number=run_number)
    return refresh_monthly_report(lake)


def _get_next_run_number(lake: Lake, completed_runs: Journal) -> int:
    return (completed_runs.read(lake).agg(F.max("run_number")).first()[0] or 0) + 1


def _append_to_bronze_and_silver(
    lake: Lake, entity: str, get_marker_path: Callable[[Table], str]
) -> None:
    """Append to bronze, then silver. The silver increment is stored so gold gets the same rows."""
    bronze_table = raw(entity)
    silver_table = refined(entity)
    erased_tables = [ERASED_USERS] if entity == "users" else []
    rejected_tables = [REJECTED_SALES] if entity == "sales" else []

    def exclude_existing_keys(tables: list[Table], df: DataFrame) -> DataFrame:
        key = get_key_column(entity)
        existing_keys = union_all(
            lake.read(table).select(key) for table in tables if lake.exists(table)
        )
        return filter_new_keys(df, existing_keys, key)

    source = read_source(lake, get_source_entry(lake, entity))
    bronze_increment = materialize(
        exclude_existing_keys([bronze_table, *erased_tables], source)
    )
    if (
        files.exists(lake.spark, get_marker_path(bronze_table))
        or not bronze_increment.isEmpty()
    ):
        append(lake, bronze_table, bronze_increment, get_marker_path(bronze_table))

    # Ids that silver has deleted or rejected also count as processed.
    unprocessed = exclude_existing_keys(
        [silver_table, applied_changes(entity), *erased_tables, *rejected_tables],
        lake.read(bronze_table),
    )
    replace(
        lake,
        increment_table(entity),
        transform_to_silver(entity, unprocessed.drop("load_run")),
        get_marker_path(increment_table(entity)),
    )
    if not (silver_increment := lake.read(increment_table(entity))).isEmpty():
        append(lake, silver_table, silver_increment, get_marker_path(silver_table))


def lake_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a scratch lake from the incremental extracts and return its monthly report."""
    lake = build_lake_with_all_layers(spark, data_dir)
    extract_paths = {
        name: get_extract_path(data_dir, extract)
        for name, extract in INCREMENTAL_EXTRACTS.items()
    }
    register(lake, FileSource(spark, extract_paths), pattern="|".join(extract_paths))
    return update_lake(lake)


UPDATED_MONTHLY_TOTALS_SQL = f"""
WITH added AS (
    WITH ticket_sales AS (FROM sales_extract ANTI JOIN main.ticket_sales USING (salesid)),
    listings AS (
        FROM main.listings UNION ALL FROM listing_extract ANTI JOIN main.listings USING (listid)
    ), ticket_users AS (
        FROM main.ticket_users
        UNION ALL FROM user_extract ANTI JOIN main.ticket_users USING (userid)
    ), ticket_events AS (
        FROM main.ticket_events
        UNION ALL BY NAME FROM event_extract ANTI JOIN main.ticket_events USING (eventid)
    )
    FROM ({MONTHLY_TOTALS_SQL})
)
SELECT sales_year, sales_month, sum(sum_sales)::DECIMAL(26, 2) AS sum_sales,
       sum(sum_commission)::DECIMAL(26, 2) AS sum_commission,
       sum(order_volume)::BIGINT AS order_volume
FROM (FROM ({MONTHLY_TOTALS_SQL}) UNION ALL FROM added) GROUP BY sales_year, sales_month
"""
