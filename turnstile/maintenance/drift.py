"""Detect gold partitions that have drifted from silver and rebuild only those.

Gold can silently become stale after it is built: users are renamed, an event arrives after its
first sales, or silver is reloaded. A full rebuild would rewrite the lake's two largest tables.
Instead, each stored partition's fingerprint is compared with the one expected from current silver
data, and only mismatched partitions are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_or_zero
from turnstile.functions.text import empty_as_null
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import GOLD_TABLES, SALES_BY_DATE, Table, refined
from turnstile.lake.writes import PartitionKey, collect_partition_keys
from turnstile.maintenance.user_changes import MERGED_USERS_SQL, merge_user_changes
from turnstile.operators.copies import row_hash
from turnstile.plans.enrich import Dimensions
from turnstile.plans.gold import (
    SALES_BY_DATE_SQL,
    build_gold_rows,
    select_gold_columns,
    build_lake_with_gold,
    derive_category_table,
    rebuild_partitions,
)
from turnstile.scratch import materialize, scratch_scope
from turnstile.sources.extracts import read_extract


def compare_partitions(
    table: Table, stored: DataFrame, expected: DataFrame
) -> DataFrame:
    """Return ``stored_rows``, ``expected_rows`` and ``is_current`` for each partition.

    A partition's fingerprint is the sum of its row hashes. It is independent of row order and has
    a collision probability of about one in 2**64. Computing it does not shuffle the input rows.
    """
    # Aggregate each side first: below a union, Spark would scan each bucket in a single task.
    fingerprints = _fingerprint_partitions(table, stored, "stored").unionByName(
        _fingerprint_partitions(table, expected, "expected"), allowMissingColumns=True
    )
    return fingerprints.groupBy(*table.partition_by).agg(
        sum_or_zero("stored_rows").alias("stored_rows"),
        sum_or_zero("expected_rows").alias("expected_rows"),
        F.sum("stored_hashes").eqNullSafe(F.sum("expected_hashes")).alias("is_current"),
    )


def _fingerprint_partitions(table: Table, df: DataFrame, prefix: str) -> DataFrame:
    string_columns = [
        name
        for name, dtype in df.dtypes
        if name in table.partition_by and dtype == "string"
    ]
    return (
        df.withColumns({name: empty_as_null(name) for name in string_columns})
        .groupBy(*table.partition_by)
        .agg(
            F.count("*").alias(f"{prefix}_rows"),
            F.sum(row_hash(df).cast("decimal(20,0)")).alias(f"{prefix}_hashes"),
        )
    )


def audit_gold(lake: Lake, table: Table = SALES_BY_DATE) -> DataFrame:
    """Run ``compare_partitions`` on a gold table and the rows expected from current silver data."""
    expected = build_gold_rows(
        table, lake.read(refined("sales")), Dimensions.from_silver(lake)
    )
    return compare_partitions(table, lake.read(table), expected)


@scratch_scope()
def repair_gold(lake: Lake) -> dict[str, int]:
    """Rebuild stale partitions of the existing gold tables and return the count per table.

    If both tables exist, sales by category is checked against the repaired sales by date, which
    avoids joins. Rerun the job to complete an interrupted repair.
    """
    repaired_counts = {}
    for table in filter(lake.exists, GOLD_TABLES):
        if SALES_BY_DATE.name in repaired_counts:
            expected = select_gold_columns(table, lake.read(SALES_BY_DATE))
            if stale_partitions := _get_stale_partitions(
                table, compare_partitions(table, lake.read(table), expected)
            ):
                derive_category_table(lake, stale_partitions)
        else:
            stale_partitions = _repair_from_silver(lake, table)
        repaired_counts[table.name] = len(stale_partitions)
    return repaired_counts


def _repair_from_silver(lake: Lake, table: Table) -> list[PartitionKey]:
    comparison = materialize(audit_gold(lake, table))
    if stale_partitions := _get_stale_partitions(table, comparison):
        row_counts = dict(
            comparison.groupBy("is_current").agg(F.sum("expected_rows")).collect()
        )
        # Recomputing a month filter needs only the calendar; a category filter must join events.
        should_materialize = table != SALES_BY_DATE or row_counts[
            False
        ] <= row_counts.get(True, 0)
        sales = lake.read(refined("sales"))
        rebuild_partitions(
            lake,
            table,
            stale_partitions,
            sales,
            Dimensions.from_silver(lake),
            should_materialize,
        )
    return stale_partitions


def _get_stale_partitions(table: Table, comparison: DataFrame) -> list[PartitionKey]:
    return collect_partition_keys(table, comparison.where(~F.col("is_current")))


def _build_lake_with_changed_users(spark: SparkSession, data_dir: str) -> Lake:
    lake = build_lake_with_gold(spark, data_dir, SALES_BY_DATE)
    merge_user_changes(lake, read_extract(spark, data_dir, "user_changes"))
    return lake


def gold_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge user changes into a scratch lake and report which monthly gold partitions are stale."""
    return audit_gold(_build_lake_with_changed_users(spark, data_dir))


def gold_drift_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge user changes into a scratch lake, repair gold and return sales by date."""
    lake = _build_lake_with_changed_users(spark, data_dir)
    repair_gold(lake)
    return lake.read(SALES_BY_DATE)


REPAIRED_GOLD_SQL = (
    f"WITH ticket_users AS ({MERGED_USERS_SQL}) SELECT * FROM ({SALES_BY_DATE_SQL})"
)

DRIFTED_MONTHS_SQL = f"""
WITH versions AS (
    SELECT * EXCLUDE (is_stored), count(*) FILTER (is_stored) AS held,
           count(*) FILTER (NOT is_stored) AS wanted
    FROM (SELECT *, true AS is_stored FROM ({SALES_BY_DATE_SQL})
          UNION ALL SELECT *, false FROM ({REPAIRED_GOLD_SQL}))
    GROUP BY ALL
)
SELECT year, month, sum(held)::BIGINT AS stored_rows, sum(wanted)::BIGINT AS expected_rows,
       bool_and(held = wanted) AS is_current
FROM versions GROUP BY year, month
"""
