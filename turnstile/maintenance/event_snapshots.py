"""Merge a full snapshot of events into silver and gold, and record the changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_money
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import SALES_BY_CATEGORY, Table, applied_changes, refined
from turnstile.lake.writes import append, replace
from turnstile.operators.joins import lookup, filter_by_keys
from turnstile.plans.enrich import WIDE_SALES_SQL
from turnstile.plans.gold import build_lake_with_gold, update_gold
from turnstile.plans.loads import create_lake_with_silver
from turnstile.sources.extracts import read_extract

EVENTS = refined("event")
EVENT_CHANGES = Table("results", "event_changes")


def compare_snapshots(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, comparing the columns of ``old``.

    A key may have several rows, so its sets of distinct rows are compared. The distinct row counts
    are reported as ``old_versions`` and ``new_versions``.
    """
    combined = old.withColumn("_new", F.lit(False)).unionByName(
        new.select(*old.columns, F.lit(True).alias("_new"))
    )
    versions = combined.groupBy(*old.columns).agg(
        F.bool_or(~F.col("_new")).alias("_in_old"), F.bool_or("_new").alias("_in_new")
    )
    key_stats = versions.groupBy(key).agg(
        F.count_if("_in_old").alias("old_versions"),
        F.count_if("_in_new").alias("new_versions"),
        F.bool_or(F.col("_in_old") != F.col("_in_new")).alias("_differs"),
    )
    change_kind = (
        F.when(F.col("old_versions") == 0, "added")
        .when(F.col("new_versions") == 0, "removed")
        .otherwise("changed")
        .alias("change_kind")
    )
    return key_stats.where("_differs").select(
        key, change_kind, "old_versions", "new_versions"
    )


def merge_event_snapshot(lake: Lake, snapshot: DataFrame) -> DataFrame:
    """Sync ``refined_event`` with a full snapshot, then return the recorded changes.

    In each existing gold table, partitions containing sales of a changed event are rewritten so
    that renamed or reclassified events are reported with their current values.
    """
    stored = lake.read(EVENTS)
    replace(lake, EVENT_CHANGES, compare_snapshots(stored, snapshot, "eventid"))
    changes = lake.read(EVENT_CHANGES)
    if changes.isEmpty():
        return changes
    unchanged = lookup(stored, changes, "eventid", "left_anti")
    upserts = filter_by_keys(snapshot.select(*stored.columns), changes, "eventid")
    merged = unchanged.unionByName(upserts)
    if lake.exists(refined("sales")):
        sales = lake.read(refined("sales"))
        affected = (
            sales.select("eventid", "dateid")
            .distinct()
            .join(changes, "eventid", "semi")
        )
        update_gold(lake, sales, affected, events=merged)
    # Record tombstones so the next update does not reload the removed events from bronze.
    append(
        lake,
        applied_changes("event"),
        changes.where("new_versions = 0").select("eventid"),
    )
    replace(lake, EVENTS, merged)
    return changes


def event_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newer event snapshot in ``data_dir`` into a scratch lake and return the changes."""
    lake = create_lake_with_silver(spark, data_dir, ["event"])
    return merge_event_snapshot(lake, read_extract(spark, data_dir, "event_extract"))


def gold_event_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event snapshot; return row count, show count and revenue per category partition."""
    lake = build_lake_with_gold(spark, data_dir, SALES_BY_CATEGORY)
    merge_event_snapshot(lake, read_extract(spark, data_dir, "event_extract"))
    return (
        lake.read(SALES_BY_CATEGORY)
        .groupBy("catgroup", "catname")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("eventname").alias("shows"),
            sum_money("sale_amount").alias("sum_sales"),
        )
    )


EVENT_CHANGES_SQL = """
WITH earlier AS (SELECT DISTINCT * FROM main.ticket_events),
later AS (SELECT DISTINCT * EXCLUDE (eventstatus, eventnotes) FROM event_extract),
differing AS ((FROM earlier EXCEPT FROM later) UNION (FROM later EXCEPT FROM earlier)),
sizes AS (
    SELECT DISTINCT eventid,
           (SELECT count(*) FROM earlier WHERE eventid = differing.eventid) AS old_versions,
           (SELECT count(*) FROM later WHERE eventid = differing.eventid) AS new_versions
    FROM differing
)
SELECT eventid, CASE 0 WHEN old_versions THEN 'added' WHEN new_versions THEN 'removed'
                ELSE 'changed' END AS change_kind, old_versions, new_versions
FROM sizes
"""

REFRESHED_GOLD_CATEGORIES_SQL = f"""
WITH changes AS ({EVENT_CHANGES_SQL}), ticket_events AS (
    SELECT * FROM main.ticket_events ANTI JOIN changes USING (eventid)
    UNION ALL BY NAME SELECT * FROM event_extract SEMI JOIN changes USING (eventid)
)
SELECT nullif(catgroup, '') AS catgroup, nullif(catname, '') AS catname, count(*) AS row_count,
       count(DISTINCT eventname) AS shows, sum(sale_amount)::DECIMAL(26, 2) AS sum_sales
FROM ({WIDE_SALES_SQL}) GROUP BY 1, 2
"""
