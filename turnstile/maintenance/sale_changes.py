"""Merge late-arriving sales, corrections and cancellations into silver and gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_money
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import SALES_BY_DATE, Table, refined
from turnstile.lake.writes import replace
from turnstile.maintenance.ledger import get_pending_changes, record_applied_changes
from turnstile.operators.changes import apply_changes, get_upsert_rows
from turnstile.operators.joins import filter_by_ids
from turnstile.plans.enrich import WIDE_SALES_SQL
from turnstile.plans.gold import build_lake_with_gold, update_gold
from turnstile.plans.loads import create_lake_with_silver
from turnstile.scratch import materialize, scratch_scope
from turnstile.session import run_concurrently
from turnstile.sources.extracts import read_extract

SALES = refined("sales")
UNKNOWN_SALE_CHANGES = Table("quarantine", "sale_changes")


@scratch_scope()
def merge_sale_changes(lake: Lake, log: DataFrame) -> None:
    """Apply a full or partial change log to ``refined_sales`` and any existing gold tables.

    In silver, only rows near a changed id are joined to the log; the rest are copied unchanged. In
    gold, only partitions containing the old or new version of a changed sale are rewritten. A job
    interrupted at any point can be completed by rerunning it. A log with no net changes, such as
    one that was already merged, triggers no rewrites.
    """
    pending_changes = get_pending_changes(lake, "sales", log, UNKNOWN_SALE_CHANGES)
    if pending_changes.isEmpty():
        return
    stored = lake.read(SALES)
    changed_rows, merged = run_concurrently(
        lake.spark,
        lambda: materialize(_get_net_changed_rows(stored, pending_changes)),
        lambda: apply_changes(stored, pending_changes, "salesid"),
    )
    if not changed_rows.isEmpty():
        update_gold(lake, merged, affected=changed_rows)
        replace(lake, SALES, merged)
    record_applied_changes(lake, "sales", pending_changes)


def _get_net_changed_rows(sales: DataFrame, changes: DataFrame) -> DataFrame:
    old_rows = filter_by_ids(sales, changes, "salesid").withColumn("_sign", F.lit(-1))
    new_rows = get_upsert_rows(changes, like=sales).withColumn("_sign", F.lit(1))
    net_counts = (
        old_rows.unionByName(new_rows)
        .groupBy(*sales.columns)
        .agg(F.sum("_sign").alias("_net"))
    )
    return net_counts.where(F.col("_net") != 0).drop("_net")


def sales_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log in ``data_dir`` into a scratch lake and return ``refined_sales``."""
    lake = create_lake_with_silver(spark, data_dir, ["sales"])
    merge_sale_changes(lake, read_extract(spark, data_dir, "sale_changes"))
    return lake.read(SALES)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the sales change log and return row count and revenue per monthly gold partition."""
    lake = build_lake_with_gold(spark, data_dir, SALES_BY_DATE)
    merge_sale_changes(lake, read_extract(spark, data_dir, "sale_changes"))
    return (
        lake.read(SALES_BY_DATE)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("row_count"), sum_money("sale_amount").alias("sum_sales")
        )
    )


MERGED_SALES_SQL = """
WITH deciding AS (
    SELECT * FROM sale_changes WHERE changetype IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY changetime DESC, changeid DESC) = 1
)
SELECT * FROM main.ticket_sales ANTI JOIN deciding USING (salesid)
UNION ALL
SELECT * EXCLUDE (changeid, changetype, changetime) FROM deciding WHERE changetype <> 'D'
"""

REFRESHED_GOLD_MONTHS_SQL = f"""
WITH ticket_sales AS ({MERGED_SALES_SQL})
SELECT year, nullif(month, '') AS month, count(*) AS row_count,
       sum(sale_amount)::DECIMAL(26, 2) AS sum_sales
FROM ({WIDE_SALES_SQL}) GROUP BY 1, 2
"""
