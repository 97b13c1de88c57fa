"""Monthly revenue report and single-month drill-down."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import files
from turnstile.functions.money import TOTAL_TYPE, sum_money
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import SALES_BY_CATEGORY, SALES_BY_DATE, Table
from turnstile.lake.writes import (
    PartitionKey,
    in_partitions,
    parse_partition_key,
    partition_key,
    replace,
)
from turnstile.plans.enrich import WIDE_SALES_SQL
from turnstile.plans.gold import build_lake_with_gold
from turnstile.session import map_concurrently, create_literal_df

MONTHLY_REPORT = Table("results", "monthly_sales_report", file_format="csv")
REPORT_MONTH_COLUMNS = ["sales_year", "sales_month"]

_REPORT_SCHEMA = f"sales_year int, sales_month int, sum_sales {TOTAL_TYPE}, sum_commission {TOTAL_TYPE}, order_volume long"


def monthly_totals(
    gold: DataFrame, *also_by: Column, orders: Column | None = None
) -> DataFrame:
    """Aggregate revenue, commission and orders by month. Sales with a null date get their own row.

    ``orders`` overrides the order count expression, for input that is already aggregated.
    """
    return gold.groupBy(
        *also_by,
        F.year("caldate").alias("sales_year"),
        F.month("caldate").alias("sales_month"),
    ).agg(
        sum_money("sale_amount").alias("sum_sales"),
        sum_money("commission").alias("sum_commission"),
        (F.count("*") if orders is None else orders).alias("order_volume"),
    )


def sum_monthly_subtotals(subtotals: DataFrame) -> DataFrame:
    """Combine partial aggregates into monthly totals."""
    return subtotals.groupBy(*REPORT_MONTH_COLUMNS).agg(
        sum_money("sum_sales").alias("sum_sales"),
        sum_money("sum_commission").alias("sum_commission"),
        F.sum("order_volume").alias("order_volume"),
    )


def sort_by_month(report: DataFrame) -> DataFrame:
    """Sort monthly totals chronologically, with nulls last."""
    return report.orderBy(*[F.asc_nulls_last(name) for name in REPORT_MONTH_COLUMNS])


def publish_monthly_report(lake: Lake) -> DataFrame:
    """Write the stored gold table's monthly totals as CSV and return them sorted by month."""
    return _save_report(lake, monthly_totals(lake.read(SALES_BY_CATEGORY)))


def refresh_monthly_report(lake: Lake) -> DataFrame:
    """Publish the monthly report incrementally, reading only gold partitions whose files changed.

    Each partition's totals are cached under a fingerprint of its path, file count and size, so
    changes are detected regardless of which job made them.
    """
    cache_dir = f"{lake.state_folder()}/month_totals"
    cached_totals = json.loads(files.read_latest_text(lake.spark, cache_dir) or "{}")
    fingerprints = _get_partition_fingerprints(lake)
    totals = {
        fingerprint: cached_totals.get(fingerprint, [])
        for fingerprint in fingerprints.values()
    }
    changed_partitions = [
        key
        for key, fingerprint in fingerprints.items()
        if fingerprint not in cached_totals
    ]
    gold = lake.read(SALES_BY_DATE).where(
        in_partitions(SALES_BY_DATE, changed_partitions)
    )
    new_totals = monthly_totals(gold, partition_key(SALES_BY_DATE).alias("key"))
    for key, record in new_totals.select(
        "key", F.to_json(F.struct(*new_totals.columns[1:]))
    ).collect():
        totals[fingerprints[tuple(key)]].append(json.loads(record))
    files.write_text(
        lake.spark, f"{cache_dir}/{files.unique_name()}", json.dumps(totals)
    )

    records = [
        record for partition_totals in totals.values() for record in partition_totals
    ]
    return _save_report(
        lake,
        sum_monthly_subtotals(create_literal_df(lake.spark, records, _REPORT_SCHEMA)),
    )


def _save_report(lake: Lake, report: DataFrame) -> DataFrame:
    replace(lake, MONTHLY_REPORT, sort_by_month(report))
    return sort_by_month(lake.read(MONTHLY_REPORT))


def _get_partition_fingerprints(lake: Lake) -> dict[PartitionKey, str]:
    def compute_fingerprint(
        partition_location: tuple[str, str],
    ) -> tuple[PartitionKey, str]:
        partition, folder = partition_location
        file_count, size_bytes = files.folder_size(lake.spark, folder)
        return (
            parse_partition_key(lake, partition),
            f"{file_count} files of {size_bytes} bytes in {folder}",
        )

    lake.refresh(SALES_BY_DATE)
    return dict(
        map_concurrently(
            lake.spark,
            compute_fingerprint,
            lake.partition_folders(SALES_BY_DATE).items(),
        )
    )


def days_of_month(gold_by_date: DataFrame, year: int, month: str) -> DataFrame:
    """Aggregate one month by day and category group, pruning the stored table to that partition."""
    return (
        gold_by_date.where((F.col("year") == year) & (F.col("month") == month))
        .groupBy("caldate", "catgroup")
        .agg(
            F.count("*").alias("order_volume"),
            F.sum("qtysold").alias("tickets"),
            sum_money("sale_amount").alias("sum_sales"),
        )
    )


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scratch lake from the extracts in ``data_dir`` and publish its monthly report."""
    return publish_monthly_report(
        build_lake_with_gold(spark, data_dir, SALES_BY_CATEGORY)
    )


def gold_one_month_report(
    spark: SparkSession, data_dir: str, year: int = 2024, month: str = "NOV"
) -> DataFrame:
    """Build a scratch lake from ``data_dir`` and run ``days_of_month`` on its gold table."""
    lake = build_lake_with_gold(spark, data_dir, SALES_BY_DATE)
    return days_of_month(lake.read(SALES_BY_DATE), year, month)


MONTHLY_TOTALS_SQL = f"""
SELECT year(caldate)::INT AS sales_year, month(caldate)::INT AS sales_month,
       sum(pricepaid * qtysold)::DECIMAL(26, 2) AS sum_sales,
       sum(commission)::DECIMAL(26, 2) AS sum_commission, count(*) AS order_volume
FROM ({WIDE_SALES_SQL}) GROUP BY ALL ORDER BY ALL NULLS LAST
"""

DAYS_OF_NOVEMBER_2024_SQL = f"""
SELECT caldate, catgroup, count(*) AS order_volume, sum(qtysold)::BIGINT AS tickets,
       sum(sale_amount)::DECIMAL(26, 2) AS sum_sales
FROM ({WIDE_SALES_SQL}) WHERE year = 2024 AND month = 'NOV' GROUP BY ALL
"""
