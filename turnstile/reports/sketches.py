"""Approximate reports that build a bounded-size sketch per group and shuffle only the sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import month_start
from turnstile.functions.money import sum_or_zero
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import replace
from turnstile.operators.frequent import frequent_values
from turnstile.operators.joins import lookup
from turnstile.operators.subtotals import group_by_grain
from turnstile.reports.common import deduplicate_events
from turnstile.sources.extracts import read_extract, read_extracts

BUYER_SKETCHES = Table("results", "buyer_sketches")
JOIN_KEYS = ["listid", "sellerid", "buyerid", "eventid", "dateid"]

# 2**14 HyperLogLog registers: at most 16 KiB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_buyer_sketches(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers and count orders per category and month."""
    valid_sales = sales.dropna(subset=["buyerid", "saletime"])
    return (
        lookup(valid_sales, deduplicate_events(events, "catid"), "eventid")
        .groupBy("catid", month_start("saletime").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("buyerid", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def estimate_buyers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers from sketches at the ``month``, ``category`` and ``total`` grains.

    Sketches merge without double counting, so filter them first to estimate any other period.
    """
    return group_by_grain(
        sketches, ["catid", "month_start"], ["total", "category", "month"]
    ).agg(
        sum_or_zero("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"),
    )


def estimate_buyers(lake: Lake, sales: DataFrame, events: DataFrame) -> DataFrame:
    """Write buyer sketches to the lake and estimate distinct buyers from the stored sketches."""
    replace(lake, BUYER_SKETCHES, build_buyer_sketches(sales, events))
    return estimate_buyers_from_sketches(lake.read(BUYER_SKETCHES))


def price_quantiles(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 prices per category and year, with at most 0.05% rank error."""
    priced_sales = sales.where((F.col("pricepaid") > 0) & F.col("saletime").isNotNull())
    quantiles = F.percentile_approx(
        "pricepaid", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lookup(priced_sales, deduplicate_events(events, "catid"), "eventid")
        .groupBy("catid", F.year("saletime").alias("sales_year"))
        .agg(
            F.count("*").alias("orders"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )


def hot_join_keys(sales: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find join key values whose estimated share of all sales is at least ``min_share``.

    The count error is under 0.05% of all rows, so the default reports every key with at least 1%
    and none with under 0.5%. These are the keys that cause skew in joins on the sales table.
    """
    most_frequent = frequent_values(
        sales.select(*JOIN_KEYS), top=2 * math.ceil(1 / min_share)
    )
    return (
        most_frequent.unpivot("total_rows", JOIN_KEYS, "column_name", "values")
        .select(
            "column_name",
            F.inline("values").alias("key_value", "rows_estimate"),
            "total_rows",
        )
        .where(F.col("key_value").isNotNull())
        .where(F.col("rows_estimate") >= min_share * F.col("total_rows"))
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``estimate_buyers`` on the extracts in ``data_dir``, using a scratch lake."""
    sales, events = read_extracts(spark, data_dir, "ticket_sales", "ticket_events")
    return estimate_buyers(Lake.scratch(spark), sales, events)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``price_quantiles`` on the extracts in ``data_dir``."""
    return price_quantiles(
        *read_extracts(spark, data_dir, "ticket_sales", "ticket_events")
    )


def approx_hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``hot_join_keys`` on the extracts in ``data_dir``."""
    return hot_join_keys(read_extract(spark, data_dir, "ticket_sales"))
