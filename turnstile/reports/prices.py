"""Price reports: prices by purchase lead time, and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import days_between
from turnstile.operators.joins import lookup
from turnstile.operators.quantiles import MEDIAN, exact_quantiles, histogram_quantiles
from turnstile.reports.common import (
    DEDUPLICATED_EVENTS_SQL,
    deduplicate_events,
    filter_paid_purchases,
)
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extract, read_extracts


def lead_time_bucket() -> Column:
    """Bucket the days from ``saletime`` to ``starttime``; null if either timestamp is null."""
    lead_days = days_between("saletime", "starttime")
    return (
        F.when(lead_days < 0, "after")
        .when(lead_days <= 1, "0-1")
        .when(lead_days <= 7, "2-7")
        .when(lead_days <= 30, "8-30")
        .when(lead_days > 30, "31+")
    )


def lead_time_prices(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Compute volume, mean ticket price and exact median order price by category and lead time."""
    group_columns = ["catid", "lead_band"]
    histogram = materialize(
        lookup(
            filter_paid_purchases(sales),
            deduplicate_events(events, "catid", "starttime"),
            "eventid",
            "inner",
        )
        .where(F.col("starttime").isNotNull())
        .groupBy("catid", lead_time_bucket().alias("lead_band"), "pricepaid")
        .agg(F.count("*").alias("orders"), F.sum("qtysold").alias("tickets"))
    )
    revenue = F.sum(F.col("pricepaid") * F.col("tickets")).cast("double")
    totals = histogram.groupBy(*group_columns).agg(
        F.sum("orders").alias("orders"),
        F.sum("tickets").alias("tickets"),
        (revenue / F.sum("tickets")).alias("mean_price"),
    )
    medians = histogram_quantiles(
        histogram, group_columns, "pricepaid", "orders", {"median_price": MEDIAN}
    )
    return totals.join(medians.drop("group_size"), group_columns)


def price_outliers(sales: DataFrame, factor: int = 3, min_sales: int = 10) -> DataFrame:
    """Return sales priced above ``median * factor`` or below ``median / factor`` for their event.

    Events with fewer than ``min_sales`` priced sales are skipped, as their median is unreliable.
    """
    price = F.col("pricepaid")
    median = F.col("median_price")
    priced_sales = sales.where(F.col("eventid").isNotNull() & (price > 0))
    medians = exact_quantiles(
        priced_sales, ["eventid"], "pricepaid", {"median_price": MEDIAN}
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup(
            priced_sales,
            medians.where(F.col("group_size") >= min_sales),
            "eventid",
            "inner",
        )
        .select("salesid", "eventid", price, median, direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )


def price_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``lead_time_prices`` on the extracts in ``data_dir``."""
    return lead_time_prices(
        *read_extracts(spark, data_dir, "ticket_sales", "ticket_events")
    )


def sale_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``price_outliers`` on the extracts in ``data_dir``."""
    return price_outliers(read_extract(spark, data_dir, "ticket_sales"))


LEAD_TIME_PRICES_SQL = f"""
SELECT catid, CASE WHEN days < 0 THEN 'after' WHEN days < 2 THEN '0-1' WHEN days < 8 THEN '2-7'
                   WHEN days < 31 THEN '8-30' ELSE '31+' END AS lead_band,
       count(*) AS orders, sum(qtysold)::BIGINT AS tickets,
       sum(pricepaid * qtysold)::DOUBLE / sum(qtysold) AS mean_price,
       quantile_disc(pricepaid, 0.5) AS median_price
FROM (SELECT *, starttime::DATE - saletime::DATE AS days
      FROM ticket_sales JOIN ({DEDUPLICATED_EVENTS_SQL}) USING (eventid))
WHERE pricepaid > 0 AND qtysold > 0 AND days IS NOT NULL GROUP BY 1, 2
"""

PRICE_OUTLIERS_SQL = """
SELECT salesid, eventid, pricepaid, quantile_disc(pricepaid, 0.5) OVER same_event AS median_price,
       CASE WHEN pricepaid > 3 * median_price THEN 'high'
            WHEN 3 * pricepaid < median_price THEN 'low' END AS direction
FROM ticket_sales WHERE eventid IS NOT NULL AND pricepaid > 0
WINDOW same_event AS (PARTITION BY eventid)
QUALIFY count(*) OVER same_event >= 10 AND direction IS NOT NULL
"""
