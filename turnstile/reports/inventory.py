"""Inventory reports: listing sell-through and daily ticket availability."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of, days_between
from turnstile.functions.money import sum_or_zero
from turnstile.sources.extracts import read_extracts


def sell_through(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each listing's tickets offered, sold and remaining, and its days to first sale.

    Listings and sales are unioned and aggregated together, which needs one shuffle and no join.
    """
    offers = listings.select(
        "listid", "numtickets", "listtime", F.lit(True).alias("is_listing")
    )
    orders = sales.select(
        "listid", "qtysold", "saletime", F.lit(False).alias("is_listing")
    )
    totals = (
        offers.unionByName(orders, allowMissingColumns=True)
        .groupBy("listid")
        .agg(
            F.bool_or("is_listing").alias("is_listed"),
            F.max("numtickets").alias("offered"),
            F.count_if(~F.col("is_listing")).alias("orders"),
            sum_or_zero("qtysold").alias("sold"),
            F.min("listtime").alias("first_listed"),
            F.min("saletime").alias("first_sold"),
        )
    )
    remaining = F.col("offered") - F.col("sold")
    status = (
        F.when(F.col("offered").isNull(), "unknown")
        .when(remaining < 0, "oversold")
        .when(F.col("sold") <= 0, "unsold")
        .when(remaining == 0, "sold_out")
        .otherwise("open")
    )
    return totals.where("is_listed").select(
        "listid",
        "offered",
        "orders",
        "sold",
        remaining.alias("remaining"),
        status.alias("listing_status"),
        days_between("first_listed", "first_sold").alias("days_to_first_sale"),
    )


def daily_stock(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute tickets listed, tickets sold and closing inventory per event and day.

    The running balance is computed over daily totals, so the window has one row per event and day.
    """

    def select_movements(df: DataFrame, time_col: str, quantity_col: str) -> DataFrame:
        return df.select(
            "eventid", date_of(time_col).alias("stock_date"), quantity_col
        ).dropna()

    daily_totals = (
        select_movements(listings, "listtime", "numtickets")
        .unionByName(
            select_movements(sales, "saletime", "qtysold"), allowMissingColumns=True
        )
        .groupBy("eventid", "stock_date")
        .agg(
            sum_or_zero("numtickets").alias("listed"),
            sum_or_zero("qtysold").alias("sold"),
        )
    )
    window = Window.partitionBy("eventid").orderBy("stock_date")
    return daily_totals.withColumn(
        "on_offer", F.sum(F.col("listed") - F.col("sold")).over(window)
    )


def listing_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sell_through`` on the extracts in ``data_dir``."""
    return sell_through(*read_extracts(spark, data_dir, "listings", "ticket_sales"))


def event_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``daily_stock`` on the extracts in ``data_dir``."""
    return daily_stock(*read_extracts(spark, data_dir, "listings", "ticket_sales"))


SELL_THROUGH_SQL = """
SELECT listid, offered, count(salesid) AS orders, coalesce(sum(qtysold), 0)::BIGINT AS sold,
       offered - sold AS remaining,
       CASE WHEN offered IS NULL THEN 'unknown' WHEN remaining < 0 THEN 'oversold'
            WHEN sold <= 0 THEN 'unsold' WHEN remaining = 0 THEN 'sold_out'
            ELSE 'open' END AS listing_status,
       (min(saletime)::DATE - listed::DATE)::INT AS days_to_first_sale
FROM (SELECT listid, max(numtickets) AS offered, min(listtime) AS listed FROM listings GROUP BY 1)
LEFT JOIN ticket_sales USING (listid) GROUP BY listid, offered, listed
"""

DAILY_INVENTORY_SQL = """
SELECT eventid, stock_date, coalesce(added, 0)::BIGINT AS listed,
       coalesce(taken, 0)::BIGINT AS sold,
       (sum(listed - sold) OVER (PARTITION BY eventid ORDER BY stock_date))::BIGINT AS on_offer
FROM (SELECT eventid, listtime::DATE AS stock_date, sum(numtickets) AS added
      FROM listings GROUP BY ALL)
FULL JOIN (SELECT eventid, saletime::DATE AS stock_date, sum(qtysold) AS taken
           FROM ticket_sales GROUP BY ALL) USING (eventid, stock_date)
WHERE eventid IS NOT NULL AND stock_date IS NOT NULL AND coalesce(added, taken) IS NOT NULL
"""
