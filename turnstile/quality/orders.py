"""Audits of oversold orders and refunds for customer service review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import days_between
from turnstile.operators.joins import clear_output_partitioning, lookup, filter_by_keys
from turnstile.operators.ordered import OrderedGroups
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extract, read_extracts

_ORDER_KEYS = ["listid", "buyerid"]


def unfillable_sales(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return sales that exceed their listing's remaining inventory, allocated in time order.

    ``tickets_left`` is the inventory before the sale and ``tickets_short`` is the shortfall.
    Inventory never drops below zero, every refund restocks its tickets, and duplicate sales count
    once. Sales are sorted only for listings whose total purchases exceed the tickets offered.
    """
    valid_sales = sales.select("salesid", *_ORDER_KEYS, "saletime", "qtysold").dropna(
        subset=["listid", "saletime", "qtysold"]
    )
    candidate_listings = materialize(
        listings.select("listid", "numtickets")
        .unionByName(valid_sales.where(F.col("qtysold") > 0), allowMissingColumns=True)
        .groupBy("listid")
        .agg(F.max("numtickets").alias("offered"), F.sum("qtysold").alias("bought"))
        .where(F.col("bought") > F.col("offered"))
        .drop("bought")
    )
    candidate_sales = materialize(
        clear_output_partitioning(
            lookup(valid_sales, candidate_listings, "listid", "inner")
        ).distinct()
    )
    opening_stock = F.greatest("offered", F.lit(0))
    return (
        OrderedGroups.of(
            candidate_sales, ["listid"], ["saletime", "salesid", "qtysold", "buyerid"]
        )
        .with_balance_before(
            "tickets_left", -F.col("qtysold").cast("long"), opening=opening_stock
        )
        .rows()
        .select(*valid_sales.columns, "tickets_left")
        .withColumn("tickets_short", F.col("qtysold") - F.col("tickets_left"))
        .where(F.col("tickets_short") > 0)
    )


def trace_refunds(sales: DataFrame) -> DataFrame:
    """Check each refund against the buyer's ticket balance for that listing at refund time.

    ``tickets_held`` is prior purchases minus prior refunds; duplicate sales count once.
    ``finding`` is ``no_purchase`` if there is no prior purchase or the refund lacks a buyer,
    listing or timestamp, ``too_many`` if the refund exceeds the balance, and ``covered``
    otherwise. Each row also identifies the buyer's latest prior purchase from the listing.
    """
    orders = sales.select("salesid", *_ORDER_KEYS, "saletime", "qtysold")
    quantity = F.col("qtysold")
    is_refund = F.col("qtysold") < 0
    is_traceable = F.least(
        *(F.col(name).isNotNull() for name in (*_ORDER_KEYS, "saletime"))
    )
    refunds = materialize(orders.where(is_refund).distinct())
    refund_keys = refunds.select(*_ORDER_KEYS).distinct()
    related_orders = filter_by_keys(
        orders.where(is_traceable & (quantity != 0)), refund_keys, _ORDER_KEYS
    )
    history = materialize(related_orders.distinct().withColumn("is_refund", is_refund))
    traced = (
        OrderedGroups.of(
            history, _ORDER_KEYS, ["saletime", "is_refund", "salesid", "qtysold"]
        )
        .with_balance_before("tickets_held", quantity, opening=F.lit(0))
        .with_previous("purchase", F.when(~is_refund, F.struct("salesid", "saletime")))
        .rows()
        .where(is_refund)
    )
    finding = (
        F.when(F.col("purchase").isNull(), "no_purchase")
        .when(F.col("tickets_held") + quantity < 0, "too_many")
        .otherwise("covered")
    )
    return traced.unionByName(
        refunds.where(~is_traceable), allowMissingColumns=True
    ).select(
        *orders.columns,
        F.zeroifnull("tickets_held").alias("tickets_held"),
        F.col("purchase.salesid").alias("purchase_salesid"),
        days_between("purchase.saletime", "saletime").alias("days_after_purchase"),
        finding.alias("finding"),
    )


def oversold_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``unfillable_sales`` on the extracts in ``data_dir``."""
    return unfillable_sales(*read_extracts(spark, data_dir, "ticket_sales", "listings"))


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``trace_refunds`` on the extracts in ``data_dir``."""
    return trace_refunds(read_extract(spark, data_dir, "ticket_sales"))


# Both queries replay prior orders sequentially instead of using running sums.
OVERSOLD_SALES_SQL = """
WITH queued AS (
    SELECT *, list(qtysold::BIGINT) OVER (
        PARTITION BY listid ORDER BY saletime, salesid, qtysold, buyerid NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM (SELECT DISTINCT salesid, listid, buyerid, saletime, qtysold FROM ticket_sales)
    JOIN (SELECT listid, max(numtickets) AS offered FROM listings GROUP BY listid) USING (listid)
    WHERE saletime IS NOT NULL AND qtysold IS NOT NULL AND offered IS NOT NULL
), stocked AS (
    SELECT * EXCLUDE (offered, earlier),
           list_reduce(list_prepend(greatest(offered, 0)::BIGINT, earlier),
                       lambda stock, sold: greatest(stock - sold, 0)) AS tickets_left
    FROM queued
)
SELECT *, qtysold - tickets_left AS tickets_short FROM stocked WHERE qtysold > tickets_left
"""

REFUND_AUDIT_SQL = """
WITH orders AS (SELECT DISTINCT salesid, listid, buyerid, saletime, qtysold FROM ticket_sales),
refunds AS (
    SELECT *, (
        SELECT list(qtysold::BIGINT ORDER BY saletime, qtysold < 0, salesid, qtysold) FROM orders
        WHERE listid = r.listid AND buyerid = r.buyerid AND qtysold <> 0 AND saletime <= r.saletime
          AND (saletime, qtysold < 0, salesid, qtysold) < (r.saletime, true, r.salesid, r.qtysold)
    ) AS earlier
    FROM orders AS r WHERE qtysold < 0
), balanced AS (
    SELECT * EXCLUDE (earlier),
           list_reduce(list_prepend(0::BIGINT, earlier),
                       lambda held, bought: greatest(held + bought, 0)) AS tickets_held
    FROM refunds
)
SELECT r.*, p.salesid AS purchase_salesid,
       (r.saletime::DATE - p.saletime::DATE)::INT AS days_after_purchase,
       CASE WHEN p.salesid IS NULL THEN 'no_purchase'
            WHEN tickets_held + r.qtysold < 0 THEN 'too_many' ELSE 'covered' END AS finding
FROM balanced AS r LEFT JOIN LATERAL (
    SELECT * FROM orders
    WHERE listid = r.listid AND buyerid = r.buyerid AND saletime <= r.saletime AND qtysold > 0
    ORDER BY saletime DESC, salesid DESC LIMIT 1
) AS p ON true
"""
