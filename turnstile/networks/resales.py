"""Ticket resale analysis: asking-price markups and ownership chains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.as_of import as_of_join
from turnstile.operators.copies import deduplicate_by_key
from turnstile.operators.graphs import find_roots
from turnstile.reports.common import filter_paid_purchases
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extract, read_extracts

_HOLDING_KEYS = ["sellerid", "eventid"]


def resale_listings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Inner-join each listing to its seller's latest earlier purchase for the same event."""
    purchases = filter_paid_purchases(sales).select(
        F.col("buyerid").alias("sellerid"),
        "eventid",
        F.col("saletime").alias("listtime"),
        "salesid",
        "pricepaid",
    )
    valid_listings = listings.select(
        "listid", *_HOLDING_KEYS, "priceperticket", "listtime"
    ).dropna(subset=[*_HOLDING_KEYS, "listtime"])
    ratio = F.col("priceperticket").cast("double") / F.col("latest.pricepaid").cast(
        "double"
    )
    return (
        as_of_join(
            valid_listings, purchases, _HOLDING_KEYS, "listtime", inclusive=False
        )
        .where(F.col("latest").isNotNull())
        .select(
            "listid",
            *_HOLDING_KEYS,
            "priceperticket",
            "latest.*",
            ratio.alias("price_ratio"),
        )
    )


def ticket_origins(sales: DataFrame) -> DataFrame:
    """Return the previous sale and the original sale in each sale's resale chain.

    Tickets have no serial number, so the seller's latest earlier purchase for the same event is
    assumed to be their source. It must be strictly earlier, so chains cannot contain cycles.
    """
    trades = (
        sales.where(F.col("qtysold") > 0)
        .select("salesid", "saletime", "eventid", "sellerid", "buyerid")
        .dropna()
    )
    trades = materialize(deduplicate_by_key(trades, "salesid"))
    purchases = trades.drop("sellerid").withColumnRenamed("buyerid", "sellerid")
    joined = as_of_join(
        trades.drop("buyerid"), purchases, _HOLDING_KEYS, "saletime", inclusive=False
    )
    edges = materialize(
        joined.select("salesid", F.col("latest.salesid").alias("previous_salesid"))
    )
    origins = find_roots(edges.dropna().toDF("node", "parent"))
    return edges.join(
        origins.withColumnRenamed("node", "salesid"), "salesid", "left"
    ).select(
        *edges.columns,
        F.coalesce("root", "salesid").alias("origin_salesid"),
        F.zeroifnull("hops").alias("hops"),
    )


def resale_markups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``resale_listings`` on the extracts in ``data_dir``."""
    return resale_listings(*read_extracts(spark, data_dir, "listings", "ticket_sales"))


def resale_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ticket_origins`` on the extracts in ``data_dir``."""
    return ticket_origins(read_extract(spark, data_dir, "ticket_sales"))


RESALE_LISTINGS_SQL = """
SELECT listid, sellerid, eventid, priceperticket, salesid, pricepaid,
       priceperticket / pricepaid AS price_ratio
FROM listings AS l JOIN LATERAL (
    SELECT salesid, pricepaid FROM ticket_sales AS s
    WHERE s.buyerid = l.sellerid AND s.eventid = l.eventid AND s.saletime < l.listtime
      AND qtysold > 0 AND pricepaid > 0
    ORDER BY saletime DESC, salesid DESC, pricepaid DESC LIMIT 1
) ON true
"""

TICKET_ORIGINS_SQL = """
WITH RECURSIVE trades AS (
    SELECT DISTINCT ON (salesid) salesid, saletime, eventid, sellerid, buyerid FROM ticket_sales
    WHERE qtysold > 0 AND saletime IS NOT NULL AND eventid IS NOT NULL
      AND sellerid IS NOT NULL AND buyerid IS NOT NULL
    ORDER BY ALL
), links AS (
    SELECT salesid, (SELECT p.salesid FROM trades AS p
                     WHERE p.eventid = s.eventid AND p.buyerid = s.sellerid
                       AND p.saletime < s.saletime
                     ORDER BY p.saletime DESC, p.salesid DESC LIMIT 1) AS previous_salesid
    FROM trades AS s
), chains AS (
    SELECT *, salesid AS origin_salesid, 0 AS hops FROM links WHERE previous_salesid IS NULL
    UNION ALL
    SELECT links.*, origin_salesid, hops + 1
    FROM links JOIN chains ON links.previous_salesid = chains.salesid
)
SELECT * FROM chains
"""
