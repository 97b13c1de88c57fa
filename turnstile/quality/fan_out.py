"""Audit the join fan-out that duplicates sales in gold and measure the overstated revenue."""

from functools import reduce
from operator import mul

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import TOTAL_TYPE, sale_amount
from turnstile.operators.copies import count_row_occurrences
from turnstile.operators.joins import lookup
from turnstile.plans.enrich import EVENT_CATEGORIES_SQL, Dimensions, category_pairs
from turnstile.scratch import materialize
from turnstile.session import union_all
from turnstile.sources.extracts import read_extract

# Maps each fan-out factor column to its sales join key and dimension.
_FANOUT_JOINS = {
    "listing_rows": ("listid", "listings"),
    "seller_rows": ("sellerid", "users"),
    "buyer_rows": ("buyerid", "users"),
    "event_rows": ("eventid", "events"),
    "date_rows": ("dateid", "calendar"),
    "category_pairs": ("eventid", "categories"),
}


def multiplied_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return sales that fan out in gold, with match counts per dimension and the excess revenue.

    Only duplicate keys cause fan-out. They are materialized first so that Spark knows their size
    and, when there are few, can broadcast them instead of shuffling the sales.
    """
    dimension_keys = {
        "listings": dimensions.listings.select("listid"),
        "users": dimensions.users.select("userid"),
        "events": dimensions.events.select("eventid"),
        "calendar": dimensions.calendar.select("dateid"),
        "categories": category_pairs(dimensions.events, dimensions.categories).select(
            "eventid"
        ),
    }
    all_keys = union_all(
        ids.toDF("id").withColumn("dimension", F.lit(name))
        for name, ids in dimension_keys.items()
    )
    duplicate_keys = materialize(
        count_row_occurrences(all_keys, "rows").where(F.col("rows") > 1)
    )

    for factor_column, (join_key, dimension) in _FANOUT_JOINS.items():
        match_counts = duplicate_keys.where(F.col("dimension") == dimension).select(
            "id", "rows"
        )
        sales = lookup(sales, match_counts.toDF(join_key, factor_column), join_key)
    excess_amount = (F.col("copies") - 1) * sale_amount()
    return (
        sales.fillna(1, subset=list(_FANOUT_JOINS))
        .withColumn("copies", reduce(mul, map(F.col, _FANOUT_JOINS)))
        .where(F.col("copies") > 1)
        .select(
            "salesid",
            *_FANOUT_JOINS,
            "copies",
            excess_amount.cast(TOTAL_TYPE).alias("excess_amount"),
        )
    )


def gold_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``multiplied_sales`` on the extracts in ``data_dir``."""
    sales = read_extract(spark, data_dir, "ticket_sales")
    return multiplied_sales(sales, Dimensions.from_extracts(spark, data_dir))


SALES_FANOUT_SQL = f"""
WITH pairs AS ({EVENT_CATEGORIES_SQL}), matches AS (
    SELECT salesid, pricepaid * qtysold AS amount,
        (SELECT greatest(count(*), 1) FROM listings WHERE listid = s.listid) AS listing_rows,
        (SELECT greatest(count(*), 1) FROM ticket_users WHERE userid = s.sellerid) AS seller_rows,
        (SELECT greatest(count(*), 1) FROM ticket_users WHERE userid = s.buyerid) AS buyer_rows,
        (SELECT greatest(count(*), 1) FROM ticket_events WHERE eventid = s.eventid) AS event_rows,
        (SELECT greatest(count(*), 1) FROM calendar_days WHERE dateid = s.dateid) AS date_rows,
        (SELECT greatest(count(*), 1) FROM pairs WHERE eventid = s.eventid) AS category_pairs
    FROM ticket_sales AS s
)
SELECT * EXCLUDE (amount),
       listing_rows * seller_rows * buyer_rows * event_rows * date_rows * category_pairs AS copies,
       ((copies - 1) * amount)::DECIMAL(26, 2) AS excess_amount
FROM matches WHERE copies > 1
"""
