"""Sales validation: row-level rules and consistency checks against listings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sale_amount
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import write
from turnstile.operators.joins import lookup
from turnstile.plans.loads import write_silver
from turnstile.session import run_concurrently
from turnstile.sources.extracts import read_extract, read_extracts

REJECTED_SALES = Table("quarantine", "sales")


def _any_null(*columns: str) -> Column:
    return F.greatest(*[F.col(name).isNull() for name in columns])


def rejection_reason() -> Column:
    """Return the first rule a sale fails, or null if valid. Guest sales and refunds are allowed."""
    zero, amount = F.lit(0), sale_amount()
    commission_in_range = F.col("commission").between(
        F.least(zero, amount), F.greatest(zero, amount)
    )
    return (
        F.when(_any_null("listid", "sellerid", "eventid", "dateid"), "missing_key")
        .when(
            _any_null("qtysold", "pricepaid", "commission", "saletime"), "missing_value"
        )
        .when(F.col("qtysold") == 0, "zero_quantity")
        .when(F.col("pricepaid") <= 0, "bad_price")
        .when(~commission_in_range, "bad_commission")
    )


def validate_and_write_sales(
    lake: Lake, sales: DataFrame, mode: str = "append"
) -> None:
    """Write valid sales to ``refined_sales`` and quarantine the rest with a rejection reason."""
    checked_sales = sales.withColumn("reason", rejection_reason())
    is_valid = F.col("reason").isNull()
    run_concurrently(
        lake.spark,
        lambda: write_silver(
            lake, "sales", checked_sales.where(is_valid).drop("reason"), mode
        ),
        lambda: write(lake, REJECTED_SALES, checked_sales.where(~is_valid), mode),
    )


def listing_mismatches(sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return sales that fail a check against every version of their listing, one flag per check.

    A null on either side is not a mismatch. A single join to a fixed-size summary of each listing
    filters out most sales; only the rest are compared with individual listing versions.
    """
    listing_summaries = listings.groupBy("listid").agg(
        F.min("listtime").alias("first_listed"),
        F.max("priceperticket").alias("highest_ask"),
        *[F.min(key).alias(f"least_{key}") for key in ("sellerid", "eventid")],
        *[F.max(key).alias(f"greatest_{key}") for key in ("sellerid", "eventid")],
    )

    def any_version_differs(key: str) -> Column:
        return (F.col(key) != F.col(f"least_{key}")) | (
            F.col(key) != F.col(f"greatest_{key}")
        )

    checks = {
        "wrong_seller": any_version_differs("sellerid"),
        "wrong_event": any_version_differs("eventid"),
        "sold_before_listed": F.col("saletime") < F.col("first_listed"),
        "above_asking": F.col("pricepaid") > F.col("highest_ask"),
    }
    candidates = (
        lookup(sales, listing_summaries, "listid", "inner")
        .withColumns(
            {flag: condition.eqNullSafe(True) for flag, condition in checks.items()}
        )
        .where(F.greatest(*checks))
    )
    for flag, key in (("wrong_seller", "sellerid"), ("wrong_event", "eventid")):
        versions = listings.select(
            "listid", key, F.lit(True).alias("matched")
        ).distinct()
        candidates = (
            lookup(candidates, versions, ["listid", key])
            .withColumn(flag, F.col(flag) & F.col("matched").isNull())
            .drop("matched")
        )
    return candidates.where(F.greatest(*checks)).select("salesid", "listid", *checks)


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the sales extract into a scratch lake, returning the quarantined rows."""
    lake = Lake.scratch(spark)
    validate_and_write_sales(lake, read_extract(spark, data_dir, "ticket_sales"))
    return lake.read(REJECTED_SALES)


def sale_listing_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``listing_mismatches`` on the extracts in ``data_dir``."""
    return listing_mismatches(
        *read_extracts(spark, data_dir, "ticket_sales", "listings")
    )


REJECTED_SALES_SQL = """
SELECT *, CASE
    WHEN listid IS NULL OR sellerid IS NULL OR eventid IS NULL OR dateid IS NULL THEN 'missing_key'
    WHEN qtysold + pricepaid + commission IS NULL OR saletime IS NULL THEN 'missing_value'
    WHEN qtysold = 0 THEN 'zero_quantity'
    WHEN pricepaid <= 0 THEN 'bad_price'
    WHEN commission * sign(qtysold) NOT BETWEEN 0 AND pricepaid * abs(qtysold::INT)
        THEN 'bad_commission' END AS reason
FROM ticket_sales WHERE reason IS NOT NULL
"""

LISTING_MISMATCHES_SQL = """
SELECT * EXCLUDE (sale_row) FROM (
    SELECT sale_row, salesid, listid,
           coalesce(bool_and(s.sellerid <> l.sellerid), false) AS wrong_seller,
           coalesce(bool_and(s.eventid <> l.eventid), false) AS wrong_event,
           coalesce(bool_and(saletime < listtime), false) AS sold_before_listed,
           coalesce(bool_and(pricepaid > priceperticket), false) AS above_asking
    FROM (SELECT *, row_number() OVER () AS sale_row FROM ticket_sales) AS s
    JOIN listings AS l USING (listid) GROUP BY ALL
) WHERE wrong_seller OR wrong_event OR sold_before_listed OR above_asking
"""
