"""Audit of the information lost when silver drops the listings' total price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import AMOUNT_TYPE
from turnstile.sources.extracts import read_extract


def underivable_totals(raw_listings: DataFrame) -> DataFrame:
    """Return listings whose ``totalprice`` differs from ticket price times ticket count.

    These totals can only be recovered from bronze. ``derived_total`` is null when the price or
    ticket count is missing.
    """
    derived_total = (F.col("priceperticket") * F.col("numtickets")).cast(AMOUNT_TYPE)
    raw_total = F.col("totalprice")
    return raw_listings.where(
        raw_total.isNotNull() & ~raw_total.eqNullSafe(derived_total)
    ).select(
        "listid",
        "numtickets",
        "priceperticket",
        "totalprice",
        derived_total.alias("derived_total"),
    )


def listing_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``underivable_totals`` on the extracts in ``data_dir``."""
    return underivable_totals(read_extract(spark, data_dir, "listings"))


LISTING_TOTAL_MISMATCHES_SQL = """
SELECT listid, numtickets, priceperticket, totalprice,
       (priceperticket * numtickets)::DECIMAL(15, 2) AS derived_total
FROM listings
WHERE totalprice <> derived_total OR (totalprice IS NOT NULL AND derived_total IS NULL)
"""
