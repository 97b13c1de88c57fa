"""Join the listings and sales streams to find tickets sold within an hour of being listed."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.dates import month_start, time_bucket
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import append
from turnstile.operators.joins import filter_by_ids
from turnstile.scratch import materialize
from turnstile.session import union_all
from turnstile.streaming.runner import MicroBatch, get_months_in_window, start_stream

QUICK_SALES = Table("results", "quick_sales")
QUICK_SALE_CANDIDATES = Table(
    "control", "quick_sale_candidates", partition_by=("month_start",)
)

_MATCH_WINDOW_MINUTES = 60
_MATCH_WINDOW = timedelta(minutes=_MATCH_WINDOW_MINUTES)
_SALE_DETAIL_COLUMNS = ["salesid", "buyerid", "pricepaid"]
_MATCH_COLUMNS = [
    "listid",
    "salesid",
    "buyerid",
    "listtime",
    "saletime",
    "priceperticket",
    "pricepaid",
]


def _union_listings_and_sales(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Union listings and sales, tagged by ``is_sale``, with the columns needed for matching."""
    tagged_listings = listings.select(
        F.lit(False).alias("is_sale"),
        "listid",
        F.col("listtime").alias("time"),
        "priceperticket",
    )
    tagged_sales = sales.select(
        F.lit(True).alias("is_sale"),
        "listid",
        F.col("saletime").alias("time"),
        *_SALE_DETAIL_COLUMNS
    )
    return tagged_listings.unionByName(tagged_sales, allowMissingColumns=True).dropna(
        subset=["listid", "time"]
    )


def _match_quick_sales(listing_side: DataFrame, sale_side: DataFrame) -> DataFrame:
    """Join the listings in one unioned DataFrame to their quick sales in another.

    The hour is part of the join key, so a listing is only compared with two hourly sales buckets.
    """
    hour = time_bucket(F.col("time"), _MATCH_WINDOW_MINUTES)
    listings = listing_side.where(~F.col("is_sale")).select(
        "listid",
        F.explode(F.array(hour, hour + 1)).alias("hour"),
        F.col("time").alias("listtime"),
        "priceperticket",
    )
    sales = sale_side.where("is_sale").select(
        "listid",
        hour.alias("hour"),
        F.col("time").alias("saletime"),
        *_SALE_DETAIL_COLUMNS
    )
    in_window = F.col("saletime").between(
        F.col("listtime"), F.col("listtime") + _MATCH_WINDOW
    )
    return (
        sales.join(listings, ["listid", "hour"])
        .where(in_window)
        .select(*_MATCH_COLUMNS)
    )


def filter_candidates_for_batch(
    candidates: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Filter stored candidates to the batch's listids and the months its match windows overlap."""
    months = get_months_in_window(incoming, "time", _MATCH_WINDOW, _MATCH_WINDOW)
    return filter_by_ids(
        candidates.where(F.col("month_start").isin(months)), incoming, "listid"
    )


def match_quick_sales(
    lake: Lake, listings: DataFrame, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each listing paired with its sales in the first hour, regardless of arrival order.

    A stream-stream join without a watermark would retain both streams in full in the state store.
    They are stored in a Parquet table instead, and each batch reads only the rows it could match.
    """

    def process_batch(batch: MicroBatch) -> None:
        matches = [_match_quick_sales(batch.rows, batch.rows)]
        if lake.exists(QUICK_SALE_CANDIDATES):
            candidates = materialize(
                filter_candidates_for_batch(
                    lake.read(QUICK_SALE_CANDIDATES), batch.rows
                )
            )
            matches += [
                _match_quick_sales(candidates, batch.rows),
                _match_quick_sales(batch.rows, candidates),
            ]
        # Write matches first: they must be computed before the batch is added to the candidates.
        append(lake, QUICK_SALES, union_all(matches), batch.receipt(QUICK_SALES))
        new_candidates = batch.rows.withColumn("month_start", month_start("time"))
        append(
            lake,
            QUICK_SALE_CANDIDATES,
            new_candidates,
            batch.receipt(QUICK_SALE_CANDIDATES),
        )

    return start_stream(
        lake,
        "match_quick_sales",
        _union_listings_and_sales(listings, sales),
        process_batch,
        every,
    )
