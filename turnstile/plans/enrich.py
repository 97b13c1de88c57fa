"""Denormalized sales: each sale with its date, event, category, seller, buyer and amounts.

Every dimension is left-joined, so sales with null or unmatched keys are kept, and duplicate
dimension keys produce one row per match. This also applies to listings, although they add no
columns. ``quality.fan_out`` detects this fan-out; ``maintenance.deduplicate`` prevents it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import (
    PRICE_TYPE,
    TOTAL_TYPE,
    commission_percent,
    sale_amount,
)
from turnstile.functions.text import full_name
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import refined
from turnstile.operators.blocks import Blocks, fits_one_block, lookup_in_block
from turnstile.operators.copies import (
    COPIES_PER_CHUNK,
    count_row_occurrences,
    repeat_rows,
)
from turnstile.operators.joins import lookup, filter_by_ids
from turnstile.schemas import ENTITIES
from turnstile.scratch import materialize
from turnstile.session import map_concurrently
from turnstile.sources.extracts import read_extract

DIMENSION_ENTITIES = ("listing", "users", "event", "category", "date")
GOLD_ENTITIES = ("sales", *DIMENSION_ENTITIES)

_JOIN_KEYS = ("listid", "sellerid", "buyerid", "eventid", "dateid")
_MEASURES = ("pricepaid", "qtysold", "commission")
_EVENT_GROUPS = 256


@dataclass(frozen=True)
class Dimensions:
    """The five dimension tables that sales are joined to."""

    listings: DataFrame
    users: DataFrame
    events: DataFrame
    categories: DataFrame
    calendar: DataFrame

    @classmethod
    def from_silver(cls, lake: Lake) -> "Dimensions":
        """Read the dimensions from a lake's silver layer."""
        return cls(*[lake.read(refined(entity)) for entity in DIMENSION_ENTITIES])

    @classmethod
    def from_extracts(cls, spark: SparkSession, data_dir: str) -> "Dimensions":
        """Read the dimensions from a directory of extracts."""
        return cls(
            *[
                read_extract(spark, data_dir, ENTITIES[name])
                for name in DIMENSION_ENTITIES
            ]
        )

    def needed_by(self, sales: DataFrame) -> "Dimensions":
        """Prune large dimensions to the rows ``sales`` references to avoid full scans and shuffles."""
        user_ids = sales.select(
            F.explode(F.array("sellerid", "buyerid")).alias("userid")
        )
        lookups = [
            (self.listings, sales, "listid"),
            (self.users, user_ids, "userid"),
            (self.events, sales, "eventid"),
        ]
        pruned = map_concurrently(
            sales.sparkSession, lambda args: filter_by_ids(*args), lookups
        )
        return Dimensions(*pruned, self.categories, self.calendar)


def category_pairs(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return distinct (eventid, catgroup, catname) rows, with nulls for unmatched categories."""
    return (
        lookup(events, categories, "catid")
        .select("eventid", "catgroup", "catname")
        .distinct()
    )


def count_dimension_matches(dimensions: Dimensions, names: bool) -> list[DataFrame]:
    """Deduplicate listings, users and events, recording each row's occurrence count in ``matches``.

    Listings add no columns to a sale, so only their duplicated ids are returned. The same applies
    to users when ``names`` is false.
    """

    def count_duplicates(ids: DataFrame) -> DataFrame:
        return count_row_occurrences(ids, "matches").where(F.col("matches") > 1)

    users = dimensions.users.select("userid", full_name().alias("name"))
    events = count_row_occurrences(
        dimensions.events.select("eventid", "eventname"), "matches"
    )
    return [
        count_duplicates(dimensions.listings.select("listid")),
        (
            count_row_occurrences(users, "matches")
            if names
            else count_duplicates(users.drop("name"))
        ),
        lookup(
            events, category_pairs(dimensions.events, dimensions.categories), "eventid"
        ),
    ]


def _init_copy_counts(sales: DataFrame, *extra_cols: str) -> DataFrame:
    return sales.select(*extra_cols, *_JOIN_KEYS, *_MEASURES, F.lit(1).alias("copies"))


def _multiply_copies_by_matches(joined: DataFrame) -> DataFrame:
    copies = F.col("copies") * F.coalesce("matches", F.lit(1))
    return joined.withColumn("copies", copies).drop("matches")


def _add_dimension_attributes(
    sales: DataFrame,
    users: DataFrame,
    events: DataFrame,
    calendar: DataFrame,
    join_fn: Callable,
) -> DataFrame:
    """Join user, event and date attributes. Joins that widen the rows more run later."""
    dimensions_by_key = {
        "sellerid": users.withColumnsRenamed({"userid": "sellerid", "name": "seller"}),
        "buyerid": users.withColumnsRenamed({"userid": "buyerid", "name": "buyer"}),
        "eventid": events,
    }
    for key, dimension in dimensions_by_key.items():
        sales = _multiply_copies_by_matches(join_fn(sales, dimension, key))
    dates = calendar.select("dateid", F.col("caldate").cast("date"), "year", "month")
    return lookup(sales, dates, "dateid")


def _join_dimensions(
    sales: DataFrame, counted: list[DataFrame], calendar: DataFrame
) -> DataFrame:
    """Return one row per sale and distinct match, with its gold row count in ``copies``."""
    listings, users, events = counted
    with_listings = _multiply_copies_by_matches(
        lookup(_init_copy_counts(sales), listings, "listid")
    )
    return _add_dimension_attributes(with_listings, users, events, calendar, lookup)


def _join_in_blocks(
    sales: DataFrame, counted: list[DataFrame], calendar: DataFrame
) -> DataFrame:
    """Join like ``_join_dimensions``, shuffling the narrow sales once to cluster them by month.

    Within a month, sales of the same event are co-located, so few blocks need that event's row.
    """
    listings, users, events = counted
    months = calendar.groupBy("dateid").agg(
        F.min(F.xxhash64("year", "month")).alias("_month")
    )
    cluster_cols = {
        "_month": F.zeroifnull("_month"),
        "_events": F.pmod(F.xxhash64("eventid"), F.lit(_EVENT_GROUPS)),
    }
    keyed_sales = lookup(
        _init_copy_counts(sales, "salesid"), months, "dateid"
    ).withColumns(cluster_cols)
    blocks = Blocks.cut(
        keyed_sales, list(cluster_cols), F.xxhash64("salesid", *_JOIN_KEYS)
    )
    with_listings = blocks.deal(
        _multiply_copies_by_matches(lookup(blocks.rows, listings, "listid"))
    )
    users = blocks.supply(users, "userid", "sellerid", "buyerid")
    events = blocks.supply(events, "eventid", "eventid")
    return _add_dimension_attributes(
        with_listings, users, events, calendar, lookup_in_block
    )


def enrich_sales(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join sales to their dimensions and return rows with the columns of both gold tables.

    Each sale passes through the joins once and is replicated only at the end, regardless of how
    often the dimensions were loaded. Replication is spread across tasks if a dimension row is
    heavily duplicated. Growing dimensions are materialized first, so a small batch of sales is
    shuffled only for those too large to broadcast. Sales that exceed one block are joined block by
    block, leaving each month in as few partitions as its size allows.
    """

    def materialize_and_check_skew(dimension: DataFrame) -> tuple[DataFrame, bool]:
        materialized = materialize(dimension)
        return (
            materialized,
            not materialized.where(F.col("matches") > COPIES_PER_CHUNK).isEmpty(),
        )

    prepared = map_concurrently(
        sales.sparkSession,
        materialize_and_check_skew,
        count_dimension_matches(dimensions, names=True),
    )
    join_fn = _join_dimensions if fits_one_block(sales) else _join_in_blocks
    joined = join_fn(
        sales, [dimension for dimension, _ in prepared], dimensions.calendar
    )
    return repeat_rows(
        joined, F.col("copies"), spread=any(skewed for _, skewed in prepared)
    ).select(
        "caldate",
        "pricepaid",
        "qtysold",
        sale_amount().alias("sale_amount"),
        F.col("commission").cast(PRICE_TYPE),
        commission_percent().alias("commission_prcnt"),
        "eventname",
        "seller",
        "buyer",
        "catgroup",
        "catname",
        "year",
        "month",
    )


def weight_sales_by_copies(sales: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return weighted sales that can replace the gold rows in reports that only compute sums.

    Ticket quantities and amounts are multiplied by ``copies`` instead of replicating the sale.
    User names are omitted, so the user joins shuffle sales only if very many ids are duplicated.
    """
    match_counts = map_concurrently(
        sales.sparkSession,
        materialize,
        count_dimension_matches(dimensions, names=False),
    )
    copies = F.col("copies")
    return _join_dimensions(sales, match_counts, dimensions.calendar).select(
        "caldate",
        "eventname",
        "catgroup",
        "catname",
        copies,
        (copies * F.col("qtysold")).alias("qtysold"),
        (copies * sale_amount()).cast(TOTAL_TYPE).alias("sale_amount"),
        (copies * F.col("commission").cast(PRICE_TYPE))
        .cast(TOTAL_TYPE)
        .alias("commission"),
    )


def event_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting categories for each event in a directory of extracts."""
    dimensions = Dimensions.from_extracts(spark, data_dir)
    return category_pairs(dimensions.events, dimensions.categories)


EVENT_CATEGORIES_SQL = """
SELECT eventid, catgroup, catname FROM ticket_events LEFT JOIN categories USING (catid) GROUP BY ALL
"""

# DuckDB divides decimals in floating point, so the rate is rounded using integer cents instead.
SALE_AMOUNTS_SQL = """
SELECT *, (pricepaid * qtysold)::DECIMAL(15, 2) AS sale_amount,
       (commission * 100)::BIGINT AS fee, nullif((sale_amount * 100)::BIGINT, 0) AS cents,
       (sign(fee) * sign(cents) * ((20000 * abs(fee) + abs(cents)) // (2 * abs(cents))) * 0.01)
           ::DECIMAL(15, 2) AS commission_prcnt
FROM ticket_sales
"""

WIDE_SALES_SQL = f"""
WITH people AS (SELECT userid, firstname || ' ' || lastname AS name FROM ticket_users)
SELECT caldate, pricepaid, qtysold, sale_amount, commission, commission_prcnt, eventname,
       seller, buyer, catgroup, catname, year, month
FROM ({SALE_AMOUNTS_SQL})
LEFT JOIN calendar_days USING (dateid)
LEFT JOIN (SELECT eventid, eventname FROM ticket_events) USING (eventid)
LEFT JOIN ({EVENT_CATEGORIES_SQL}) USING (eventid)
LEFT JOIN people AS sellers(sellerid, seller) USING (sellerid)
LEFT JOIN people AS buyers(buyerid, buyer) USING (buyerid)
LEFT JOIN (SELECT listid FROM listings) USING (listid)
"""
