"""Streaming alert tables for high-demand events and oversold listings.

Running totals are kept in Spark's state store, and each micro-batch emits those that changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.functions.dates import month_start
from turnstile.functions.money import sum_money_or_zero, sale_amount, sum_or_zero
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table, refined
from turnstile.lake.writes import collect_partition_keys, replace_partitions
from turnstile.operators.joins import (
    clear_output_partitioning,
    lookup,
    covering_range_predicate,
)
from turnstile.scratch import materialize
from turnstile.streaming.runner import MicroBatch, refresh_and_read, start_stream

EVENT_DEMAND = Table("results", "event_demand", partition_by=("month_start",))
OVERSOLD_LISTINGS = Table("results", "oversold_listings", partition_by=("id_block",))

# Each partition spans about a million listids, or about 1/30 of the ID's magnitude if that is larger.
# This keeps recent listings in a few partitions and limits the partition count even for sparse IDs.
_MIN_BLOCK_BITS, _SIGNIFICANT_BITS = 20, 5


def _id_block(listid: Column) -> Column:
    highest_bit = F.floor(F.log2(F.abs(listid.cast("double"))))
    shift = F.greatest(highest_bit - _SIGNIFICANT_BITS, F.lit(_MIN_BLOCK_BITS)).cast(
        "int"
    )
    return F.call_function(
        "shiftleft", F.call_function("shiftright", listid, shift), shift
    )


def track_event_demand(
    lake: Lake, sales: DataFrame, every: str | None = None, min_orders: int = 5
) -> StreamingQuery:
    """Maintain a table of the 24-hour windows in which an event had at least ``min_orders`` orders.

    Windows slide every six hours. Each batch overwrites only the affected month partitions.
    """
    windowed_demand = (
        sales.dropna(subset=["eventid", "saletime"])
        .groupBy(
            "eventid",
            F.window("saletime", "24 hours", "6 hours").start.alias("period_start"),
        )
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("qtysold").alias("tickets"),
            sum_money_or_zero(sale_amount()).alias("sum_sales"),
        )
        .where(F.col("orders") >= min_orders)
        .withColumn("month_start", month_start("period_start"))
    )

    def process_batch(batch: MicroBatch) -> None:
        merged = changed = batch.rows
        if lake.exists(EVENT_DEMAND):
            existing = lake.read(EVENT_DEMAND)
            unchanged = existing.join(changed, ["eventid", "period_start"], "left_anti")
            merged = changed.unionByName(unchanged)
        months = collect_partition_keys(EVENT_DEMAND, changed)
        replace_partitions(
            lake, EVENT_DEMAND, merged, months, batch.receipt(EVENT_DEMAND)
        )

    return start_stream(
        lake, "track_event_demand", windowed_demand, process_batch, every, stateful=True
    )


def track_oversold_listings(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of the listings in ``refined_listing`` with more tickets sold than offered.

    A listing is re-evaluated on every sale, so a refund can remove it from the table. Each batch
    reads only the listings in its ID ranges and overwrites only the affected partitions.
    """
    totals = (
        sales.where(F.col("listid").isNotNull())
        .groupBy("listid")
        .agg(sum_or_zero("qtysold").alias("sold"))
    )

    def process_batch(batch: MicroBatch) -> None:
        in_id_range = covering_range_predicate(batch.rows, "listid")
        listings = refresh_and_read(lake, refined("listing")).where(in_id_range)
        listings_with_totals = lookup(listings, batch.rows, "listid", "inner")
        merged = changed = materialize(
            clear_output_partitioning(listings_with_totals)
            .groupBy("listid")
            .agg(F.max("numtickets").alias("offered"), F.max("sold").alias("sold"))
            .withColumn("excess", F.col("sold") - F.col("offered"))
            .where(F.col("excess") > 0)
            .withColumn("id_block", _id_block(F.col("listid")))
        )
        if lake.exists(OVERSOLD_LISTINGS):
            existing = lake.read(OVERSOLD_LISTINGS)
            merged = merged.unionByName(
                existing.join(batch.rows, "listid", "left_anti")
            )
            superseded = existing.where(in_id_range).join(
                batch.rows, "listid", "left_semi"
            )
            changed = changed.unionByName(superseded)
        partition_keys = collect_partition_keys(OVERSOLD_LISTINGS, changed)
        replace_partitions(
            lake,
            OVERSOLD_LISTINGS,
            merged,
            partition_keys,
            batch.receipt(OVERSOLD_LISTINGS),
        )

    return start_stream(
        lake, "track_oversold_listings", totals, process_batch, every, stateful=True
    )
