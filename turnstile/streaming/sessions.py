"""Sessionize each buyer's purchases, starting a new session after a gap of over 30 minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile import files
from turnstile.functions.dates import days_between, month_start, time_bucket
from turnstile.functions.money import sum_money_or_zero, sale_amount
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import collect_partition_keys, replace_partitions
from turnstile.operators.joins import lookup
from turnstile.scratch import materialize
from turnstile.streaming.runner import MicroBatch, get_months_in_window, start_stream

BUYER_SESSIONS = Table("results", "buyer_sessions", partition_by=("month_start",))

SESSION_GAP_MINUTES = 30
_SESSION_GAP = timedelta(minutes=SESSION_GAP_MINUTES)


def build_partial_sessions(sales: DataFrame) -> DataFrame:
    """Pre-aggregate sales by buyer and 30-minute bucket, which can never span two sessions.

    This limits the input to downstream window functions to 48 rows per buyer per day.
    """
    return (
        sales.dropna(subset=["buyerid", "saletime"])
        .groupBy(
            "buyerid", time_bucket(F.col("saletime"), SESSION_GAP_MINUTES).alias("slot")
        )
        .agg(
            F.min("saletime").alias("first_sale"),
            F.max("saletime").alias("last_sale"),
            F.count("*").alias("orders"),
            sum_money_or_zero(sale_amount()).alias("spent"),
        )
        .drop("slot")
        .withColumn("month_start", month_start("first_sale"))
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each buyer's partial or full sessions that overlap or are within the session gap."""
    buyer_window = Window.partitionBy("buyerid").orderBy("first_sale", "last_sale")
    max_previous_end = F.max("last_sale").over(
        buyer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "follows_pause", F.col("first_sale") > max_previous_end + _SESSION_GAP
        )
        .withColumn("session", F.count_if("follows_pause").over(buyer_window))
        .groupBy("buyerid", "session")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("orders").alias("orders"),
            sum_money_or_zero("spent").alias("spent"),
            F.min("month_start").alias("month_start"),
        )
        .drop("session")
    )


def find_adjacent_sessions(
    existing: DataFrame, sales: DataFrame, max_duration: timedelta
) -> DataFrame:
    """Return the existing sessions that new sales may extend or merge.

    Assumes that no existing session is longer than ``max_duration``.
    """
    months = get_months_in_window(
        sales, "saletime", before=max_duration + _SESSION_GAP, after=_SESSION_GAP
    )
    session_start = F.col("first_sale")
    session_end = F.col("last_sale")
    buyer_ranges = sales.groupBy("buyerid").agg(
        (F.min("saletime") - _SESSION_GAP).alias("since"),
        (F.max("saletime") + _SESSION_GAP).alias("until"),
    )
    candidates = existing.where(F.col("month_start").isin(months))
    overlaps = (session_end >= F.col("since")) & (session_start <= F.col("until"))
    return (
        lookup(candidates, buyer_ranges, "buyerid", "inner")
        .where(overlaps)
        .select(*existing.columns)
    )


def track_buyer_sessions(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of all buyer sessions, partitioned by start month.

    Spark's built-in session windows emit a session only after the watermark passes it. Instead,
    each batch is merged with the adjacent existing sessions, so an arbitrarily late sale can still
    merge two of them. Only the affected month partitions are overwritten.
    """

    def process_batch(batch: MicroBatch) -> None:
        max_days_dir = f"{batch.checkpoint}/longest_days"
        stored_max_days = int(files.read_latest_text(lake.spark, max_days_dir) or 1)
        partial_sessions = build_partial_sessions(batch.rows)
        existing = (
            lake.read(BUYER_SESSIONS)
            if lake.exists(BUYER_SESSIONS)
            else partial_sessions.limit(0)
        )
        adjacent = find_adjacent_sessions(
            existing, batch.rows, timedelta(stored_max_days)
        )
        partial_sessions = materialize(partial_sessions.unionByName(adjacent))
        merged = materialize(merge_sessions(partial_sessions))
        batch_max_days = merged.agg(
            F.max(days_between("first_sale", "last_sale")) + 1
        ).first()[0]
        if batch_max_days and batch_max_days > stored_max_days:
            files.write_text(
                lake.spark, f"{max_days_dir}/{files.unique_name()}", str(batch_max_days)
            )
        sessions = merged.unionByName(
            existing.join(partial_sessions, ["buyerid", "first_sale"], "left_anti")
        )
        months = collect_partition_keys(BUYER_SESSIONS, partial_sessions)
        replace_partitions(
            lake, BUYER_SESSIONS, sessions, months, batch.receipt(BUYER_SESSIONS)
        )

    return start_stream(lake, "track_buyer_sessions", sales, process_batch, every)
