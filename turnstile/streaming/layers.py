"""Streaming counterparts of the batch pipeline: bronze, silver, gold and the monthly report.

They write to the same tables as the batch jobs, so a stream can continue from a full run.
Downstream of bronze, sales already corrected or cancelled by a merged change log are excluded.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.lake.catalog import Lake
from turnstile.lake.formats import get_bronze_format
from turnstile.lake.tables import Table, raw, refined
from turnstile.lake.writes import append, replace
from turnstile.maintenance.ledger import exclude_superseded_rows
from turnstile.maintenance.user_changes import merge_user_changes
from turnstile.operators.copies import row_hash
from turnstile.operators.joins import distinct_except, filter_by_ids
from turnstile.plans.enrich import (
    DIMENSION_ENTITIES,
    Dimensions,
    weight_sales_by_copies,
)
from turnstile.plans.gold import append_to_gold
from turnstile.reports.monthly import (
    MONTHLY_REPORT,
    sum_monthly_subtotals,
    sort_by_month,
    monthly_totals,
)
from turnstile.scratch import materialize
from turnstile.streaming.runner import MicroBatch, refresh_and_read, start_stream

SILVER_SALES = refined("sales")
# Ledger of sales written by the silver stream (balance 1) and later seen by the gold stream (-1).
SALES_PENDING_GOLD = Table("control", "sales_ahead_of_gold")


def land_sales(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append incoming sales to ``raw_sales`` unchanged."""
    table = raw("sales", get_bronze_format(lake.spark))

    def process_batch(batch: MicroBatch) -> None:
        append(lake, table, batch.rows, batch.receipt(table))

    return start_stream(lake, "land_sales", sales, process_batch, every)


def refine_distinct_sales(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate incoming sales and append the new rows to ``refined_sales``.

    Rows are compared against the table itself, so duplicates are detected no matter how late they
    arrive. Only existing rows in the batch's ID ranges are read.
    """

    def process_batch(batch: MicroBatch) -> None:
        existing = batch.rows.limit(0)
        if lake.exists(SILVER_SALES):
            existing = filter_by_ids(
                refresh_and_read(lake, SILVER_SALES), batch.rows, "salesid"
            )
        new_sales = materialize(
            distinct_except(
                exclude_superseded_rows(lake, "sales", batch.rows), existing
            )
        )
        # Write silver last, because a retried batch recomputes its new rows against that table.
        append(
            lake,
            SALES_PENDING_GOLD,
            _build_balance_entries(new_sales, 1),
            batch.receipt(SALES_PENDING_GOLD),
        )
        append(lake, SILVER_SALES, new_sales, batch.receipt(SILVER_SALES))

    return start_stream(lake, "refine_distinct_sales", sales, process_batch, every)


def _build_balance_entries(sales: DataFrame, balance: int) -> DataFrame:
    return sales.select(
        "salesid", row_hash(sales).alias("row_hash"), F.lit(balance).alias("balance")
    )


def _append_to_silver(
    lake: Lake, sales: DataFrame, get_commit_marker: Callable[[Table], str]
) -> None:
    """Append a batch to silver, skipping the pending rows that the silver stream already wrote."""
    if not lake.exists(SALES_PENDING_GOLD):
        append(lake, SILVER_SALES, sales, get_commit_marker(SILVER_SALES))
        return
    join_keys = ["salesid", "row_hash"]
    entries = filter_by_ids(
        refresh_and_read(lake, SALES_PENDING_GOLD), sales, "salesid"
    )
    pending = (
        entries.groupBy(*join_keys)
        .agg(F.sum("balance").alias("balance"))
        .where("balance > 0")
    )
    distinct_sales = sales.distinct().withColumn("row_hash", row_hash(sales))
    already_written = materialize(
        distinct_sales.join(pending, join_keys, "left_semi").select(*sales.columns)
    )
    append(
        lake,
        SILVER_SALES,
        sales.exceptAll(already_written),
        get_commit_marker(SILVER_SALES),
    )
    append(
        lake,
        SALES_PENDING_GOLD,
        _build_balance_entries(already_written, -1),
        get_commit_marker(SALES_PENDING_GOLD),
    )


def _refresh_dimensions(lake: Lake) -> None:
    for entity in DIMENSION_ENTITIES:
        lake.refresh(refined(entity))


def extend_gold(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Enrich incoming sales with the silver dimensions and append them to gold.

    The sales are also appended to ``refined_sales``, from which merges, repairs and erasures
    rebuild gold. ``refine_distinct_sales`` may process the same files before or after this job,
    but not concurrently.
    """

    def process_batch(batch: MicroBatch) -> None:
        incoming = exclude_superseded_rows(lake, "sales", batch.rows)
        _append_to_silver(lake, incoming, batch.receipt)
        _refresh_dimensions(lake)
        append_to_gold(lake, incoming, batch.receipt)

    return start_stream(lake, "extend_gold", sales, process_batch, every)


def update_monthly_report(
    lake: Lake, sales: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the monthly report incrementally, adding each sale to the totals for its month."""

    def process_batch(batch: MicroBatch) -> None:
        _refresh_dimensions(lake)
        incoming = exclude_superseded_rows(lake, "sales", batch.rows)
        dimensions = Dimensions.from_silver(lake).needed_by(incoming)
        report = monthly_totals(
            weight_sales_by_copies(incoming, dimensions), orders=F.sum("copies")
        )
        if lake.exists(MONTHLY_REPORT):
            report = sum_monthly_subtotals(
                report.unionByName(refresh_and_read(lake, MONTHLY_REPORT))
            )
        replace(
            lake, MONTHLY_REPORT, sort_by_month(report), batch.receipt(MONTHLY_REPORT)
        )

    return start_stream(lake, "update_monthly_report", sales, process_batch, every)


def upsert_users(
    lake: Lake, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Merge incoming account changes into ``refined_users``, rewriting the table on each batch."""

    def process_batch(batch: MicroBatch) -> None:
        lake.refresh(refined("users"))
        merge_user_changes(lake, batch.rows)

    return start_stream(lake, "upsert_users", changes, process_batch, every)
