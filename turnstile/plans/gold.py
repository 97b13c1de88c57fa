"""Build the two gold tables: the same denormalized sales, partitioned by category and by month.

Analysts filter on one or the other and benefit from partition pruning. An empty-string partition
value is read back as null; the bucket column holds a copy that preserves the original value.
"""

import dataclasses
from collections.abc import Callable
from contextlib import AbstractContextManager
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.files import folder_size
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import (
    GOLD_TABLES,
    SALES_BY_CATEGORY,
    SALES_BY_DATE,
    Table,
    refined,
)
from turnstile.lake.writes import (
    PartitionKey,
    append,
    target_file_size,
    in_partitions,
    collect_partition_keys,
    replace,
    replace_partitions,
)
from turnstile.operators.blocks import fits_one_block
from turnstile.operators.joins import (
    MAX_ID_RANGES,
    in_ranges,
    lookup,
    covering_range_predicate,
)
from turnstile.plans.enrich import (
    GOLD_ENTITIES,
    WIDE_SALES_SQL,
    Dimensions,
    category_pairs,
    enrich_sales,
)
from turnstile.plans.loads import create_lake_with_silver
from turnstile.scratch import materialize, scratch_scope
from turnstile.session import map_concurrently, union_all

_MIN_FILE_BYTES = 256 * 1024
_MAX_FILE_BYTES = 128 * 1024 * 1024
_FILES_PER_CORE = 4
# Approximate size of one sales row in Parquet.
_BYTES_PER_SALE = 25


def _parallel_write_file_size(
    spark: SparkSession, sales_bytes: int
) -> AbstractContextManager[None]:
    """Set the target file size so that a skewed month or category is written by many cores."""
    bytes_per_file = sales_bytes // (
        _FILES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return target_file_size(
        spark, min(max(bytes_per_file, _MIN_FILE_BYTES), _MAX_FILE_BYTES)
    )


def gold_file_size(lake: Lake) -> AbstractContextManager[None]:
    """Return a context manager that scales the gold file size to the silver sales table."""
    silver_size = folder_size(lake.spark, lake.describe(refined("sales")).location)
    return _parallel_write_file_size(lake.spark, silver_size.total_bytes)


def select_gold_columns(table: Table, enriched_df: DataFrame) -> DataFrame:
    """Project enriched sales, or rows of the by-date table, onto a gold table's schema."""
    data_columns = enriched_df.drop(
        "year", "month", SALES_BY_DATE.bucket_by, *table.partition_by
    ).columns
    bucket = F.col(table.partition_by[-1]).alias(table.bucket_by)
    return enriched_df.select(*data_columns, bucket, *table.partition_by)


def build_gold_rows(
    table: Table, sales: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Join sales to their dimensions and project the result onto a gold table's schema."""
    return select_gold_columns(table, enrich_sales(sales, dimensions))


def needs_repartition(table: Table, sales: DataFrame) -> bool:
    """Return whether ``build_gold_rows`` leaves each table partition spread across tasks."""
    return table != SALES_BY_DATE or fits_one_block(sales)


def build_gold(lake: Lake, table: Table, refresh: bool = False) -> bool:
    """Build a gold table from silver and return whether it was written.

    An existing table is left unchanged unless ``refresh`` is set.
    """
    if lake.exists(table) and not refresh:
        return False
    with scratch_scope(), gold_file_size(lake):
        sales = lake.read(refined("sales"))
        gold_df = build_gold_rows(table, sales, Dimensions.from_silver(lake))
        replace(lake, table, gold_df, gather=needs_repartition(table, sales))
    return True


def derive_category_table(lake: Lake, keys: list[PartitionKey] | None = None) -> None:
    """Derive the by-category table, or the given partitions, from the by-date table without joins.

    Large inputs also skip the shuffle: each task splits its rows across the few categories.
    """
    category_df = select_gold_columns(SALES_BY_CATEGORY, lake.read(SALES_BY_DATE))
    should_repartition = fits_one_block(category_df)
    with gold_file_size(lake):
        if keys is None:
            replace(lake, SALES_BY_CATEGORY, category_df, gather=should_repartition)
        else:
            replace_partitions(
                lake, SALES_BY_CATEGORY, category_df, keys, gather=should_repartition
            )


def build_missing_gold(lake: Lake) -> None:
    """Build any missing gold tables from silver, leaving existing ones unchanged."""
    _build_with_one_join(
        lake, [table for table in GOLD_TABLES if not lake.exists(table)]
    )


def refresh_gold(lake: Lake) -> None:
    """Rebuild the existing gold tables from silver."""
    _build_with_one_join(lake, [table for table in GOLD_TABLES if lake.exists(table)])


def _build_with_one_join(lake: Lake, tables: list[Table]) -> None:
    if tables:
        build_gold(lake, tables[0], refresh=True)
    if len(tables) > 1:
        derive_category_table(lake)


@scratch_scope()
def append_to_gold(
    lake: Lake, sales: DataFrame, receipt: Callable[[Table], str]
) -> None:
    """Append a batch of new sales to the by-date table and, if it exists, the by-category table.

    ``receipt`` returns the idempotency key for each table, so the batch is appended exactly once.
    """
    enriched_df = enrich_sales(sales, Dimensions.from_silver(lake).needed_by(sales))
    tables = [SALES_BY_DATE]
    if lake.exists(SALES_BY_CATEGORY):
        tables.append(SALES_BY_CATEGORY)
        enriched_df = materialize(enriched_df)

    def append_batch(table: Table) -> None:
        append(lake, table, select_gold_columns(table, enriched_df), receipt(table))

    # A streaming micro-batch has its own SparkSession.
    with _parallel_write_file_size(sales.sparkSession, sales.count() * _BYTES_PER_SALE):
        map_concurrently(lake.spark, append_batch, tables)


def update_gold(
    lake: Lake, sales: DataFrame, affected: DataFrame, events: DataFrame | None = None
) -> None:
    """Rebuild the old and new partitions of the ``affected`` sales in each existing gold table.

    ``sales`` and ``events`` are the post-update contents of silver. Call this before updating
    silver, because its old rows determine each sale's current partition; an interrupted job can
    then be completed by rerunning it. The gold tables must otherwise be up to date. The joins run
    only once, as the by-category table is derived from the by-date table.
    """
    existing_tables = [table for table in GOLD_TABLES if lake.exists(table)]
    if not existing_tables:
        return
    snapshots = [Dimensions.from_silver(lake)]
    if events is not None:
        snapshots.append(dataclasses.replace(snapshots[0], events=events))

    for table in existing_tables:
        partitions_df = union_all(
            _map_sales_to_partitions(affected, _get_partition_lookup(table, snapshot))
            for snapshot in snapshots
        )
        if not (keys := collect_partition_keys(table, partitions_df)):
            return
        if table == existing_tables[0]:
            rebuild_partitions(lake, table, keys, sales, snapshots[-1])
        else:
            derive_category_table(lake, keys)


@scratch_scope()
def rebuild_partitions(
    lake: Lake,
    table: Table,
    keys: list[PartitionKey],
    sales: DataFrame,
    dimensions: Dimensions,
    set_aside: bool = True,
) -> None:
    """Rebuild the given partitions of a gold table from only the sales that belong to them.

    If ``set_aside`` is true, those sales are materialized first and the dimensions are filtered to
    the rows they reference. This is not worth the cost when rebuilding most of a stored table.
    """
    partition_sales = sales_in_partitions(table, keys, sales, dimensions)
    if set_aside:
        partition_sales = materialize(partition_sales)
        dimensions = dimensions.needed_by(partition_sales)
    gold_df = build_gold_rows(table, partition_sales, dimensions)
    with gold_file_size(lake):
        replace_partitions(
            lake, table, gold_df, keys, gather=needs_repartition(table, partition_sales)
        )


def _get_partition_lookup(table: Table, dimensions: Dimensions) -> DataFrame:
    """Return a lookup from the join key that determines a sale's partition to partition values."""
    if table == SALES_BY_DATE:
        return dimensions.calendar.select("dateid", *table.partition_by).distinct()
    return category_pairs(dimensions.events, dimensions.categories)


def _map_sales_to_partitions(
    sales: DataFrame, partition_lookup: DataFrame
) -> DataFrame:
    join_key = partition_lookup.columns[0]
    return sales.select(join_key).distinct().join(partition_lookup, join_key, "left")


def sales_in_partitions(
    table: Table, keys: list[PartitionKey], sales: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the sales in any of the given partitions. Unmatched ids map to the null partition."""
    partition_lookup = _get_partition_lookup(table, dimensions)
    join_key = partition_lookup.columns[0]
    key_flags = partition_lookup.groupBy(join_key).agg(
        F.bool_or(in_partitions(table, keys)).alias("_wanted")
    )
    include_unmatched = (None, None) in keys
    if not include_unmatched:
        sales = sales.where(
            covering_range_predicate(key_flags.where("_wanted"), join_key)
        )
    elif table == SALES_BY_DATE:
        excluded_date_ids = [
            row[join_key]
            for row in key_flags.dropna().where(~F.col("_wanted")).collect()
        ]
        sales = sales.where(
            F.col(join_key).isNull()
            | ~in_ranges(join_key, _longest_consecutive_ranges(excluded_date_ids))
        )
    is_selected = F.coalesce("_wanted", F.lit(include_unmatched))
    return lookup(sales, key_flags, join_key).where(is_selected).drop("_wanted")


def _longest_consecutive_ranges(ids: list[int]) -> list[tuple[int, int]]:
    """Return the longest ranges of consecutive ids. They have no gaps, so cover no unknown ids."""
    groups = groupby(
        enumerate(sorted(ids)), key=lambda indexed_id: indexed_id[1] - indexed_id[0]
    )
    runs = sorted(([id_value for _, id_value in run] for _, run in groups), key=len)
    return [(run[0], run[-1]) for run in runs[-MAX_ID_RANGES:]]


def build_lake_with_gold(spark: SparkSession, data_dir: str, table: Table) -> Lake:
    """Create a scratch lake with silver and one gold table from the extracts in ``data_dir``."""
    lake = create_lake_with_silver(spark, data_dir, GOLD_ENTITIES)
    build_gold(lake, table)
    return lake


def gold_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``agg_sales_by_category`` in a scratch lake from the extracts in ``data_dir``."""
    return build_lake_with_gold(spark, data_dir, SALES_BY_CATEGORY).read(
        SALES_BY_CATEGORY
    )


def gold_sales_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``agg_sales_by_date`` in a scratch lake from the extracts in ``data_dir``."""
    return build_lake_with_gold(spark, data_dir, SALES_BY_DATE).read(SALES_BY_DATE)


SALES_BY_CATEGORY_SQL = f"""
SELECT * EXCLUDE (catgroup, catname, year, month), catname AS bucket_catname,
       nullif(catgroup, '') AS catgroup, nullif(catname, '') AS catname
FROM ({WIDE_SALES_SQL})
"""

SALES_BY_DATE_SQL = f"""
SELECT * EXCLUDE (year, month), month AS bucket_month, year, nullif(month, '') AS month
FROM ({WIDE_SALES_SQL})
"""
