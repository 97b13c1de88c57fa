"""Compact the small files produced by appends and streaming writes."""

import math

from pyspark.sql import Row
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.inventory import list_files
from turnstile.lake.journal import Journal
from turnstile.lake.tables import Table
from turnstile.lake.writes import (
    with_stored_format,
    target_file_size,
    parse_partition_key,
    replace,
    replace_partitions,
)
from turnstile.operators.ordered import repartition_by_range_evenly
from turnstile.session import settings

DEFAULT_FILE_BYTES = 256 * 1024 * 1024

COMPACTION_JOURNAL = Journal(
    "compactions",
    "table_name string, target_file_bytes bigint, files_before int, files_after int",
)


def compact(
    lake: Lake,
    table: Table,
    target_file_bytes: int = DEFAULT_FILE_BYTES,
    sort_by: str | None = None,
) -> dict:
    """Rewrite a table into files of up to about the target size and return the journal entry.

    A file is small if it is under half the target. A table or partition is rewritten if it has at
    least two small files, regardless of how many large ones it has. With ``sort_by``, an
    unpartitioned table is always rewritten, with one range of that column per file. This enables
    data skipping for scans and merges over a range, such as the last few weeks.
    """
    if target_file_bytes < 1:
        raise ValueError("the target file size must be positive")
    if sort_by and table.partition_by:
        raise ValueError(f"{table.name} is partitioned, and cannot be sorted as well")
    partition_stats = _get_partition_sizes(lake, table, target_file_bytes)
    fragmented_partitions = [
        stats.partition for stats in partition_stats if stats.small_files > 1
    ]
    if sort_by and partition_stats:
        num_ranges = math.ceil(partition_stats[0].total_bytes / target_file_bytes)
        _sort_into_ranges(lake, table, sort_by, num_ranges)
    elif fragmented_partitions and table.partition_by:
        _rebalance_partitions(lake, table, fragmented_partitions, target_file_bytes)
    elif fragmented_partitions:
        _bin_pack_files(lake, table, target_file_bytes)
    entry = {
        "table_name": table.name,
        "target_file_bytes": target_file_bytes,
        "files_before": sum(stats.file_count for stats in partition_stats),
        "files_after": list_files(lake, table).count(),
    }
    COMPACTION_JOURNAL.note(lake, **entry)
    return entry


def _bin_pack_files(lake: Lake, table: Table, file_bytes: int) -> None:
    """Compact without a shuffle: the scan packs small files into tasks that each write one file."""
    scan_config = {
        "spark.sql.files.maxPartitionBytes": file_bytes,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.files.minPartitionNum": 1,
    }
    with settings(lake.spark, scan_config):
        replace(lake, with_stored_format(lake, table), lake.read(table))


def _sort_into_ranges(lake: Lake, table: Table, column: str, num_ranges: int) -> None:
    sorted_df = repartition_by_range_evenly(
        lake.read(table), [column], num_ranges
    ).sortWithinPartitions(column)
    replace(lake, with_stored_format(lake, table), sorted_df)


def _rebalance_partitions(
    lake: Lake, table: Table, partitions: list[str], file_bytes: int
) -> None:
    partition_keys = [parse_partition_key(lake, partition) for partition in partitions]
    with target_file_size(lake.spark, file_bytes):
        replace_partitions(lake, table, lake.read(table), partition_keys)


def _get_partition_sizes(lake: Lake, table: Table, file_bytes: int) -> list[Row]:
    """Return file statistics for each partition with files, or for a whole unpartitioned table."""
    return (
        list_files(lake, table)
        .groupBy("partition")
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(2 * F.col("bytes") < file_bytes).alias("small_files"),
            F.sum("bytes").alias("total_bytes"),
        )
        .collect()
    )
