"""Lake inventory: table layouts, storage metrics and stale folder detection."""

import re
from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile import files
from turnstile.functions.money import sum_or_zero
from turnstile.lake.catalog import STAGING_PREFIX, OUTGOING_PREFIX, Lake, LakeError
from turnstile.lake.tables import LAYER_TABLE_PATTERN, Table
from turnstile.session import map_concurrently, create_literal_df, union_all

# Below this size, opening a file costs about as much as reading it.
SMALL_FILE_BYTES = 8 * 1024 * 1024

_LAYOUT_SCHEMA = (
    "table_name string, column_count int, partition_columns string, bucket_column string, "
    "bucket_count int"
)


def list_tables(lake: Lake, pattern: str = "*") -> DataFrame:
    """List the tables matching a name pattern with their layouts, using only catalog metadata."""

    def get_layout(name: str) -> dict:
        entry = lake.describe(name)
        return {
            "table_name": name,
            "column_count": len(entry.columns),
            "partition_columns": ",".join(entry.partition_columns) or None,
            "bucket_column": ",".join(entry.bucket_columns) or None,
            "bucket_count": entry.bucket_count,
        }

    layouts = map_concurrently(lake.spark, get_layout, lake.table_names(pattern))
    return create_literal_df(lake.spark, layouts, _LAYOUT_SCHEMA)


def with_row_counts(
    inventory_df: DataFrame, table_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``row_count`` for each ``table_name``, or null for tables not in ``table_dfs``."""
    if not table_dfs:
        return inventory_df.withColumn("row_count", F.lit(None).cast("bigint"))
    combined_df = union_all(
        df.select(F.lit(name).alias("table_name")) for name, df in table_dfs.items()
    )
    joined_df = inventory_df.join(
        combined_df.groupBy("table_name").count(), "table_name", "left"
    )
    row_count = F.when(F.col("table_name").isin(*table_dfs), F.zeroifnull("count"))
    return joined_df.select(*inventory_df.columns, row_count.alias("row_count"))


def list_files(lake: Lake, table: Table | str) -> DataFrame:
    """List each file's ``partition`` (empty if unpartitioned) and ``bytes`` without opening it."""
    entry = lake.describe(table)
    partition_depth = len(entry.partition_columns)
    folders = (
        list(lake.partition_folders(table).values())
        if partition_depth
        else [entry.location]
    )
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) for folder in folders if folder
    ]
    files_df = lake.spark.read.load(
        escaped_paths, "binaryFile", recursiveFileLookup=True
    )
    partition = F.array_join(
        F.slice(F.split("path", "/"), -partition_depth - 1, partition_depth), "/"
    )
    return files_df.select(partition.alias("partition"), F.col("length").alias("bytes"))


def measure_storage(lake: Lake, pattern: str = LAYER_TABLE_PATTERN) -> DataFrame:
    """Return file, byte and row counts per table to assess storage cost and compaction needs."""
    names = lake.table_names(pattern)
    if not names:
        raise LakeError(f"{lake.database} has no table like {pattern}")

    def compute_file_stats(name: str) -> DataFrame:
        return list_files(lake, name).agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("file_count"),
            F.count_if(F.col("bytes") < SMALL_FILE_BYTES).alias("small_files"),
            sum_or_zero("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_file_bytes"),
        )

    file_stats_df = union_all(map_concurrently(lake.spark, compute_file_stats, names))
    return with_row_counts(file_stats_df, {name: lake.read(name) for name in names})


def find_stale_folders(lake: Lake) -> list[str]:
    """Find folders of orphaned files left by overwrites and resets in earlier processes.

    The library never deletes another process's data, so the storage administrator must remove
    these folders. Stale folders are never reused. Call this only when no job is writing or
    awaiting a restart, because staging data from incomplete writes is also reported as stale.
    """
    used_paths_by_version = _partitions_in_use(lake)
    return [
        folder
        for version in lake.versions()
        for folder in _find_unused_folders(
            lake, version, used_paths_by_version[version.split("/")[-1]]
        )
    ]


def _partitions_in_use(lake: Lake) -> dict[str, list[list[str]]]:
    """Map version names to their referenced subpaths. An empty path means the entire folder."""
    used_paths_by_version = defaultdict(list)
    used_paths_by_version[lake.state_folder().split("/")[-1]].append([])
    for name in lake.table_names():
        if name.startswith((STAGING_PREFIX, OUTGOING_PREFIX)):
            continue
        entry = lake.describe(name)
        folders = lake.partition_folders(name) if entry.partition_columns else {}
        for partition, folder in folders.items():
            path_parts = partition.split("/")
            used_paths_by_version[folder.split("/")[-len(path_parts) - 1]].append(
                path_parts
            )
        if entry.location and not entry.partition_columns:
            used_paths_by_version[entry.location.split("/")[-1]].append([])
    return used_paths_by_version


def _find_unused_folders(
    lake: Lake, folder: str, used_paths: list[list[str]]
) -> Iterator[str]:
    if not used_paths:
        if files.has_data_files(lake.spark, folder):
            yield folder
    elif [] not in used_paths:
        for name in files.list_names(lake.spark, folder):
            used_subpaths = [path[1:] for path in used_paths if path[0] == name]
            yield from _find_unused_folders(lake, f"{folder}/{name}", used_subpaths)
