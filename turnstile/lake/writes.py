"""Write operations for lake tables: append, full overwrite and partition overwrite.

Existing files are never overwritten. New data is first written in full to a *staging table*, a
separate catalog table in a new version folder, and then *published* by updating the catalog. A
job can therefore read the table it replaces, and a job that fails while writing leaves the table
unchanged. Concurrent writers to the same table are not supported.

Every write takes an optional ``receipt``: the path of a marker file that records the name of the
completed staging table. A retry with the same receipt ignores its input rows and only finishes
publishing, if that was interrupted. Streams use this to apply each batch exactly once.

By default, rows for a partitioned table are shuffled first so that each partition has few files.
``gather=False`` skips the shuffle, and every task writes one file per partition it holds. Use it
when each task holds many rows for only a few partitions.
"""

import dataclasses
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from turnstile import files
from turnstile.functions.text import empty_as_null
from turnstile.lake import ddl, formats
from turnstile.lake.catalog import STAGING_PREFIX, Lake, LakeError
from turnstile.lake.entries import (
    add_partitions,
    register_table,
    new_staging_name,
    back_up_entry,
)
from turnstile.lake.tables import Table
from turnstile.session import map_concurrently, settings

WRITE_MODES = ("append", "replace")

# Approximate ratio of shuffle size to Parquet size for the same rows.
_SHUFFLE_EXPANSION = 3
# A task writing up to this many partitions uses concurrent writers, which avoids a sort.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 32}

PartitionKey = tuple[str | None, ...]


class SchemaConflictError(LakeError):
    """Raised when a write would change the data type of an existing column."""


def write(lake: Lake, table: Table, rows: DataFrame, mode: str) -> None:
    """Append to or replace a table, depending on ``mode``."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    (append if mode == "append" else replace)(lake, table, rows)


def append(
    lake: Lake, table: Table, rows: DataFrame, receipt: str | None = None
) -> None:
    """Append rows to a table, creating it if needed. Existing files are not modified.

    Columns are matched by name. New columns are added to the catalog entry, missing columns are
    filled with null, and a type change raises ``SchemaConflictError`` before anything is written.
    """
    if not lake.exists(table):
        replace(lake, table, rows, receipt)
        return
    table = with_stored_format(lake, table)
    rows = _evolve_schema(lake, table, rows)
    if receipt is None and not table.partition_by:
        # The rows may come from a streaming session that has cached a stale table location.
        rows.sparkSession.catalog.refreshTable(lake.sql_name(table))
        formats.to_storage_types(rows, table.file_format).write.insertInto(
            lake.sql_name(table)
        )
    elif staging_table := write_staging_table(lake, table, rows, receipt):
        if table.partition_by:
            _append_partitions(lake, table, staging_table)
        else:
            _move_files(
                lake,
                lake.describe(staging_table).location,
                lake.describe(table).location,
            )
        _drop(lake, staging_table)
        _remove_emptied_versions(lake, table)
    lake.refresh(table)


def replace(
    lake: Lake,
    table: Table,
    rows: DataFrame,
    receipt: str | None = None,
    gather: bool = True,
) -> None:
    """Overwrite a table with ``rows``, creating it if needed.

    An unpartitioned table with an unchanged schema is replaced in a single catalog update. Any other
    table is briefly missing between two updates (see ``Lake.swap``), but never exposes partial data.
    """
    if staging_table := write_staging_table(lake, table, rows, receipt, gather):
        publish(lake, table, staging_table)


def publish(lake: Lake, table: Table, staging_table: str) -> None:
    """Publish a staging table. This is the second step of ``replace``, for jobs that validate first."""
    new_location = lake.describe(staging_table).location
    if not lake.exists(table):
        lake.rename(staging_table, table)
    elif not table.partition_by and _has_same_definition(lake, table, staging_table):
        _alter(lake, table, f"SET LOCATION {ddl.string_literal(new_location)}")
        _drop(lake, staging_table)
    else:
        lake.swap(staging_table, table)
    partitions = lake.partitions(table) if table.partition_by else []
    back_up_entry(lake, table, _partition_paths(new_location, partitions))
    for version in _owned_versions_except(lake, table, new_location):
        files.remove_owned_folder(lake.spark, version)


def discard_staging_table(lake: Lake, table: Table, staging_table: str) -> None:
    """Drop a staging table written by this process and delete its files."""
    version = lake.describe(staging_table).location.rpartition("/")[2]
    _drop(lake, staging_table)
    files.remove_owned_folder(lake.spark, f"{lake.folder(table)}/{version}")


def replace_partitions(
    lake: Lake,
    table: Table,
    rows: DataFrame,
    keys: Sequence[PartitionKey],
    receipt: str | None = None,
    gather: bool = True,
) -> None:
    """Overwrite the partitions in ``keys`` with the matching ``rows``, leaving all others unchanged.

    Partitions left without rows are dropped. The switch is atomic per partition, but not across
    partitions; retrying the call completes an interrupted run.
    """
    if not lake.exists(table):
        replace(lake, table, rows.where(in_partitions(table, keys)), receipt, gather)
        return
    staging_table = write_staging_table(
        lake, table, rows.where(in_partitions(table, keys)), receipt, gather
    )
    if not staging_table:
        return
    new_location = lake.describe(staging_table).location
    existing = set(lake.partitions(table))
    staged = set(lake.partitions(staging_table))
    to_drop = {
        name for name in existing - staged if parse_partition_key(lake, name) in keys
    }
    old_versions = _owned_versions_except(lake, table, new_location)

    def publish_partition(partition: str) -> None:
        clause = ddl.partition_clause(partition)
        if partition in to_drop:
            _alter(lake, table, f"DROP {clause}")
        else:
            _alter(
                lake,
                table,
                f"{clause} SET LOCATION {ddl.string_literal(f'{new_location}/{partition}')}",
            )

    def remove_old_versions(partition: str) -> None:
        for version in old_versions:
            files.remove_owned_folder(lake.spark, version, partition)

    add_partitions(lake, table, _partition_paths(new_location, staged - existing))
    map_concurrently(lake.spark, publish_partition, (staged & existing) | to_drop)
    back_up_entry(lake, table, lake.partition_folders(table))
    map_concurrently(lake.spark, remove_old_versions, (staged & existing) | to_drop)
    _drop(lake, staging_table)
    _remove_emptied_versions(lake, table)
    lake.refresh(table)


def target_file_size(
    spark: SparkSession, file_bytes: int
) -> AbstractContextManager[None]:
    """Return a context manager in which large partitions are written as files of about ``file_bytes``.

    Each file is written by its own task, so this also sets the write parallelism of a hot partition.
    """
    task_bytes = file_bytes * _SHUFFLE_EXPANSION
    return settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes}
    )


def partition_key(table: Table) -> Column:
    """Return each row's partition key as an array of strings."""
    return F.array(
        *[empty_as_null(F.col(name).cast("string")) for name in table.partition_by]
    )


def collect_partition_keys(table: Table, rows: DataFrame) -> list[PartitionKey]:
    """Collect the distinct partition keys of ``rows`` to the driver."""
    return [
        tuple(row[0]) for row in rows.select(partition_key(table)).distinct().collect()
    ]


def parse_partition_key(lake: Lake, partition: str) -> PartitionKey:
    """Parse a catalog partition name such as ``year=2024/month=NOV`` into a partition key."""
    values = ddl.parse_partition_values(partition).values()
    return tuple(formats.strip_end_marker(lake.spark, value) for value in values)


def in_partitions(table: Table, keys: Iterable[PartitionKey]) -> Column:
    """Return a predicate for the given partitions. On the stored table it enables partition pruning."""
    key_literals = [F.lit(list(key)).cast("array<string>") for key in keys]
    return partition_key(table).isin(key_literals) if key_literals else F.lit(False)


def with_stored_format(lake: Lake, table: Table) -> Table:
    """Return an existing table's definition with the file format it was created with."""
    return dataclasses.replace(table, file_format=lake.describe(table).file_format)


def create_empty_table(lake: Lake, table: Table, schema: StructType) -> None:
    """Register an empty table backed by a new version folder."""
    register_table(
        lake,
        table.name,
        table,
        schema,
        files.create_owned_folder(lake.spark, lake.folder(table)),
    )
    back_up_entry(lake, table, {})


def write_staging_table(
    lake: Lake,
    table: Table,
    rows: DataFrame,
    receipt: str | None = None,
    gather: bool = True,
) -> str | None:
    """Write ``rows`` to a staging table, invisible to readers of ``table``, and return its name.

    Return None if the staging table recorded in ``receipt`` has already been published.
    """
    if receipt and files.exists(lake.spark, receipt):
        staging_table = files.read_text(lake.spark, receipt)
        return staging_table if lake.exists(staging_table) else None

    rows = formats.to_storage_types(rows, table.file_format)
    if table.partition_by:
        rows = formats.add_end_markers(rows, table.partition_by)
        data_columns = [name for name in rows.columns if name not in table.partition_by]
        rows = rows.select(*data_columns, *table.partition_by)
        if gather:
            # Rebalancing coalesces each small partition into one file and splits large ones by size.
            rows = rows.hint("rebalance", *table.partition_by)
    staging_table = new_staging_name(table)
    register_table(
        lake,
        staging_table,
        table,
        rows.schema,
        files.create_owned_folder(lake.spark, lake.folder(table)),
    )
    try:
        with settings(rows.sparkSession, {} if gather else _UNSORTED_WRITE_CONF):
            rows.write.insertInto(lake.sql_name(staging_table))
    except Exception:
        discard_staging_table(lake, table, staging_table)
        raise
    if receipt:
        files.write_text(lake.spark, receipt, staging_table)
    return staging_table


def _evolve_schema(lake: Lake, table: Table, rows: DataFrame) -> DataFrame:
    """Add any new columns to the table and return ``rows`` aligned to the table's schema."""
    existing_types = {name.lower(): dtype for name, dtype in lake.read(table).dtypes}
    incoming_types = {name.lower(): dtype for name, dtype in rows.dtypes}
    conflicts = [
        f"{name} from {existing_types[name]} to {dtype}"
        for name, dtype in incoming_types.items()
        if existing_types.get(name, dtype) != dtype
    ]
    if conflicts:
        raise SchemaConflictError(
            f"the load would change {table.name}: {', '.join(conflicts)}"
        )
    schema = formats.to_storage_types(rows, table.file_format).schema
    if new_fields := [
        field for field in schema if field.name.lower() not in existing_types
    ]:
        _add_columns(lake, table, new_fields)
        back_up_entry(
            lake, table, lake.partition_folders(table) if table.partition_by else {}
        )
    return rows.select(
        *[
            (
                F.col(ddl.identifier(name))
                if name in incoming_types
                else F.lit(None).cast(dtype).alias(name)
            )
            for name, dtype in (existing_types | incoming_types).items()
        ]
    )


def _add_columns(lake: Lake, table: Table, new_fields: list[StructField]) -> None:
    """Add columns to a table. Spark cannot alter Avro tables, so those are re-registered on the same files."""
    if not formats.is_avro(table.file_format):
        _alter(lake, table, f"ADD COLUMNS {ddl.columns(new_fields)}")
        return
    staging_table = new_staging_name(table)
    old_schema = lake.spark.table(lake.sql_name(table)).schema
    register_table(
        lake,
        staging_table,
        table,
        StructType([*old_schema, *new_fields]),
        lake.describe(table).location,
    )
    lake.swap(staging_table, table)


def _append_partitions(lake: Lake, table: Table, staging_table: str) -> None:
    version = lake.describe(staging_table).location
    existing = set(lake.partitions(table))
    staged = set(lake.partitions(staging_table))

    def append_to_partition(partition: str) -> None:
        _move_files(lake, f"{version}/{partition}", folders[partition])

    add_partitions(lake, table, _partition_paths(version, staged - existing))
    folders = lake.partition_folders(table)
    back_up_entry(lake, table, folders)
    map_concurrently(lake.spark, append_to_partition, staged & existing)


def _partition_paths(version: str, partitions: Iterable[str]) -> dict[str, str]:
    return {partition: f"{version}/{partition}" for partition in partitions}


def _move_files(lake: Lake, source: str, target: str) -> None:
    """Move a folder's files concurrently, since each move is a copy on an object store."""

    def move_file(name: str) -> None:
        files.move(lake.spark, f"{source}/{name}", f"{target}/{name}")

    if source != target:
        map_concurrently(lake.spark, move_file, files.list_names(lake.spark, source))


def _has_same_definition(lake: Lake, table: Table, staging_table: str) -> bool:
    return (
        with_stored_format(lake, table) == table
        and lake.read(table).dtypes == lake.read(staging_table).dtypes
    )


def _owned_versions_except(
    lake: Lake, table: Table, current_location: str
) -> list[str]:
    """List this process's version folders, excluding the current one and those of pending staging tables."""
    other_versions = set(files.list_owned_folders(lake.folder(table))) - {
        current_location
    }
    staging_tables = (
        lake.table_names(f"{STAGING_PREFIX}{table.name}_*") if other_versions else []
    )
    return sorted(
        other_versions - {lake.describe(name).location for name in staging_tables}
    )


def _remove_emptied_versions(lake: Lake, table: Table) -> None:
    """Delete version folders with no data files, which would otherwise accumulate with each micro-batch."""
    for version in _owned_versions_except(lake, table, lake.describe(table).location):
        if not files.has_data_files(lake.spark, version):
            files.remove_owned_folder(lake.spark, version)


def _alter(lake: Lake, table: Table | str, clause: str) -> None:
    lake.spark.sql(f"ALTER TABLE {lake.sql_name(table)} {clause}")


def _drop(lake: Lake, table: Table | str) -> None:
    """Drop a catalog entry. Tables are external, so no files are deleted."""
    lake.spark.sql(f"DROP TABLE {lake.sql_name(table)}")
