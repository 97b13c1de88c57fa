"""Table registration, catalog entry backups and recovery from catalog loss.

The data files do not identify a table's current version, so every write that changes a catalog
entry backs it up to the lake's state folder. The backups are read only during recovery.
"""

import dataclasses
import json
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from turnstile import files
from turnstile.lake import ddl, formats
from turnstile.lake.catalog import DEFAULT_DATABASE, STAGING_PREFIX, Lake
from turnstile.lake.tables import Table
from turnstile.session import map_concurrently

_ENTRY_BACKUP_FOLDER = "entries"


def new_staging_name(table: Table) -> str:
    """Generate a unique name for an unpublished staging table."""
    return f"{STAGING_PREFIX}{table.name}_{files.unique_name()}"


def register_table(
    lake: Lake, name: str, table: Table, schema: StructType, location: str
) -> None:
    """Register a table or its staging table, using a version folder as its location."""
    clauses = [
        f"CREATE TABLE {lake.sql_name(name)} {ddl.columns(schema)}",
        f"USING {table.file_format} OPTIONS {ddl.properties(formats.options(table.file_format))}",
        f"LOCATION {ddl.string_literal(location)}",
    ]
    if table.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(ddl.identifier, table.partition_by))})"
        )
    if table.bucket_by:
        clauses.append(
            f"CLUSTERED BY ({ddl.identifier(table.bucket_by)}) INTO 1 BUCKETS"
        )
    lake.spark.sql(" ".join(clauses))


def add_partitions(
    lake: Lake, table: Table | str, partition_folders: Mapping[str, str]
) -> None:
    """Add partitions to a table from a mapping of partition names to locations."""
    clauses = [
        f"{ddl.partition_clause(name)} LOCATION {ddl.string_literal(folder)}"
        for name, folder in partition_folders.items()
    ]
    if clauses:
        lake.spark.sql(f"ALTER TABLE {lake.sql_name(table)} ADD {' '.join(clauses)}")


def back_up_entry(
    lake: Lake, table: Table, partition_folders: Mapping[str, str]
) -> None:
    """Back up a catalog entry, storing version names instead of paths so the lake can be moved."""
    partition_depth = len(table.partition_by)
    entry = {
        "table": dataclasses.asdict(table),
        "schema": lake.spark.table(lake.sql_name(table)).schema.jsonValue(),
        "version": lake.describe(table).location.split("/")[-1],
        "partitions": {
            name: path.split("/")[-partition_depth - 1]
            for name, path in partition_folders.items()
        },
    }
    path = f"{lake.state_folder()}/{_ENTRY_BACKUP_FOLDER}/{table.name}/{files.unique_name()}"
    files.write_text(lake.spark, path, json.dumps(entry))


def recover_catalog(
    spark: SparkSession, lake_root: str, database: str = DEFAULT_DATABASE
) -> list[str]:
    """Re-register missing tables at their last published version and return their names.

    No data files are read or modified, and streams resume from their checkpoints. Tables dropped by
    a reset are not restored. Sources are not stored in the lake, so they must be registered again.
    """
    lake = Lake.open(spark, lake_root, database)
    state_paths = [
        path
        for path in lake.states_since_reset()
        if files.exists(spark, f"{path}/{_ENTRY_BACKUP_FOLDER}")
    ]
    if not state_paths:
        return []
    if lake.state_folder() != state_paths[-1]:
        lake.return_to(state_paths[-1])
    backup_folder = f"{state_paths[-1]}/{_ENTRY_BACKUP_FOLDER}"

    def restore_if_missing(name: str) -> bool:
        backup_json = (
            None
            if lake.exists(name)
            else files.read_latest_text(spark, f"{backup_folder}/{name}")
        )
        if backup_json:
            _restore_entry(lake, json.loads(backup_json))
        return bool(backup_json)

    names = files.list_names(spark, backup_folder)
    return [
        name
        for name, restored in zip(
            names, map_concurrently(spark, restore_if_missing, names)
        )
        if restored
    ]


def _restore_entry(lake: Lake, entry: dict) -> None:
    """Restore a table via a staging name so readers never see it without its partitions."""
    table = Table(**entry["table"])
    staging_name = new_staging_name(table)
    table_folder = lake.folder(table)
    register_table(
        lake,
        staging_name,
        table,
        StructType.fromJson(entry["schema"]),
        f"{table_folder}/{entry['version']}",
    )
    partition_folders = {
        name: f"{table_folder}/{version}/{name}"
        for name, version in entry["partitions"].items()
    }
    add_partitions(lake, staging_name, partition_folders)
    lake.rename(staging_name, table)
