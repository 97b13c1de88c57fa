"""Catalog operations for opening, reading, inspecting and resetting a lake.

All tables are external. Their files are stored in version folders,
``<root>/<layer>/<subject>/<version>``, and only the catalog determines which version is current.
"""

import json
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from turnstile import files
from turnstile.lake import ddl
from turnstile.lake.formats import from_storage_types
from turnstile.lake.tables import LAYER_PREFIXES, Table
from turnstile.scratch import register_cleanup, create_scratch_dir
from turnstile.session import map_concurrently
from turnstile.sources.database import configure_jdbc_catalog

DEFAULT_DATABASE = "ticket_lake"
DATABASE_DESCRIPTION = "Ticket marketplace lake: sources, bronze, silver and gold"

# Sibling of the layer folders that contains the database location and streaming checkpoints.
STATE_FOLDER = "state"
# Marks a state folder whose tables were intentionally dropped by a reset.
_RESET_MARKER = "_reset"

# Prefixes for entries that exist only during a write: the staged version and the one it replaces.
STAGING_PREFIX = "draft_"
OUTGOING_PREFIX = "outgoing_"


class LakeError(RuntimeError):
    """Raised when an operation is unsafe or impossible in the lake's current state."""


@dataclass(frozen=True)
class CatalogEntry:
    """Table metadata, retrieved from the catalog without reading any data."""

    columns: list[str]
    file_format: str | None
    location: str | None
    partition_columns: list[str]
    bucket_columns: list[str]
    bucket_count: int | None
    properties: dict[str, str]


def _table_name(table: Table | str) -> str:
    return table.name if isinstance(table, Table) else table


@dataclass(frozen=True)
class Lake:
    """A catalog database together with the root folder that holds its data."""

    spark: SparkSession
    root: str
    database: str

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, database: str = DEFAULT_DATABASE
    ) -> "Lake":
        """Open a lake, creating it if needed. Lakes cannot share a database or a root folder."""
        if not re.fullmatch(r"[A-Za-z]\w*", database, re.ASCII):
            raise ValueError(f"{database!r} is not a plain database name")
        lake = cls(spark, files.qualify_path(spark, root), database.lower())
        if not spark.catalog.databaseExists(lake.database):
            lake._claim_root()
            lake._create_database()
        elif not unquote(lake._database_folder()).startswith(
            f"{unquote(lake._states)}/"
        ):
            raise LakeError(
                f"database {database} exists and is not the lake at {lake.root}"
            )
        else:
            lake._undo_stopped_swaps()
            lake._connect_views()
        return lake

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared scratch storage to test a job without side effects."""
        lake = cls.open(
            spark, create_scratch_dir(spark), f"scratch_{files.unique_name()}"
        )
        register_cleanup(lake._drop_database)
        return lake

    def reset(self) -> list[str]:
        """Drop and recreate the database, deleting the data written by this process.

        Returns the folders that still contain data from earlier processes. They are never read
        again, but the storage administrator must delete them to complete the reset.
        """
        self._drop_database()
        for top_level_folder in (*LAYER_PREFIXES, STATE_FOLDER):
            for folder in files.list_owned_folders(f"{self.root}/{top_level_folder}"):
                files.remove_owned_folder(self.spark, folder)
        for state_path in self.states_since_reset():
            files.write_text(self.spark, f"{state_path}/{_RESET_MARKER}", "")
        stale_folders = [
            folder
            for folder in self.versions()
            if files.has_data_files(self.spark, folder)
        ]
        self._create_database()
        return stale_folders

    def versions(self) -> list[str]:
        """List all table and state version folders, including those no longer in use."""
        parents = [
            f"{self.root}/{layer}/{subject}"
            for layer in LAYER_PREFIXES
            for subject in files.list_names(self.spark, f"{self.root}/{layer}")
        ]
        parents.append(self._states)
        return [folder for parent in parents for folder in self._versions_in(parent)]

    def states_since_reset(self) -> list[str]:
        """List state folders with no reset marker, oldest first. Several indicate catalog loss."""
        state_paths = self._versions_in(self._states)
        return [
            path
            for path in state_paths
            if not files.exists(self.spark, f"{path}/{_RESET_MARKER}")
        ]

    def return_to(self, state_path: str) -> None:
        """Recreate the database, with no tables, in an earlier state folder."""
        self._drop_database()
        self._create_database(state_path)

    def _versions_in(self, parent: str) -> list[str]:
        names = filter(files.is_unique_name, files.list_names(self.spark, parent))
        return [f"{parent}/{name}" for name in names]

    @property
    def _states(self) -> str:
        return f"{self.root}/{STATE_FOLDER}"

    def _claim_root(self) -> None:
        marker_path = f"{self.root}/_database"
        if not files.exists(self.spark, marker_path):
            files.write_text(self.spark, marker_path, self.database)
        elif (owner := files.read_text(self.spark, marker_path)) != self.database:
            raise LakeError(f"{self.root} is the root of database {owner}")

    def _create_database(self, state_path: str | None = None) -> None:
        state_path = state_path or files.create_owned_folder(self.spark, self._states)
        self.spark.sql(
            f"CREATE DATABASE {ddl.identifier(self.database)} COMMENT {ddl.string_literal(DATABASE_DESCRIPTION)} "
            f"LOCATION {ddl.string_literal(f'{state_path}/database')}"
        )

    def _drop_database(self) -> None:
        """Drop the database. Fail if it has managed table files, which Spark would also delete."""
        if files.has_data_files(self.spark, self._database_folder()):
            raise LakeError(
                f"{self.database} holds managed tables that are not the lake's"
            )
        self.spark.sql(f"DROP DATABASE {ddl.identifier(self.database)} CASCADE")

    def _database_folder(self) -> str:
        """Where the catalog would put managed tables. A Hive metastore percent-encodes this."""
        return self.spark.catalog.getDatabase(self.database).locationUri

    def state_folder(self) -> str:
        """Return the current state folder. It changes on reset to invalidate old checkpoints."""
        return f"{self._states}/{self._database_folder().split('/')[-2]}"

    def folder(self, table: Table) -> str:
        """Return the folder that contains all versions of a table."""
        return f"{self.root}/{table.layer}/{table.subject}"

    def sql_name(self, table: Table | str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{ddl.identifier(self.database)}.{ddl.identifier(_table_name(table))}"

    def exists(self, table: Table | str) -> bool:
        """Return whether a table exists in the catalog."""
        return self.spark.catalog.tableExists(self.sql_name(table))

    def read(self, table: Table | str) -> DataFrame:
        """Read the current version of a table."""
        return from_storage_types(self.spark.table(self.sql_name(table)))

    def refresh(self, table: Table | str) -> None:
        """Invalidate the session's cached file listing for a table."""
        self.spark.catalog.refreshTable(self.sql_name(table))

    def rename(self, source: Table | str, target: Table | str) -> None:
        """Rename a table in the catalog without moving its files."""
        self.spark.sql(
            f"ALTER TABLE {self.sql_name(source)} RENAME TO {self.sql_name(target)}"
        )

    def swap(self, staging_name: str, table: Table) -> None:
        """Replace a table with its staging table in the catalog.

        The swap takes two renames and is not atomic. The old entry is kept until both succeed, so
        the next job to open the lake can roll back an interrupted swap.
        """
        outgoing_name = OUTGOING_PREFIX + table.name
        drop_outgoing_sql = f"DROP TABLE IF EXISTS {self.sql_name(outgoing_name)}"
        self.spark.sql(drop_outgoing_sql)
        self.rename(table, outgoing_name)
        self.rename(staging_name, table)
        self.spark.sql(drop_outgoing_sql)

    def _undo_stopped_swaps(self) -> None:
        for outgoing_name in self.table_names(f"{OUTGOING_PREFIX}*"):
            if not self.exists(name := outgoing_name.removeprefix(OUTGOING_PREFIX)):
                self.rename(outgoing_name, name)

    def _connect_views(self) -> None:
        for view in self.spark.sql(
            f"SHOW VIEWS IN {ddl.identifier(self.database)}"
        ).collect():
            if not view.isTemporary:
                configure_jdbc_catalog(
                    self.spark, self.describe(view.viewName).properties
                )

    def table_names(self, pattern: str = "*") -> list[str]:
        """List table names matching a pattern (``*`` is a wildcard, ``|`` is alternation)."""
        tables_df = self.spark.sql(
            f"SHOW TABLES IN {ddl.identifier(self.database)} LIKE {ddl.string_literal(pattern)}"
        )
        return sorted(
            row.tableName for row in tables_df.collect() if not row.isTemporary
        )

    def partitions(self, table: Table | str) -> list[str]:
        """List a table's partition names, such as ``year=2024/month=NOV``."""
        partitions_df = self.spark.sql(f"SHOW PARTITIONS {self.sql_name(table)}")
        return [row.partition for row in partitions_df.collect()]

    def partition_folders(self, table: Table | str) -> dict[str, str]:
        """Map each of a table's partition names to its location."""
        names = self.partitions(table)
        folders = map_concurrently(
            self.spark, lambda name: self.describe(table, name).location, names
        )
        return dict(zip(names, folders))

    def describe(
        self, table: Table | str, partition: str | None = None
    ) -> CatalogEntry:
        """Return a table's metadata. If a partition is given, ``location`` is the partition's."""
        clause = ddl.partition_clause(partition) if partition else ""
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.sql_name(table)} {clause} AS JSON"
        )
        metadata = json.loads(metadata_df.collect()[0][0])
        return CatalogEntry(
            columns=[column["name"] for column in metadata["columns"]],
            file_format=metadata.get("provider"),
            location=metadata.get("location"),
            partition_columns=metadata.get("partition_columns", []),
            bucket_columns=metadata.get("bucket_columns", []),
            bucket_count=metadata.get("num_buckets"),
            properties=metadata.get("table_properties", {}),
        )
