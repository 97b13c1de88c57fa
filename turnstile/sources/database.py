"""Parallel JDBC reads of source tables in MySQL, PostgreSQL or embedded Derby.

Each database is identified by name and configured with the settings below. A setting is looked
up as ``spark.turnstile.source.<name>.<setting>``, falling back to the environment variable
``TURNSTILE_<NAME>_<SETTING>``:

    url          JDBC URL (required)
    user         database user
    password     database password
    encrypt      ``true`` (default) or ``false``
    verify       ``true`` to verify the server's certificate and host name; ``false`` by default
    schema       schema containing the tables; the connection's current schema by default
    connections  maximum number of concurrent connections per table; 8 by default
"""

import os
import zlib
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegralType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from turnstile.lake import ddl

_JDBC_FETCH_SIZE = 10_000
_SAMPLES_PER_CONNECTION = 200

# Table properties that identify a catalog entry's source and the Spark catalog used to read it.
SOURCE_PROPERTY = "turnstile.source"
CATALOG_PROPERTY = "turnstile.catalog"
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL fragments and connection properties used for extraction."""

    quote: str
    random_rows: str
    own_schema: str
    list_tables: str
    time_as_text: str
    verified: Mapping[str, str]
    encrypted: Mapping[str, str]
    unencrypted: Mapping[str, str]


_STANDARD_LIST_TABLES_SQL = (
    "SELECT table_name FROM information_schema.tables "
    "WHERE table_type = 'BASE TABLE' AND table_schema = {}"
)

DIALECTS = {
    "mysql": Dialect(
        quote="`",
        random_rows="ORDER BY RAND() LIMIT {}",
        own_schema="DATABASE()",
        list_tables=_STANDARD_LIST_TABLES_SQL,
        time_as_text="CAST({0} AS CHAR)",
        # Without a cursor, the MySQL driver loads the entire result set into memory.
        verified={"sslMode": "VERIFY_IDENTITY", "useCursorFetch": "true"},
        encrypted={"sslMode": "REQUIRED", "useCursorFetch": "true"},
        unencrypted={"sslMode": "DISABLED", "useCursorFetch": "true"},
    ),
    "postgresql": Dialect(
        quote='"',
        random_rows="ORDER BY RANDOM() FETCH FIRST {} ROWS ONLY",
        own_schema="current_schema()",
        list_tables=_STANDARD_LIST_TABLES_SQL,
        time_as_text="to_char({0}, 'YYYY-MM-DD HH24:MI:SS.US')",
        verified={"sslmode": "verify-full"},
        encrypted={"sslmode": "require"},
        unencrypted={"sslmode": "disable"},
    ),
    "derby": Dialect(
        quote='"',
        random_rows="ORDER BY RANDOM() FETCH FIRST {} ROWS ONLY",
        own_schema="CURRENT SCHEMA",
        list_tables=(
            "SELECT tablename FROM sys.systables JOIN sys.sysschemas USING (schemaid) "
            "WHERE tabletype = 'T' AND schemaname = {}"
        ),
        time_as_text=(
            "CAST(DATE({0}) AS CHAR(10)) || ' ' || CAST(TIME({0}) AS CHAR(8)) "
            "|| SUBSTR(CAST({0} AS VARCHAR(29)), 20)"
        ),
        verified={},
        encrypted={},
        unencrypted={},
    ),
}


@dataclass(frozen=True)
class DatabaseSource:
    """A relational database to register in a lake and extract tables from."""

    spark: SparkSession = field(repr=False)
    name: str
    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    encrypt: bool = True
    verify: bool = False
    schema_name: str | None = None
    connections: int = 8

    def __post_init__(self) -> None:
        if not self.url.startswith(
            tuple(f"jdbc:{dialect_name}:" for dialect_name in DIALECTS)
        ):
            raise ValueError(
                f"source {self.name} needs a JDBC url for one of {list(DIALECTS)}"
            )
        if self.connections < 1:
            raise ValueError(f"source {self.name} needs at least one connection")
        if self.verify and not self.encrypt:
            raise ValueError(
                f"source {self.name} cannot verify its server without encryption"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession, name: str) -> "DatabaseSource":
        """Create a source from the settings configured for ``name``."""
        get_setting = partial(_get_source_setting, spark, name)
        return cls(
            spark,
            name,
            url=get_setting("url", ""),
            user=get_setting("user"),
            password=get_setting("password"),
            encrypt=get_setting("encrypt", "true").lower() != "false",
            verify=get_setting("verify", "false").lower() != "false",
            schema_name=get_setting("schema"),
            connections=int(get_setting("connections", str(cls.connections))),
        )

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect, inferred from the JDBC URL."""
        return DIALECTS[self.url.split(":")[1]]

    def connection_properties(self) -> dict[str, str]:
        """Return the properties for Spark's JDBC reader, excluding the URL."""
        credentials = {"user": self.user, "password": self.password}
        ssl_properties = (
            self.dialect.verified if self.verify else self.dialect.encrypted
        )
        return {
            **{key: value for key, value in credentials.items() if value is not None},
            **(ssl_properties if self.encrypt else self.dialect.unencrypted),
            "fetchsize": str(_JDBC_FETCH_SIZE),
            "preferTimestampNTZ": "true",
        }

    def sql_name(self, table: str) -> str:
        """Return the quoted table name, qualified with the schema if one is configured."""
        return ".".join(
            self._quoted(part) for part in (self.schema_name, table) if part
        )

    def tables(self) -> dict[str, str]:
        """Map lowercase table names to their original names in the database."""
        table_rows = self._query(self.listing_statement()).collect()
        return {name.lower(): name for (name,) in table_rows}

    def schema(self, origin: str) -> StructType:
        """Return the schema that ``read`` produces for a table."""
        return StructType([_to_lake_field(column) for column in self._columns(origin)])

    def read(self, table: str) -> DataFrame:
        """Read a full table with one partition per connection and lowercase column names.

        Timestamps without a time zone are fetched as strings: JDBC would convert them through the
        JVM's time zone, shifting values that fall in a DST gap. The connections do not share a
        transaction, so extract from a replica or snapshot that is not being written to.
        """
        columns = self._columns(table)
        id_columns = [
            self._quoted(c.name)
            for c in columns
            if isinstance(c.dataType, IntegralType)
        ]
        sampled_keys = (
            self._probe(table, id_columns[0])
            if id_columns and self.connections > 1
            else []
        )
        predicates = build_partition_predicates(
            id_columns, sampled_keys, self.connections
        )
        df = self._query(self.extract_statement(table, columns), predicates)
        return df.select(
            *[
                F.col(ddl.identifier(name))
                .cast(target_field.dataType)
                .alias(target_field.name)
                for name, target_field in zip(df.columns, map(_to_lake_field, columns))
            ]
        )

    def listing_statement(self) -> str:
        """Build the SQL that lists the tables in the source's schema."""
        schema = self.dialect.own_schema
        if self.schema_name:
            schema = "'" + self.schema_name.replace("'", "''") + "'"
        return self.dialect.list_tables.format(schema)

    def extract_statement(self, table: str, columns: list[StructField]) -> str:
        """Build the SQL that selects all rows of a table, with TIMESTAMP_NTZ columns as strings."""
        select_exprs = []
        for column in columns:
            name = self._quoted(column.name)
            is_ntz = isinstance(column.dataType, TimestampNTZType)
            select_exprs.append(
                f"{self.dialect.time_as_text.format(name)} {name}" if is_ntz else name
            )
        return f"SELECT {', '.join(select_exprs)} FROM {self.sql_name(table)}"

    def probe_statement(self, table: str, key: str) -> str:
        """Build the SQL that samples a few hundred random IDs per connection in a single scan.

        The sample is used to plan balanced partitions. With a fixed stride between the minimum and
        maximum ID, a single outlier would put nearly all rows on one connection.
        """
        sample_clause = self.dialect.random_rows.format(
            _SAMPLES_PER_CONNECTION * self.connections
        )
        return f"SELECT {key} FROM {self.sql_name(table)} WHERE {key} IS NOT NULL {sample_clause}"

    @property
    def catalog(self) -> str:
        """The Spark catalog name, hashed from name and URL as a session never reloads a catalog."""
        return f"turnstile_{zlib.crc32(f'{self.name} {self.url}'.encode()):08x}"

    def connect(self, catalog: str) -> None:
        """Register the database as a Spark catalog. The password is stored only in the session."""
        # Disable aggregate pushdown: the database's collation may group strings differently.
        options = {
            "url": self.url,
            "pushDownAggregate": "false",
            **self.connection_properties(),
        }
        self.spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option, value in options.items():
            self.spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)

    def view_query(self, table: str) -> str:
        """Build Spark SQL to query a live table over one connection, with ``read``'s schema."""
        select_exprs = [
            f"CAST({ddl.identifier(column.name)} AS {target_field.dataType.simpleString()}) "
            f"AS {ddl.identifier(target_field.name)}"
            for column in self._columns(table)
            for target_field in [_to_lake_field(column)]
        ]
        name_parts = (
            ddl.identifier(part)
            for part in (self.catalog, self.schema_name, table)
            if part
        )
        return f"SELECT {', '.join(select_exprs)} FROM {'.'.join(name_parts)}"

    def _probe(self, table: str, key: str) -> list[int]:
        return [
            value
            for (value,) in self._query(self.probe_statement(table, key)).collect()
        ]

    def _columns(self, table: str) -> list[StructField]:
        return self._query(f"SELECT * FROM {self.sql_name(table)}").schema.fields

    def _query(self, sql: str, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.url,
            f"({sql}) q",
            predicates=predicates,
            properties=self.connection_properties(),
        )

    def _quoted(self, name: str) -> str:
        quote = self.dialect.quote
        return quote + name.replace(quote, quote * 2) + quote


def configure_jdbc_catalog(spark: SparkSession, properties: Mapping[str, str]) -> None:
    """Configure a registered table's JDBC catalog, if its source's settings are available."""
    if CATALOG_PROPERTY in properties and _get_source_setting(
        spark, properties[SOURCE_PROPERTY], "url"
    ):
        source = DatabaseSource.from_settings(spark, properties[SOURCE_PROPERTY])
        source.connect(properties[CATALOG_PROPERTY])


def _get_source_setting(
    spark: SparkSession, name: str, key: str, default: str | None = None
) -> str | None:
    conf_value = spark.conf.get(f"spark.turnstile.source.{name}.{key}", None)
    return conf_value or os.environ.get(f"TURNSTILE_{name}_{key}".upper(), default)


def build_partition_predicates(
    id_columns: list[str], sampled_keys: list[int], num_partitions: int
) -> list[str]:
    """Build JDBC partition predicates so that every row matches exactly one, even with null IDs.

    ``sampled_keys`` is a random sample of the first column. A hot key that fills several partitions
    is split across them using the other integer columns. All other keys are range-partitioned.
    """
    if not sampled_keys or num_partitions == 1:
        return ["1 = 1"]
    key, *salt_columns = id_columns
    hot_keys = _find_hot_keys(sampled_keys, num_partitions) if salt_columns else {}
    predicates = []
    for value, num_splits in hot_keys.items():
        salt_expr = " + ".join(
            f"ABS(MOD(COALESCE({name}, 0), {num_splits}))" for name in salt_columns
        )
        predicates += [
            f"{key} = {value} AND MOD({salt_expr}, {num_splits}) = {n}"
            for n in range(num_splits)
        ]

    range_keys = sorted(value for value in sampled_keys if value not in hot_keys) or [0]
    num_ranges = num_partitions - len(predicates)
    boundaries = [
        range_keys[len(range_keys) * i // num_ranges] for i in range(1, num_ranges)
    ]
    for low, high in pairwise([None, *boundaries, None]):
        conditions = [f"{key} <> {value}" for value in hot_keys]
        conditions += [] if low is None else [f"{key} >= {low}"]
        conditions += [] if high is None else [f"{key} < {high}"]
        in_range = " AND ".join(conditions)
        predicates.append(f"{in_range} OR {key} IS NULL" if low is None else in_range)
    return predicates


def _find_hot_keys(sampled_keys: list[int], num_partitions: int) -> dict[int, int]:
    """Map keys needing multiple partitions to their partition counts, reserving one for the rest."""
    hot_keys: dict[int, int] = {}
    for value, count in Counter(sampled_keys).most_common(num_partitions):
        num_splits = min(
            round(num_partitions * count / len(sampled_keys)),
            num_partitions - 1 - sum(hot_keys.values()),
        )
        if num_splits > 1:
            hot_keys[value] = num_splits
    return hot_keys


def _to_lake_field(column: StructField) -> StructField:
    # Spark widens SMALLINT to int for some databases, but keeps the original type name in metadata.
    is_smallint = column.metadata.get("jdbcClientType", "").upper() == "SMALLINT"
    return StructField(
        column.name.lower(), ShortType() if is_smallint else column.dataType
    )
