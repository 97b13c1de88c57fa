"""Register source tables in the lake catalog so that loads and queries can read them by name.

Registration copies no data. Rerun it whenever a source may have changed: it adds new tables,
updates changed ones, and marks removed ones as deprecated instead of dropping them, which
preserves their last known schema.
"""

from fnmatch import fnmatchcase
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnstile.lake import ddl
from turnstile.lake.catalog import Lake, LakeError
from turnstile.lake.inventory import with_row_counts
from turnstile.schemas import ENTITIES
from turnstile.session import map_concurrently, create_literal_df
from turnstile.sources.database import CATALOG_PROPERTY, SOURCE_PROPERTY, DatabaseSource
from turnstile.sources.extracts import FileSource

Source = FileSource | DatabaseSource

SOURCE_PREFIX = "source_"
NEW = "new"
UPDATED = "updated"
UNCHANGED = "unchanged"
DEPRECATED = "deprecated"

_ORIGIN_PROPERTY = "turnstile.origin"
_STATUS_PROPERTY = "turnstile.status"
_NEW_COLUMNS_PROPERTY = "turnstile.new_columns"

_SOURCE_COLUMNS_SCHEMA = (
    "table_name string, ordinal int, column_name string, data_type string, table_status string, "
    "is_new_column boolean"
)


def build_entity_pattern(*entities: str) -> str:
    """Build a pattern matching the given entities (default: all) by entity or extract name."""
    return "|".join(f"{entity}|{ENTITIES[entity]}" for entity in entities or ENTITIES)


def register(lake: Lake, source: Source, pattern: str = "*") -> list[str]:
    """Sync the catalog with a source's tables and return the names of all source entries.

    In ``pattern``, ``*`` is a wildcard and ``|`` separates alternatives. Entries that do not
    match the pattern or that belong to other sources are left unchanged.
    """

    def matches_pattern(name: str) -> bool:
        return any(
            fnmatchcase(name.lower(), glob) for glob in pattern.lower().split("|")
        )

    origins = {
        SOURCE_PREFIX + name.lower(): origin
        for name, origin in source.tables().items()
        if matches_pattern(name)
    }
    map_concurrently(
        lake.spark,
        lambda entry: _update_entry(lake, source, entry, origins[entry]),
        origins,
    )

    entries = lake.table_names(f"{SOURCE_PREFIX}*")
    for entry in entries:
        is_missing = entry not in origins and matches_pattern(
            entry.removeprefix(SOURCE_PREFIX)
        )
        if (
            is_missing
            and lake.describe(entry).properties.get(SOURCE_PROPERTY) == source.name
        ):
            _set_status(lake, entry, DEPRECATED)
    return entries


def read_source(lake: Lake, entry: str) -> DataFrame:
    """Read the current contents of a registered source table."""
    metadata = lake.describe(entry)
    if metadata.properties.get(_STATUS_PROPERTY) == DEPRECATED:
        raise LakeError(
            f"{entry} is deprecated: its table has vanished from the source"
        )
    if metadata.location:
        lake.refresh(entry)
        return lake.read(entry)
    database = DatabaseSource.from_settings(
        lake.spark, metadata.properties[SOURCE_PROPERTY]
    )
    return database.read(metadata.properties[_ORIGIN_PROPERTY])


def get_source_entry(lake: Lake, entity: str) -> str:
    """Return an entity's active source entry, raising ``LakeError`` unless exactly one exists."""
    candidates = [SOURCE_PREFIX + name for name in (ENTITIES[entity], entity)]
    active = [
        entry for entry in candidates if lake.exists(entry) and _is_active(lake, entry)
    ]
    if len(active) != 1:
        raise LakeError(
            f"exactly one of {candidates} must be registered, but {len(active)} are"
        )
    return active[0]


def list_source_columns(lake: Lake) -> DataFrame:
    """Return one row per source column, with its data type and latest registration status."""
    columns = []
    for entry in lake.table_names(f"{SOURCE_PREFIX}*"):
        properties = lake.describe(entry).properties
        columns += [
            {
                "table_name": entry,
                "ordinal": ordinal,
                "column_name": name,
                "data_type": data_type,
                "table_status": properties.get(_STATUS_PROPERTY),
                "is_new_column": name
                in properties.get(_NEW_COLUMNS_PROPERTY, "").split(","),
            }
            for ordinal, (name, data_type) in enumerate(
                _get_registered_types(lake, entry), start=1
            )
        ]
    return create_literal_df(lake.spark, columns, _SOURCE_COLUMNS_SCHEMA)


def describe_sources(lake: Lake) -> DataFrame:
    """Return ``list_source_columns`` with the row count of each active entry."""
    active = [
        entry
        for entry in lake.table_names(f"{SOURCE_PREFIX}*")
        if _is_active(lake, entry)
    ]
    return with_row_counts(
        list_source_columns(lake), {name: read_source(lake, name) for name in active}
    )


def _get_registered_types(lake: Lake, entry: str) -> list[tuple[str, str]]:
    """Return the (column, type) pairs in the catalog, which may no longer match the source."""
    rows = lake.spark.sql(f"DESCRIBE {lake.sql_name(entry)}").collect()
    return [
        row[:2]
        for row in takewhile(lambda row: not row.col_name.startswith("# "), rows)
    ]


def _is_active(lake: Lake, entry: str) -> bool:
    return lake.describe(entry).properties.get(_STATUS_PROPERTY) != DEPRECATED


def _update_entry(lake: Lake, source: Source, entry: str, origin: str) -> None:
    schema = source.schema(origin)
    status, existing_columns = NEW, []
    if lake.exists(entry):
        existing = lake.describe(entry)
        if existing.properties.get(_STATUS_PROPERTY) != DEPRECATED:
            if existing.properties.get(SOURCE_PROPERTY) != source.name:
                raise LakeError(
                    f"{entry} exists and does not belong to source {source.name}"
                )
            source_types = [
                (field.name, field.dataType.simpleString()) for field in schema
            ]
            same_schema = _get_registered_types(lake, entry) == source_types
            if same_schema and origin in (
                existing.location,
                existing.properties[_ORIGIN_PROPERTY],
            ):
                _set_status(lake, entry, UNCHANGED)
                return
        status, existing_columns = UPDATED, existing.columns
        lake.spark.sql(f"DROP {_get_relation_type(lake, entry)} {lake.sql_name(entry)}")
    properties = {
        SOURCE_PROPERTY: source.name,
        _ORIGIN_PROPERTY: origin,
        _STATUS_PROPERTY: status,
        _NEW_COLUMNS_PROPERTY: ",".join(
            name for name in schema.names if name not in existing_columns
        ),
    }
    if isinstance(source, FileSource):
        _register_file_table(lake, entry, schema, properties)
    else:
        _register_database_view(lake, entry, source, properties)


def _register_file_table(
    lake: Lake, entry: str, schema: StructType, properties: dict
) -> None:
    """Create a Spark data source table, since a Hive table cannot point at a single-file extract."""
    lake.spark.sql(
        f"CREATE TABLE {lake.sql_name(entry)} {ddl.columns(schema)} "
        "USING parquet OPTIONS (skipHiveMetadata true) "
        f"LOCATION {ddl.string_literal(properties[_ORIGIN_PROPERTY])} TBLPROPERTIES {ddl.properties(properties)}"
    )


def _register_database_view(
    lake: Lake, entry: str, source: DatabaseSource, properties: dict
) -> None:
    """Create a view that gets its password from the session config; a JDBC table would store it."""
    source.connect(source.catalog)
    properties_sql = ddl.properties({**properties, CATALOG_PROPERTY: source.catalog})
    query = source.view_query(properties[_ORIGIN_PROPERTY])
    lake.spark.sql(
        f"CREATE VIEW {lake.sql_name(entry)} TBLPROPERTIES {properties_sql} AS {query}"
    )


def _set_status(lake: Lake, entry: str, status: str) -> None:
    properties = ddl.properties({_STATUS_PROPERTY: status, _NEW_COLUMNS_PROPERTY: ""})
    target = f"{_get_relation_type(lake, entry)} {lake.sql_name(entry)}"
    lake.spark.sql(f"ALTER {target} SET TBLPROPERTIES {properties}")


def _get_relation_type(lake: Lake, entry: str) -> str:
    return "TABLE" if lake.describe(entry).location else "VIEW"


def source_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven source tables in ``data_dir`` in a scratch lake and describe them."""
    lake = Lake.scratch(spark)
    register(lake, FileSource.in_folder(spark, data_dir), build_entity_pattern())
    return describe_sources(lake).drop("table_status", "is_new_column")


ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in (*ENTITIES.values(), "event_extract")
)

SOURCE_COLUMNS_SQL = f"""
SELECT 'source_' || table_name AS table_name, ordinal_position::INT AS ordinal, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS data_type,
       row_count
FROM information_schema.columns JOIN ({ROW_COUNTS_SQL}) USING (table_name)
WHERE table_name <> 'event_extract'
"""
