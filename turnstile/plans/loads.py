"""The fourteen jobs that load the seven source tables into bronze and then silver.

Bronze is an exact copy of the source, so downstream layers can be rebuilt without querying the
source again. Silver stores the same rows as snappy Parquet, with two small transformations.
Neither layer cleans data or requires a shuffle: each task copies its own input partition.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from turnstile.functions.dates import month_number
from turnstile.lake.catalog import DEFAULT_DATABASE, Lake
from turnstile.lake.formats import get_bronze_format
from turnstile.lake.tables import applied_changes, raw, refined
from turnstile.lake.writes import append, replace, write
from turnstile.schemas import ENTITIES
from turnstile.session import map_concurrently, described_as
from turnstile.sources.extracts import FileSource, read_extract
from turnstile.sources.registry import (
    build_entity_pattern,
    read_source,
    register,
    get_source_entry,
)


def load_bronze(lake: Lake, entity: str, mode: str = "append") -> None:
    """Load a full, unmodified copy of an entity's registered source table into bronze."""
    source_df = read_source(lake, get_source_entry(lake, entity))
    write(lake, raw(entity, get_bronze_format(lake.spark)), source_df, mode)


def transform_to_silver(entity: str, df: DataFrame) -> DataFrame:
    """Convert bronze to silver: drop ``totalprice`` from listings, add ``month_int`` to dates."""
    if entity == "listing":
        return df.drop("totalprice")
    if entity == "date":
        return df.withColumn("month_int", month_number("month"))
    return df


def write_silver(lake: Lake, entity: str, df: DataFrame, mode: str) -> None:
    """Write bronze rows to silver and clear the entity's applied-changes table.

    The rows have no change logs applied, so every change can be merged again.
    """
    if lake.exists(applied_changes_table := applied_changes(entity)):
        replace(lake, applied_changes_table, lake.read(applied_changes_table).limit(0))
    write(lake, refined(entity), df, mode)


def load_silver(lake: Lake, entity: str, mode: str = "append") -> None:
    """Transform an entity's full bronze table and write it to silver."""
    write_silver(
        lake, entity, transform_to_silver(entity, lake.read(raw(entity))), mode
    )


_LOADERS = {"bronze": load_bronze, "silver": load_silver}
JOB_NAMES = [f"{layer}_{entity}" for layer in _LOADERS for entity in ENTITIES]


def run_load(
    spark: SparkSession,
    job_name: str,
    lake_root: str,
    database: str = DEFAULT_DATABASE,
    mode: str = "append",
) -> None:
    """Run a load job by name, such as ``bronze_sales`` or ``silver_date``.

    Every job is a full load. Rerunning in ``append`` mode therefore duplicates every row, whereas
    ``replace`` overwrites the table.
    """
    if job_name not in JOB_NAMES:
        raise ValueError(
            f"unknown job {job_name!r}; choose from {', '.join(JOB_NAMES)}"
        )
    layer, entity = job_name.split("_")
    with described_as(spark, job_name):
        _LOADERS[layer](Lake.open(spark, lake_root, database), entity, mode)


def create_lake_with_sources(
    spark: SparkSession, data_dir: str, entities: Iterable[str]
) -> Lake:
    """Create a scratch lake with the given entities' extracts registered as sources."""
    lake = Lake.scratch(spark)
    register(
        lake, FileSource.in_folder(spark, data_dir), build_entity_pattern(*entities)
    )
    return lake


def create_lake_with_silver(
    spark: SparkSession, data_dir: str, entities: Iterable[str]
) -> Lake:
    """Create a scratch lake for downstream jobs by loading extracts directly into silver."""
    lake = Lake.scratch(spark)

    def load_entity(entity: str) -> None:
        extract = read_extract(spark, data_dir, ENTITIES[entity])
        append(lake, refined(entity), transform_to_silver(entity, extract))

    map_concurrently(spark, load_entity, entities)
    return lake
