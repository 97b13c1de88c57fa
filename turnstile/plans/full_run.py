"""The end-to-end pipeline: reset, register, bronze, silver, gold and the monthly report.

Each completed table is recorded in a journal in the lake. An interrupted run can be resumed: it
skips the tables in the journal and rebuilds the rest from scratch, so no partial writes remain.
"""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.lake.catalog import DEFAULT_DATABASE, Lake, LakeError
from turnstile.lake.inventory import list_tables, measure_storage, with_row_counts
from turnstile.lake.journal import Journal
from turnstile.lake.tables import (
    LAYER_TABLE_PATTERN,
    SALES_BY_CATEGORY,
    SALES_BY_DATE,
    Table,
    raw,
    refined,
)
from turnstile.plans.enrich import WIDE_SALES_SQL
from turnstile.plans.gold import build_gold, derive_category_table
from turnstile.plans.loads import load_bronze, load_silver
from turnstile.reports.monthly import refresh_monthly_report
from turnstile.schemas import ENTITIES
from turnstile.session import map_concurrently, described_as, union_all
from turnstile.sources.extracts import FileSource
from turnstile.sources.registry import Source, build_entity_pattern, register

log = logging.getLogger(__name__)

# An entry with a null table_name marks the start of a run.
RUN_JOURNAL = Journal("run_journal", "run_number int, table_name string")


@dataclass(frozen=True)
class Run:
    """A single attempt to build a lake. Tables within a stage are built concurrently."""

    lake: Lake
    number: int
    finished_earlier: frozenset[str]

    @classmethod
    def start(cls, lake: Lake) -> "Run":
        """Reset the lake and start run 1, logging each directory that the reset cannot delete."""
        for leftover_dir in lake.reset():
            log.warning("an earlier process left data to delete in %s", leftover_dir)
        RUN_JOURNAL.note(lake, run_number=1)
        return cls(lake, 1, frozenset())

    @classmethod
    def resume(cls, lake: Lake) -> "Run":
        """Start the next run, keeping the tables completed by previous runs."""
        entries = RUN_JOURNAL.read(lake).collect()
        if not entries:
            raise LakeError(f"{lake.database} has no run to resume")
        run_number = max(entry.run_number for entry in entries) + 1
        RUN_JOURNAL.note(lake, run_number=run_number)
        completed_tables = {entry.table_name for entry in entries}.intersection(
            lake.table_names()
        )
        return cls(lake, run_number, frozenset(completed_tables))

    def build(
        self, sources: Iterable[Source], entities: Sequence[str] = tuple(ENTITIES)
    ) -> None:
        """Run all stages in order. A failed stage raises, so downstream stages do not run."""
        self.register(sources, entities)
        self.bronze(entities)
        self.silver(entities)
        self.gold()

    def register(self, sources: Iterable[Source], entities: Sequence[str]) -> None:
        """Register the source tables for the given entities."""
        for source in sources:
            entries = register(self.lake, source, build_entity_pattern(*entities))
            log.info(
                "run %d: sources after %s: %s",
                self.number,
                source.name,
                ", ".join(entries),
            )

    def bronze(self, entities: Sequence[str]) -> None:
        """Load the given entities into the bronze layer."""
        self._load_layer(raw, load_bronze, entities)
        self._list("raw_*")

    def silver(self, entities: Sequence[str]) -> None:
        """Transform the given entities and load them into the silver layer."""
        self._load_layer(refined, load_silver, entities)
        self._list("refined_*")

    def gold(self) -> None:
        """Build both gold tables, deriving the second from the first so the joins run only once."""
        self._step(
            SALES_BY_DATE, lambda: build_gold(self.lake, SALES_BY_DATE, refresh=True)
        )
        self._step(SALES_BY_CATEGORY, lambda: derive_category_table(self.lake))
        self._list("agg_*")

    def _load_layer(
        self, get_table: Callable, load_fn: Callable, entities: Sequence[str]
    ) -> None:
        def load_entity(entity: str) -> None:
            self._step(get_table(entity), lambda: load_fn(self.lake, entity, "replace"))

        map_concurrently(self.lake.spark, load_entity, entities)

    def _step(self, table: Table, write_fn: Callable[[], object]) -> None:
        if table.name in self.finished_earlier:
            return
        with described_as(self.lake.spark, table.name):
            write_fn()
        RUN_JOURNAL.note(self.lake, run_number=self.number, table_name=table.name)

    def _list(self, pattern: str) -> None:
        log.info(
            "run %d: %s: %s",
            self.number,
            pattern,
            ", ".join(self.lake.table_names(pattern)),
        )


def run_lake(
    spark: SparkSession,
    sources: Sequence[Source],
    lake_root: str,
    database: str = DEFAULT_DATABASE,
    resume: bool = False,
) -> DataFrame:
    """Build a lake from its sources, or resume an interrupted run; return the monthly report."""
    available = {name.lower() for source in sources for name in source.tables()}
    if missing := [
        name for entity, name in ENTITIES.items() if not {entity, name} & available
    ]:
        raise LakeError(
            f"the lake was left as it is, because no source has {', '.join(missing)}"
        )
    lake = Lake.open(spark, lake_root, database)
    run = Run.resume(lake) if resume else Run.start(lake)
    run.build(sources)
    return refresh_monthly_report(lake)


def build_lake_with_all_layers(
    spark: SparkSession, data_dir: str, entities: Sequence[str] = tuple(ENTITIES)
) -> Lake:
    """Build a scratch lake with bronze, silver and gold layers from a directory of extracts."""
    lake = Lake.scratch(spark)
    Run.start(lake).build([FileSource.in_folder(spark, data_dir)], entities)
    return lake


def lake_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from extracts into a scratch lake and return the monthly report."""
    lake = Lake.scratch(spark)
    return run_lake(
        spark, [FileSource.in_folder(spark, data_dir)], lake.root, lake.database
    )


def lake_table_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from extracts and return each table's layout and row count."""
    lake = build_lake_with_all_layers(spark, data_dir)
    listing = union_all(
        list_tables(lake, pattern).select(F.lit(pattern).alias("name_pattern"), "*")
        for pattern in LAYER_TABLE_PATTERN.split("|")
    )
    tables = {name: lake.read(name) for name in lake.table_names(LAYER_TABLE_PATTERN)}
    return with_row_counts(listing, tables)


def lake_storage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``measure_storage`` on a scratch lake built from a directory of extracts."""
    return measure_storage(build_lake_with_all_layers(spark, data_dir))


_ENTITY_SIZES_SQL = " UNION ALL ".join(
    f"SELECT '{entity}' AS entity, count(*) AS row_count, "
    f"(SELECT count(*) FROM (DESCRIBE {name})) AS width FROM {name}"
    for entity, name in ENTITIES.items()
)

TABLE_LISTING_SQL = f"""
WITH entities AS ({_ENTITY_SIZES_SQL}), gold AS (SELECT count(*) AS n FROM ({WIDE_SALES_SQL}))
SELECT 'raw_*' AS name_pattern, 'raw_' || entity AS table_name, width::INT AS column_count,
       NULL AS partition_columns, NULL AS bucket_column, NULL AS bucket_count, row_count
FROM entities
UNION ALL
SELECT 'refined_*', 'refined_' || entity,
       (width + (entity = 'date')::INT - (entity = 'listing')::INT)::INT,
       NULL, NULL, NULL, row_count
FROM entities
UNION ALL
SELECT 'agg_*', 'agg_sales_by_category', 12, 'catgroup,catname', 'bucket_catname', 1, n FROM gold
UNION ALL
SELECT 'agg_*', 'agg_sales_by_date', 14, 'year,month', 'bucket_month', 1, n FROM gold
"""
