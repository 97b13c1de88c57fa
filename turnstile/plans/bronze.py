"""Bronze loads that ingest a directory of extracts into a scratch lake and return the result."""

from pyspark.sql import DataFrame, SparkSession

from turnstile.lake.catalog import Lake
from turnstile.lake.formats import BRONZE_FORMAT_SETTING, get_bronze_format
from turnstile.lake.tables import raw
from turnstile.lake.writes import append
from turnstile.plans.loads import create_lake_with_sources, run_load
from turnstile.session import settings
from turnstile.sources.extracts import read_extracts


def _load_bronze_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    lake = create_lake_with_sources(spark, data_dir, [entity])
    run_load(spark, f"bronze_{entity}", lake.root, lake.database)
    return lake.read(raw(entity))


def bronze_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load user accounts into ``raw_users`` and return the table."""
    return _load_bronze_table(spark, data_dir, "users")


def bronze_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load venues into ``raw_venue`` and return the table."""
    return _load_bronze_table(spark, data_dir, "venue")


def bronze_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event categories into ``raw_category`` and return the table."""
    return _load_bronze_table(spark, data_dir, "category")


def bronze_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load calendar days into ``raw_date`` and return the table."""
    return _load_bronze_table(spark, data_dir, "date")


def bronze_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events into ``raw_event`` and return the table."""
    return _load_bronze_table(spark, data_dir, "event")


def bronze_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticket listings into ``raw_listing`` and return the table."""
    return _load_bronze_table(spark, data_dir, "listing")


def bronze_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticket sales into ``raw_sales`` and return the table."""
    return _load_bronze_table(spark, data_dir, "sales")


def bronze_sales_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ticket sales as Avro and return the table. Works without the spark-avro package."""
    with settings(spark, {BRONZE_FORMAT_SETTING: "avro"}):
        return _load_bronze_table(spark, data_dir, "sales")


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``raw_event`` after appending three batches; only the second has status and notes."""
    lake = Lake.scratch(spark)
    table = raw("event", get_bronze_format(spark))
    for batch in read_extracts(
        spark, data_dir, "ticket_events", "event_extract", "ticket_events"
    ):
        append(lake, table, batch)
    return lake.read(table)


RAW_USERS_SQL = "SELECT * FROM ticket_users"
RAW_VENUE_SQL = "SELECT * FROM venues"
RAW_CATEGORY_SQL = "SELECT * FROM categories"
RAW_DATE_SQL = "SELECT * FROM calendar_days"
RAW_EVENT_SQL = "SELECT * FROM ticket_events"
RAW_LISTING_SQL = "SELECT * FROM listings"
RAW_SALES_SQL = "SELECT * FROM ticket_sales"

EVOLVED_RAW_EVENT_SQL = """
SELECT * FROM ticket_events
UNION ALL BY NAME SELECT * FROM event_extract
UNION ALL BY NAME SELECT * FROM ticket_events
"""
