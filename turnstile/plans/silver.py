"""Build each silver table in a scratch lake from a directory of extracts and read it back."""

from pyspark.sql import DataFrame, SparkSession

from turnstile.lake.tables import refined
from turnstile.plans.loads import create_lake_with_sources, run_load


def _build_silver_table(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    lake = create_lake_with_sources(spark, data_dir, [entity])
    for layer in ("bronze", "silver"):
        run_load(spark, f"{layer}_{entity}", lake.root, lake.database)
    return lake.read(refined(entity))


def silver_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user accounts as stored in ``refined_users``."""
    return _build_silver_table(spark, data_dir, "users")


def silver_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venues as stored in ``refined_venue``."""
    return _build_silver_table(spark, data_dir, "venue")


def silver_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event categories as stored in ``refined_category``."""
    return _build_silver_table(spark, data_dir, "category")


def silver_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar days as stored in ``refined_date``, including the month number."""
    return _build_silver_table(spark, data_dir, "date")


def silver_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events as stored in ``refined_event``."""
    return _build_silver_table(spark, data_dir, "event")


def silver_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket listings as stored in ``refined_listing``, without ``totalprice``."""
    return _build_silver_table(spark, data_dir, "listing")


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket sales as stored in ``refined_sales``."""
    return _build_silver_table(spark, data_dir, "sales")


REFINED_USERS_SQL = "SELECT * FROM ticket_users"
REFINED_VENUE_SQL = "SELECT * FROM venues"
REFINED_CATEGORY_SQL = "SELECT * FROM categories"
REFINED_EVENT_SQL = "SELECT * FROM ticket_events"
REFINED_SALES_SQL = "SELECT * FROM ticket_sales"
REFINED_LISTING_SQL = "SELECT * EXCLUDE (totalprice) FROM listings"

REFINED_DATE_SQL = """
WITH months AS (
    SELECT n::INT AS month_int, upper(strftime(make_date(2000, n, 1), '%b')) AS month
    FROM range(1, 13) AS numbers(n)
)
SELECT calendar_days.*, month_int FROM calendar_days LEFT JOIN months USING (month)
"""
