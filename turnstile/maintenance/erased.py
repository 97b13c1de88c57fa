"""Suppression list of erased users, which prevents their PII from being re-ingested.

Change logs and sources still hold the data after an erasure, so jobs that load account details
from them into an existing lake exclude these users. Erasure of an id is permanent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import append
from turnstile.operators.joins import clear_output_partitioning, lookup

ERASED_USERS = Table("control", "erased_users")


def exclude_erased_users(lake: Lake, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``userid`` has been erased."""
    if not lake.exists(ERASED_USERS):
        return df
    lake.refresh(ERASED_USERS)
    remaining = lookup(df, lake.read(ERASED_USERS), "userid", "left_anti")
    return clear_output_partitioning(remaining).select(*df.columns)


def record_erased_users(lake: Lake, userids: DataFrame) -> None:
    """Record ``userids``, which must be distinct, with the timestamp of their first erasure."""
    newly_erased = exclude_erased_users(lake, userids)
    append(
        lake, ERASED_USERS, newly_erased.withColumn("erased_at", F.current_timestamp())
    )
