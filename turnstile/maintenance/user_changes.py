"""Merge CDC batches, which may arrive in any order, into the silver users table."""

from pyspark.sql import DataFrame, SparkSession

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table, refined
from turnstile.lake.writes import replace
from turnstile.maintenance.erased import exclude_erased_users
from turnstile.maintenance.ledger import get_pending_changes, record_applied_changes
from turnstile.operators.changes import apply_changes
from turnstile.plans.loads import create_lake_with_silver
from turnstile.scratch import scratch_scope
from turnstile.sources.extracts import read_extract

USERS = refined("users")
UNKNOWN_USER_CHANGES = Table("quarantine", "user_changes")


@scratch_scope()
def merge_user_changes(lake: Lake, log: DataFrame) -> None:
    """Apply a batch of changes to ``refined_users``, ignoring changes for erased users."""
    pending_changes = get_pending_changes(
        lake, "users", exclude_erased_users(lake, log), UNKNOWN_USER_CHANGES
    )
    if not pending_changes.isEmpty():
        replace(lake, USERS, apply_changes(lake.read(USERS), pending_changes, "userid"))
        record_applied_changes(lake, "users", pending_changes)


def users_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log in ``data_dir`` into a scratch lake and return ``refined_users``."""
    lake = create_lake_with_silver(spark, data_dir, ["users"])
    merge_user_changes(lake, read_extract(spark, data_dir, "user_changes"))
    return lake.read(USERS)


MERGED_USERS_SQL = """
WITH deciding AS (
    SELECT * FROM user_changes WHERE changetype IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY userid ORDER BY changetime DESC, changeid DESC) = 1
)
SELECT * FROM main.ticket_users ANTI JOIN deciding USING (userid)
UNION ALL
SELECT * EXCLUDE (changeid, changetype, changetime) FROM deciding WHERE changetype <> 'D'
"""
