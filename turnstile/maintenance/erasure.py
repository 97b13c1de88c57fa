"""Erase the PII of closed accounts from every layer while retaining their sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.inventory import find_stale_folders
from turnstile.lake.tables import (
    GOLD_TABLES,
    SALES_BY_DATE,
    Table,
    increment_table,
    raw,
    refined,
)
from turnstile.lake.writes import with_stored_format, replace
from turnstile.maintenance.addresses import ADDRESS_HISTORY
from turnstile.maintenance.deduplicate import (
    DISCARDED_USERS,
    DEDUPLICATED_SALES,
    build_deduplicated_sales,
)
from turnstile.maintenance.erased import record_erased_users
from turnstile.maintenance.user_changes import UNKNOWN_USER_CHANGES
from turnstile.operators.changes import CHANGE_ORDER, DELETE, get_latest_changes
from turnstile.operators.joins import lookup
from turnstile.plans.enrich import GOLD_ENTITIES, WIDE_SALES_SQL
from turnstile.plans.full_run import build_lake_with_all_layers
from turnstile.plans.gold import refresh_gold
from turnstile.scratch import materialize, scratch_scope
from turnstile.session import map_concurrently
from turnstile.sources.extracts import read_extract

# Maps every table that can contain account details to its user id column.
PII_TABLES = {
    raw("users"): "userid",
    refined("users"): "userid",
    increment_table("users"): "userid",
    ADDRESS_HISTORY: "userid",
    DISCARDED_USERS: "userid",
    UNKNOWN_USER_CHANGES: "userid",
    Table("results", "top_buyers"): "buyerid",
    Table("results", "sales_buyer_state_as_of"): "buyerid",
}


def find_closed_accounts(log: DataFrame) -> DataFrame:
    """Return the user ids whose latest change in the log is a delete."""
    latest_changes = get_latest_changes(
        log.select("userid", "changetype", *CHANGE_ORDER), "userid"
    )
    return latest_changes.where(F.col("changetype") == DELETE).select("userid")


@scratch_scope()
def erase_users(lake: Lake, userids: DataFrame) -> list[str]:
    """Remove the users' PII from all tables, including their names in gold, and record their ids.

    Gold stores names without ids and may lag silver, so only a full rebuild guarantees that every
    name is removed; erase accounts in batches. Rerun the job to complete an interrupted erasure.
    The library does not manage files left by earlier processes, so it returns ``folders_to_purge``.
    """
    erased_ids = materialize(userids.select("userid").distinct())

    def delete_user_rows(table: Table) -> None:
        key, df = PII_TABLES[table], lake.read(table)
        remaining = lookup(df, erased_ids.toDF(key), key, "left_anti").select(
            *df.columns
        )
        replace(lake, with_stored_format(lake, table), remaining)

    map_concurrently(lake.spark, delete_user_rows, filter(lake.exists, PII_TABLES))
    refresh_gold(lake)
    if lake.exists(DEDUPLICATED_SALES):
        build_deduplicated_sales(lake)
    record_erased_users(lake, erased_ids)
    return folders_to_purge(lake)


def folders_to_purge(lake: Lake) -> list[str]:
    """Return stale folders that may still contain PII. Erasure is complete once none remain."""
    tables = (*PII_TABLES, *GOLD_TABLES, DEDUPLICATED_SALES)
    path_prefixes = tuple(f"{lake.folder(table)}/" for table in tables)
    return [
        folder
        for folder in find_stale_folders(lake)
        if folder.startswith(path_prefixes)
    ]


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase closed accounts in a scratch lake, then count rows and remaining names per month."""
    lake = build_lake_with_all_layers(spark, data_dir, GOLD_ENTITIES)
    erase_users(
        lake, find_closed_accounts(read_extract(spark, data_dir, "user_changes"))
    )
    return (
        lake.read(SALES_BY_DATE)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("row_count"),
            F.count("seller").alias("named_sellers"),
            F.count("buyer").alias("named_buyers"),
        )
    )


NAMES_AFTER_ERASURE_SQL = f"""
WITH closed AS (
    SELECT userid FROM user_changes WHERE changetype IN ('I', 'U', 'D')
    GROUP BY userid HAVING last(changetype ORDER BY changetime, changeid) = 'D'
), ticket_users AS (SELECT * FROM main.ticket_users ANTI JOIN closed USING (userid))
SELECT year, nullif(month, '') AS month, count(*) AS row_count,
       count(seller) AS named_sellers, count(buyer) AS named_buyers
FROM ({WIDE_SALES_SQL}) GROUP BY 1, 2
"""
