"""Deduplicate tables by key so that repeated loads and duplicate keys cannot inflate totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sale_amount
from turnstile.functions.text import full_name
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table, applied_changes, raw, refined
from turnstile.lake.writes import replace
from turnstile.operators.copies import deduplicate_by_key
from turnstile.operators.joins import clear_output_partitioning, lookup
from turnstile.schemas import ENTITIES
from turnstile.scratch import materialize, scratch_scope
from turnstile.sources.extracts import read_extract

DISCARDED_USERS = Table("quarantine", "user_versions")
DEDUPLICATED_SALES = Table("gold", "sales_deduplicated")
DEDUPLICATED_SALES_INPUTS = ("sales", "users", "event", "category", "date")


@scratch_scope()
def deduplicate_users(lake: Lake) -> None:
    """Overwrite ``refined_users`` with one row per bronze user and quarantine discarded versions.

    Inserts, updates and deletes already applied from a change log are preserved.
    """
    bronze_users = lake.read(raw("users"))
    silver_table = refined("users")
    current_users = deduplicated = materialize(
        deduplicate_by_key(bronze_users, "userid")
    )
    if lake.exists(ledger := applied_changes("users")):
        changed_ids = lake.read(ledger).select("userid").distinct()
        current_users = lookup(
            deduplicated, changed_ids, "userid", "left_anti"
        ).unionByName(
            lookup(lake.read(silver_table), changed_ids, "userid", "left_semi"),
            allowMissingColumns=True,
        )
    replace(lake, silver_table, current_users)
    row_struct = F.struct(*bronze_users.columns)
    retained = deduplicated.select("userid", row_struct.alias("_kept"))
    discarded = lookup(bronze_users, retained, "userid", "inner").where(
        row_struct != F.col("_kept")
    )
    replace(
        lake,
        DISCARDED_USERS,
        clear_output_partitioning(discarded).drop("_kept").distinct(),
    )


def deduplicate_and_enrich_sales(
    sales: DataFrame,
    users: DataFrame,
    events: DataFrame,
    categories: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Deduplicate each input by key, then join sales to their dimensions."""
    user_names = deduplicate_by_key(users, "userid").select("userid", full_name())
    event_details = lookup(
        deduplicate_by_key(events, "eventid"),
        deduplicate_by_key(categories, "catid"),
        "catid",
    )
    enriched = lookup(
        deduplicate_by_key(sales, "salesid"),
        deduplicate_by_key(calendar, "dateid"),
        "dateid",
    )
    enriched = lookup(
        enriched,
        event_details.select("eventid", "eventname", "catgroup", "catname"),
        "eventid",
    )
    enriched = lookup(enriched, user_names.toDF("sellerid", "seller"), "sellerid")
    enriched = lookup(enriched, user_names.toDF("buyerid", "buyer"), "buyerid")
    return enriched.select(
        "salesid",
        "caldate",
        "qtysold",
        sale_amount().alias("sale_amount"),
        "commission",
        "eventname",
        "seller",
        "buyer",
        "catgroup",
        "catname",
    )


def build_deduplicated_sales(lake: Lake) -> None:
    """Build ``agg_sales_deduplicated`` from silver, overwriting any existing table."""
    inputs = [lake.read(refined(entity)) for entity in DEDUPLICATED_SALES_INPUTS]
    replace(lake, DEDUPLICATED_SALES, deduplicate_and_enrich_sales(*inputs))


def gold_sales_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``agg_sales_deduplicated``, built in a scratch lake from a directory of extracts."""
    lake = Lake.scratch(spark)
    inputs = [
        read_extract(spark, data_dir, ENTITIES[entity])
        for entity in DEDUPLICATED_SALES_INPUTS
    ]
    replace(lake, DEDUPLICATED_SALES, deduplicate_and_enrich_sales(*inputs))
    return lake.read(DEDUPLICATED_SALES)


DEDUPLICATED_SALES_SQL = """
WITH people AS (
    SELECT userid, firstname || ' ' || lastname AS name
    FROM (SELECT DISTINCT ON (userid) * FROM ticket_users ORDER BY ALL NULLS LAST)
)
SELECT salesid, caldate, qtysold, (pricepaid * qtysold)::DECIMAL(15, 2) AS sale_amount, commission,
       eventname, seller, buyer, catgroup, catname
FROM (SELECT DISTINCT ON (salesid) * FROM ticket_sales ORDER BY ALL NULLS LAST)
LEFT JOIN (SELECT DISTINCT ON (dateid) * FROM calendar_days ORDER BY ALL NULLS LAST) USING (dateid)
LEFT JOIN (SELECT DISTINCT ON (eventid) * FROM ticket_events ORDER BY ALL NULLS LAST)
    USING (eventid)
LEFT JOIN (SELECT DISTINCT ON (catid) * FROM categories ORDER BY ALL NULLS LAST) USING (catid)
LEFT JOIN people AS sellers(sellerid, seller) USING (sellerid)
LEFT JOIN people AS buyers(buyerid, buyer) USING (buyerid)
"""
