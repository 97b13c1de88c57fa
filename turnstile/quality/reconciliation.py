"""Post-run reconciliation of each layer's totals against the source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_money, sale_amount
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import GOLD_TABLES, raw, refined
from turnstile.plans.enrich import GOLD_ENTITIES, WIDE_SALES_SQL
from turnstile.plans.full_run import build_lake_with_all_layers
from turnstile.session import union_all
from turnstile.sources.registry import SOURCE_PREFIX, read_source, get_source_entry


def reconcile_layers(lake: Lake) -> DataFrame:
    """Compare each sales table's row count, tickets, revenue and commission with the source.

    Bronze and silver should match the source. Gold exceeds it if dimensions have duplicate keys.
    """
    source_entry = get_source_entry(lake, "sales")
    source_name = source_entry.removeprefix(SOURCE_PREFIX)
    layers = {source_name: read_source(lake, source_entry)}
    layers |= {
        t.name: lake.read(t) for t in (raw("sales"), refined("sales"), *GOLD_TABLES)
    }
    totals = F.struct(
        F.count("*").alias("row_count"),
        F.sum("qtysold").alias("tickets"),
        sum_money(sale_amount()).alias("sum_sales"),
        sum_money("commission").alias("sum_commission"),
    )
    layer_totals = union_all(
        df.agg(F.lit(name).alias("table_name"), totals.alias("totals"))
        for name, df in layers.items()
    )
    combined_totals = layer_totals.agg(
        F.collect_list(F.struct("table_name", "totals")).alias("five_layers"),
        F.max(F.when(F.col("table_name") == source_name, F.col("totals"))).alias(
            "source"
        ),
    )
    return combined_totals.select(F.inline("five_layers"), "source").select(
        "table_name",
        "totals.*",
        (F.col("totals") == F.col("source")).alias("matches_source"),
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``reconcile_layers`` on a scratch lake built from the extracts in ``data_dir``."""
    return reconcile_layers(build_lake_with_all_layers(spark, data_dir, GOLD_ENTITIES))


_TOTALS_SQL = """
count(*) AS row_count, sum(qtysold)::BIGINT AS tickets,
sum(pricepaid * qtysold)::DECIMAL(26, 2) AS sum_sales,
sum(commission)::DECIMAL(26, 2) AS sum_commission
"""

LAYER_TOTALS_SQL = f"""
WITH source AS (SELECT {_TOTALS_SQL} FROM ticket_sales),
     gold AS (SELECT {_TOTALS_SQL} FROM ({WIDE_SALES_SQL}))
SELECT unnest(['ticket_sales', 'raw_sales', 'refined_sales']) AS table_name, *,
       true AS matches_source
FROM source
UNION ALL
SELECT unnest(['agg_sales_by_category', 'agg_sales_by_date']), *,
       EXISTS (FROM gold INTERSECT FROM source)
FROM gold
"""
