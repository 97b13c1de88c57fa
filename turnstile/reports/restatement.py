"""Restatement of past monthly totals due to late-arriving sales, corrections and cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import month_start
from turnstile.functions.money import sum_money_or_zero, sale_amount
from turnstile.maintenance.sale_changes import MERGED_SALES_SQL
from turnstile.operators.changes import get_latest_changes, get_upsert_rows
from turnstile.operators.joins import filter_by_ids
from turnstile.scratch import materialize
from turnstile.session import union_all
from turnstile.sources.extracts import read_extracts


def restated_months(sales: DataFrame, log: DataFrame) -> DataFrame:
    """Return before and after totals for each month whose totals the change log would alter.

    New totals are the old totals minus replaced or deleted rows, plus upserted rows. The full sales
    table is therefore only aggregated; just the rows near a changed ID are joined to the log.
    """
    latest_changes = materialize(get_latest_changes(log, "salesid"))
    superseded = filter_by_ids(sales, latest_changes, "salesid")
    upserts = get_upsert_rows(latest_changes, like=sales)
    weighted_sales = union_all(
        df.withColumns({"before": F.lit(before_weight), "after": F.lit(after_weight)})
        for df, before_weight, after_weight in (
            (sales, 1, 1),
            (superseded, 0, -1),
            (upserts, 0, 1),
        )
    )
    measures = {
        "orders": F.sum,
        "sales": lambda weight: sum_money_or_zero(weight * sale_amount()),
        "commission": lambda weight: sum_money_or_zero(weight * F.col("commission")),
    }
    aggregations = [
        measure(F.col(weight_column)).alias(f"{name}_{weight_column}")
        for name, measure in measures.items()
        for weight_column in ("before", "after")
    ]
    change_flags = [
        F.col(f"{name}_before") != F.col(f"{name}_after") for name in measures
    ]
    monthly_totals = weighted_sales.groupBy(
        month_start("saletime").alias("month_start")
    ).agg(*aggregations)
    return monthly_totals.where(F.greatest(*change_flags))


def monthly_totals_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``restated_months`` on the extracts in ``data_dir``."""
    return restated_months(
        *read_extracts(spark, data_dir, "ticket_sales", "sale_changes")
    )


_MONTHS_SQL = """
SELECT date_trunc('month', saletime)::DATE AS month_start, count(*) AS orders,
       sum(pricepaid * qtysold) AS sales, sum(commission) AS commission
"""

RESTATED_MONTHS_SQL = f"""
SELECT coalesce(b.month_start, a.month_start) AS month_start,
       coalesce(b.orders, 0) AS orders_before, coalesce(a.orders, 0) AS orders_after,
       coalesce(b.sales, 0)::DECIMAL(26, 2) AS sales_before,
       coalesce(a.sales, 0)::DECIMAL(26, 2) AS sales_after,
       coalesce(b.commission, 0)::DECIMAL(26, 2) AS commission_before,
       coalesce(a.commission, 0)::DECIMAL(26, 2) AS commission_after
FROM ({_MONTHS_SQL} FROM ticket_sales GROUP BY 1) AS b
FULL JOIN ({_MONTHS_SQL} FROM ({MERGED_SALES_SQL}) GROUP BY 1) AS a
    ON a.month_start IS NOT DISTINCT FROM b.month_start
WHERE orders_before <> orders_after OR sales_before <> sales_after
   OR commission_before <> commission_after
"""
