"""Buyer reports: top buyers, cohort retention and RFM scores."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of, month_start
from turnstile.functions.money import (
    TOTAL_TYPE,
    sum_money_or_zero,
    sale_amount,
    sum_or_zero,
)
from turnstile.functions.text import full_name
from turnstile.operators.quantiles import exact_quantiles
from turnstile.reports.common import filter_paid_purchases
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extract, read_extracts

_QUINTILES = {f"fifth_{i}": Fraction(i, 5) for i in range(1, 5)}


def biggest_buyers(sales: DataFrame, users: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` buyers by tickets bought net of refunds, looking up only their names."""
    sort_cols = [F.desc("tickets"), "buyerid"]
    top_totals = (
        sales.where(F.col("buyerid").isNotNull())
        .groupBy("buyerid")
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("qtysold").alias("tickets"),
            sum_money_or_zero(sale_amount()).alias("spent"),
        )
        .orderBy(*sort_cols)
        .limit(top)
    )
    # The unpartitioned window is safe because its input has at most ``top`` rows.
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    ranked = materialize(top_totals.withColumn("buyer_rank", rank))
    buyer_names = (
        users.withColumnRenamed("userid", "buyerid")
        .join(ranked, "buyerid", "left_semi")
        .groupBy("buyerid")
        .agg(F.min(full_name()).alias("buyer"))
    )
    return (
        ranked.join(buyer_names, "buyerid", "left")
        .select("buyer_rank", "buyerid", "buyer", "orders", "tickets", "spent")
        .orderBy("buyer_rank")
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by month of first purchase."""
    active_months = (
        sales.dropna(subset=["buyerid", "saletime"])
        .where(F.col("qtysold") > 0)
        .groupBy("buyerid")
        # The set is bounded at one date per calendar month, regardless of purchase volume.
        .agg(F.collect_set(month_start("saletime")).alias("months"))
        .select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
    )
    months_since = (F.year("month") - F.year("cohort_month")) * 12
    months_since += F.month("month") - F.month("cohort_month")
    buyer_counts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).count()
    cohort_size = F.max("count").over(Window.partitionBy("cohort_month"))
    return buyer_counts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        F.col("count").alias("active_buyers"),
        (F.col("count") / cohort_size).alias("retention"),
    )


def compute_buyer_rfm(sales: DataFrame) -> DataFrame:
    """Compute each buyer's RFM metrics: ``last_purchase``, ``orders`` and ``spent``."""
    return (
        filter_paid_purchases(sales)
        .where(F.col("buyerid").isNotNull())
        .groupBy("buyerid")
        .agg(
            F.max(date_of("saletime")).alias("last_purchase"),
            F.count("*").alias("orders"),
            sum_money_or_zero(sale_amount()).alias("spent"),
        )
    )


def value_scores(sales: DataFrame) -> DataFrame:
    """Score each buyer by quintile (1 to 5) for recency, frequency and spending.

    Four exact quintile boundaries are computed per metric to avoid a global ranking of buyers.
    A score is one plus the number of boundaries exceeded, so ties get the same score.
    """
    rfm = materialize(compute_buyer_rfm(sales))
    metrics = {
        "recency_score": F.unix_date("last_purchase"),
        "frequency_score": F.col("orders"),
        "spending_score": F.col("spent"),
    }
    values = rfm.select(
        *[value.cast(TOTAL_TYPE).alias(name) for name, value in metrics.items()]
    )
    unpivoted = values.unpivot([], list(metrics), "score", "value")
    quantiles = exact_quantiles(unpivoted, ["score"], "value", _QUINTILES)
    boundaries = {
        row.score: [row[q] for q in _QUINTILES] for row in quantiles.collect()
    }
    return rfm.withColumns(
        {
            name: sum(
                ((value > bound).cast("int") for bound in boundaries.get(name, ())),
                F.lit(1),
            )
            for name, value in metrics.items()
        }
    )


def top_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``biggest_buyers`` on the extracts in ``data_dir``."""
    return biggest_buyers(
        *read_extracts(spark, data_dir, "ticket_sales", "ticket_users")
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``cohort_retention`` on the extracts in ``data_dir``."""
    return cohort_retention(read_extract(spark, data_dir, "ticket_sales"))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``value_scores`` on the extracts in ``data_dir``."""
    return value_scores(read_extract(spark, data_dir, "ticket_sales"))


TOP_BUYERS_SQL = """
WITH totals AS (
    SELECT buyerid, count(*) AS orders, coalesce(sum(qtysold), 0)::BIGINT AS tickets,
           coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS spent
    FROM ticket_sales WHERE buyerid IS NOT NULL GROUP BY buyerid
)
SELECT (row_number() OVER (ORDER BY tickets DESC, buyerid))::INT AS buyer_rank, buyerid,
       (SELECT min(firstname || ' ' || lastname) FROM ticket_users WHERE userid = buyerid) AS buyer,
       orders, tickets, spent
FROM totals QUALIFY buyer_rank <= 100
"""

COHORT_RETENTION_SQL = """
WITH purchases AS (
    SELECT buyerid, saletime,
           date_trunc('month', min(saletime) OVER (PARTITION BY buyerid))::DATE AS cohort_month
    FROM ticket_sales WHERE buyerid IS NOT NULL AND saletime IS NOT NULL AND qtysold > 0
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyerid) AS cohort_size FROM purchases GROUP BY 1
)
SELECT cohort_month, date_diff('month', cohort_month, saletime::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT buyerid) AS active_buyers,
       active_buyers / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_month) GROUP BY 1, 2, 3
"""

RFM_SCORES_SQL = """
WITH buyers AS (
    SELECT buyerid, max(saletime)::DATE AS last_purchase, count(*) AS orders,
           sum(pricepaid * qtysold)::DECIMAL(26, 2) AS spent
    FROM ticket_sales
    WHERE buyerid IS NOT NULL AND saletime IS NOT NULL AND qtysold > 0 AND pricepaid > 0
    GROUP BY buyerid
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS spending_score
FROM buyers
"""
