"""Revenue reports: daily trend, monthly seller statements and commission rates."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of, month_start
from turnstile.functions.money import (
    TOTAL_TYPE,
    commission_percent,
    sum_money_or_zero,
    sale_amount,
    sum_or_zero,
)
from turnstile.plans.enrich import SALE_AMOUNTS_SQL
from turnstile.sources.extracts import read_extract


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute daily revenue from the first sale to the last, with rolling 7-day and YTD totals.

    Each daily total is exploded to the seven dates whose trailing week includes it, which avoids
    an unpartitioned window. The rollup's grand total row covers the full date range, so it fills
    in the dates without sales.
    """
    daily_totals = (
        sales.where(F.col("saletime").isNotNull())
        .groupBy(date_of("saletime").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum(sale_amount()).alias("amount"))
        .rollup("day")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("amount").alias("amount"),
            F.sequence(F.min("day"), F.max("day")).alias("span"),
        )
    )
    is_grand_total = F.col("day").isNull()
    is_same_day = F.col("day") == F.col("sale_date")
    target_dates = F.when(is_grand_total, F.col("span")).otherwise(
        F.sequence("day", F.date_add("day", 6))
    )
    ytd_window = Window.partitionBy(F.year("sale_date")).orderBy("sale_date")
    return (
        daily_totals.select(
            "day", "orders", "amount", F.explode(target_dates).alias("sale_date")
        )
        .groupBy("sale_date")
        .agg(
            F.bool_or(is_grand_total).alias("in_series"),
            sum_or_zero(F.when(is_same_day, F.col("orders"))).alias("orders"),
            sum_money_or_zero(F.when(is_same_day, F.col("amount"))).alias("sum_sales"),
            sum_money_or_zero(F.when(~is_grand_total, F.col("amount"))).alias(
                "sales_7_days"
            ),
        )
        .where("in_series")
        .drop("in_series")
        .withColumn(
            "sales_year_to_date", F.sum("sum_sales").over(ytd_window).cast(TOTAL_TYPE)
        )
    )


def seller_statements(sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date payouts per seller, after dropping exact duplicate sales."""
    monthly_totals = (
        sales.dropna(subset=["sellerid", "saletime"])
        .distinct()
        .groupBy("sellerid", month_start("saletime").alias("month_start"))
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero("qtysold").alias("tickets"),
            sum_money_or_zero(sale_amount()).alias("gross"),
            sum_money_or_zero("commission").alias("commission"),
        )
    )
    payout = F.col("gross") - F.col("commission")
    ytd_window = Window.partitionBy("sellerid", F.year("month_start")).orderBy(
        "month_start"
    )
    return monthly_totals.withColumns(
        {
            "payout": payout.cast(TOTAL_TYPE),
            "payout_year_to_date": F.sum(payout).over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def commission_rates(sales: DataFrame) -> DataFrame:
    """Return each sale's exact commission rate and its rate using two-decimal-place division.

    This shows which differences to expect after migrating from an engine that divides that way.
    """
    return sales.select(
        "salesid",
        sale_amount().alias("sale_amount"),
        commission_percent().alias("commission_prcnt"),
        commission_percent(ratio_places=2).alias("commission_prcnt_compat"),
    )


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``daily_revenue`` on the extracts in ``data_dir``."""
    return daily_revenue(read_extract(spark, data_dir, "ticket_sales"))


def seller_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``seller_statements`` on the extracts in ``data_dir``."""
    return seller_statements(read_extract(spark, data_dir, "ticket_sales"))


def commission_percent_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``commission_rates`` on the extracts in ``data_dir``."""
    return commission_rates(read_extract(spark, data_dir, "ticket_sales"))


DAILY_REVENUE_SQL = """
WITH series AS (
    SELECT unnest(generate_series(min(saletime)::DATE, max(saletime)::DATE, INTERVAL 1 DAY))::DATE
        AS sale_date
    FROM ticket_sales
), days AS (
    SELECT sale_date, count(saletime) AS orders,
           coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS sum_sales
    FROM series LEFT JOIN ticket_sales ON saletime::DATE = sale_date GROUP BY sale_date
)
SELECT *,
       (sum(sum_sales) OVER (ORDER BY sale_date ROWS 6 PRECEDING))::DECIMAL(26, 2) AS sales_7_days,
       (sum(sum_sales) OVER (PARTITION BY year(sale_date) ORDER BY sale_date))::DECIMAL(26, 2)
           AS sales_year_to_date
FROM days
"""

SELLER_STATEMENTS_SQL = """
WITH months AS (
    SELECT sellerid, date_trunc('month', saletime)::DATE AS month_start, count(*) AS orders,
           coalesce(sum(qtysold), 0)::BIGINT AS tickets,
           coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS gross,
           coalesce(sum(commission), 0)::DECIMAL(26, 2) AS commission
    FROM (SELECT DISTINCT * FROM ticket_sales)
    WHERE sellerid IS NOT NULL AND saletime IS NOT NULL GROUP BY 1, 2
)
SELECT *, (gross - commission)::DECIMAL(26, 2) AS payout,
       (sum(gross - commission) OVER (PARTITION BY sellerid, year(month_start)
                                      ORDER BY month_start))::DECIMAL(26, 2) AS payout_year_to_date
FROM months
"""

COMMISSION_RATES_SQL = f"""
SELECT salesid, sale_amount, commission_prcnt,
       (sign(fee) * sign(cents) * ((200 * abs(fee) + abs(cents)) // (2 * abs(cents))))
           ::DECIMAL(15, 2) AS commission_prcnt_compat
FROM ({SALE_AMOUNTS_SQL})
"""
