"""Category reports on the gold layer: totals, best-selling shows and growth.

Empty category names are treated as null, so both gold tables give the same results.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import month_start
from turnstile.functions.money import sum_money, sum_money_or_zero, sum_or_zero
from turnstile.functions.text import empty_as_null
from turnstile.operators.subtotals import group_by_grain
from turnstile.plans.enrich import WIDE_SALES_SQL
from turnstile.plans.gold import gold_sales_by_category

CATEGORY_COLUMNS = ["catgroup", "catname"]


def _category_columns() -> list[Column]:
    return [empty_as_null(name).alias(name) for name in CATEGORY_COLUMNS]


def category_totals(gold: DataFrame) -> DataFrame:
    """Roll up orders, tickets, revenue and commission by ``category``, ``group`` and ``total``."""
    category_sales = gold.groupBy(*_category_columns()).agg(
        F.count("*").alias("orders"),
        *[F.sum(name).alias(name) for name in ("qtysold", "sale_amount", "commission")],
    )
    return group_by_grain(
        category_sales, CATEGORY_COLUMNS, ["total", "group", "category"]
    ).agg(
        sum_or_zero("orders").alias("order_volume"),
        F.sum("qtysold").alias("tickets"),
        sum_money("sale_amount").alias("sum_sales"),
        sum_money("commission").alias("sum_commission"),
    )


def best_selling_shows(gold: DataFrame, top: int = 10) -> DataFrame:
    """Return each category's ``top`` shows by revenue. Each task emits only its local top N."""
    show_totals = (
        gold.dropna(subset=["eventname", "sale_amount"])
        .groupBy(*_category_columns(), "eventname")
        .agg(
            sum_money("sale_amount").alias("sum_sales"),
            F.sum("qtysold").alias("tickets"),
        )
    )
    rank_window = Window.partitionBy(*CATEGORY_COLUMNS).orderBy(
        F.desc("sum_sales"), "eventname"
    )
    return (
        show_totals.withColumn("sales_rank", F.row_number().over(rank_window))
        .where(F.col("sales_rank") <= top)
        .select(*CATEGORY_COLUMNS, "sales_rank", "eventname", "sum_sales", "tickets")
    )


def group_growth(gold: DataFrame) -> DataFrame:
    """Compare each category group's monthly revenue month over month and year over year."""
    monthly_sales = (
        gold.where(F.col("caldate").isNotNull())
        .groupBy(
            empty_as_null("catgroup").alias("catgroup"),
            month_start("caldate").alias("month_start"),
        )
        .agg(sum_money_or_zero("sale_amount").alias("sum_sales"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("catgroup").orderBy(month_index)

    def lag_sales(months_back: int) -> Column:
        return F.max("sum_sales").over(
            month_window.rangeBetween(-months_back, -months_back)
        )

    def ratio_to(prior_sales: Column) -> Column:
        return F.try_divide(
            F.col("sum_sales").cast("double"), prior_sales.cast("double")
        )

    return monthly_sales.withColumns(
        {
            "prior_month_sales": lag_sales(1),
            "prior_year_sales": lag_sales(12),
            "month_ratio": ratio_to(lag_sales(1)),
            "year_ratio": ratio_to(lag_sales(12)),
        }
    )


def category_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``category_totals`` on the gold table of a scratch lake built from ``data_dir``."""
    return category_totals(gold_sales_by_category(spark, data_dir))


def top_shows_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``best_selling_shows`` on the gold table of a scratch lake built from ``data_dir``."""
    return best_selling_shows(gold_sales_by_category(spark, data_dir))


def category_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``group_growth`` on the gold table of a scratch lake built from ``data_dir``."""
    return group_growth(gold_sales_by_category(spark, data_dir))


_GOLD_SQL = f"""
SELECT * REPLACE (nullif(catgroup, '') AS catgroup, nullif(catname, '') AS catname)
FROM ({WIDE_SALES_SQL})
"""

CATEGORY_TOTALS_SQL = f"""
SELECT CASE grouping(catgroup, catname) WHEN 0 THEN 'category' WHEN 1 THEN 'group'
       ELSE 'total' END AS grain, catgroup, catname, count(*) AS order_volume,
       sum(qtysold)::BIGINT AS tickets, sum(sale_amount)::DECIMAL(26, 2) AS sum_sales,
       sum(commission)::DECIMAL(26, 2) AS sum_commission
FROM ({_GOLD_SQL}) GROUP BY ROLLUP (catgroup, catname)
"""

BEST_SELLING_SHOWS_SQL = f"""
SELECT catgroup, catname,
       (row_number() OVER (PARTITION BY catgroup, catname
                           ORDER BY sum(sale_amount) DESC, eventname))::INT AS sales_rank,
       eventname, sum(sale_amount)::DECIMAL(26, 2) AS sum_sales, sum(qtysold)::BIGINT AS tickets
FROM ({_GOLD_SQL}) WHERE eventname IS NOT NULL AND sale_amount IS NOT NULL
GROUP BY catgroup, catname, eventname QUALIFY sales_rank <= 10
"""

GROUP_GROWTH_SQL = f"""
WITH months AS (
    SELECT catgroup, date_trunc('month', caldate)::DATE AS month_start,
           coalesce(sum(sale_amount), 0)::DECIMAL(26, 2) AS sum_sales
    FROM ({_GOLD_SQL}) WHERE caldate IS NOT NULL GROUP BY ALL
)
SELECT this.*, m.sum_sales AS prior_month_sales, y.sum_sales AS prior_year_sales,
       this.sum_sales / nullif(m.sum_sales, 0) AS month_ratio,
       this.sum_sales / nullif(y.sum_sales, 0) AS year_ratio
FROM months AS this
LEFT JOIN months AS m ON m.catgroup IS NOT DISTINCT FROM this.catgroup
    AND m.month_start + INTERVAL 1 MONTH = this.month_start
LEFT JOIN months AS y ON y.catgroup IS NOT DISTINCT FROM this.catgroup
    AND y.month_start + INTERVAL 12 MONTH = this.month_start
"""
