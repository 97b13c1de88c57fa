"""Audit sales that are misdated in gold because their date comes from the calendar table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of, month_number, month_start
from turnstile.functions.money import sum_money_or_zero, sale_amount
from turnstile.operators.joins import lookup
from turnstile.sources.extracts import read_extracts


def calendar_faults(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find missing or invalid calendar rows referenced by sales, with the revenue affected.

    Returns one row per ``dateid`` and ``fault``. Sales on a ``missing`` or ``undated`` day are not
    assigned to a month in the monthly report, and a ``repeated`` day duplicates them. A
    ``wrong_year`` or ``wrong_month`` puts them in a partition that their month's report prunes.
    """
    has_date = F.col("caldate").isNotNull()
    date_flags = calendar.groupBy("dateid").agg(
        (F.count("*") > 1).alias("repeated"),
        F.bool_or(~has_date).alias("undated"),
        F.bool_or(has_date & ~F.year("caldate").eqNullSafe(F.col("year"))).alias(
            "wrong_year"
        ),
        F.bool_or(
            has_date & ~F.month("caldate").eqNullSafe(month_number("month"))
        ).alias("wrong_month"),
    )
    fault_conditions = {"missing": F.col("repeated").isNull()}
    fault_conditions |= {name: F.col(name) for name in date_flags.columns[1:]}
    detected_faults = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in fault_conditions.items()]
        )
    )
    return (
        sales.where(F.col("dateid").isNotNull())
        .groupBy("dateid")
        .agg(
            F.count("*").alias("orders"),
            sum_money_or_zero(sale_amount()).alias("sum_sales"),
        )
        .join(date_flags, "dateid", "left")
        .select(
            "dateid", F.explode(detected_faults).alias("fault"), "orders", "sum_sales"
        )
    )


def shifted_bookings(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate revenue earned in one month but booked in another, by sale and booking month.

    A late-arriving sale can have its entry date as its accounting date, which explains why reports
    by ``saletime`` and by ``caldate`` disagree. If a ``dateid`` maps to multiple dates, the
    earliest is used.
    """
    daily_sales = sales.groupBy("dateid", date_of("saletime").alias("sold_on")).agg(
        F.count("*").alias("orders"), F.sum(sale_amount()).alias("amount")
    )
    booking_dates = calendar.groupBy("dateid").agg(F.min("caldate").alias("booked_on"))
    return (
        lookup(daily_sales, booking_dates, "dateid", "inner")
        .groupBy(
            month_start("sold_on").alias("sale_month"),
            month_start("booked_on").alias("booked_month"),
        )
        .agg(
            F.sum("orders").alias("orders"),
            sum_money_or_zero("amount").alias("sum_sales"),
            F.max(F.datediff("booked_on", "sold_on")).alias("longest_delay_days"),
        )
        .where(F.col("sale_month") != F.col("booked_month"))
    )


def calendar_fault_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``calendar_faults`` on the extracts in ``data_dir``."""
    return calendar_faults(
        *read_extracts(spark, data_dir, "ticket_sales", "calendar_days")
    )


def late_booking_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``shifted_bookings`` on the extracts in ``data_dir``."""
    return shifted_bookings(
        *read_extracts(spark, data_dir, "ticket_sales", "calendar_days")
    )


CALENDAR_FAULTS_SQL = """
WITH faults AS (
    SELECT dateid, 'missing' AS fault FROM ticket_sales ANTI JOIN calendar_days USING (dateid)
    UNION SELECT dateid, 'repeated' FROM calendar_days GROUP BY dateid HAVING count(*) > 1
    UNION SELECT dateid, 'undated' FROM calendar_days WHERE caldate IS NULL
    UNION SELECT dateid, 'wrong_year' FROM calendar_days WHERE coalesce(year, 0) <> year(caldate)
    UNION SELECT dateid, 'wrong_month' FROM calendar_days
          WHERE coalesce(month, '') <> upper(strftime(caldate, '%b'))
)
SELECT dateid, fault, count(*) AS orders,
       coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS sum_sales
FROM ticket_sales JOIN faults USING (dateid) GROUP BY dateid, fault
"""

SHIFTED_BOOKINGS_SQL = """
SELECT date_trunc('month', saletime)::DATE AS sale_month,
       date_trunc('month', caldate)::DATE AS booked_month, count(*) AS orders,
       coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS sum_sales,
       max(caldate - saletime::DATE)::INT AS longest_delay_days
FROM ticket_sales
JOIN (SELECT dateid, min(caldate) AS caldate FROM calendar_days GROUP BY dateid) USING (dateid)
WHERE sale_month <> booked_month GROUP BY 1, 2
"""
