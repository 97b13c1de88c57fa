"""Forecast daily orders per category several weeks ahead.

Orders depend on the event schedule, which is known in advance, and the day of the week. The model
learns the distribution of orders by lead time and by weekday, and combines the two into a daily
demand index per category (the ``pull`` column). A category's forecast is its demand index times
its historical orders per unit of demand, exponentially weighted towards recent days.
"""

import json
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.functions.dates import date_of, days_between
from turnstile.operators.joins import lookup
from turnstile.reports.common import deduplicate_events
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extracts

HALF_LIFE_DAYS = 28
# Demand not explained by the schedule, in performances per day.
_BASELINE_DEMAND = 0.02


def _count_orders_by(history: DataFrame, bucket: Column) -> dict[int, int]:
    """Count orders per weekday or lead week. The calendar bounds the number of rows collected."""
    return dict(
        history.where(bucket >= 0).groupBy(bucket).agg(F.sum("orders")).collect()
    )


def _weekday_share(history: DataFrame) -> Column:
    counts = _count_orders_by(history, F.weekday("day"))
    smoothed = [counts.get(weekday, 0) + 1 for weekday in range(7)]
    return F.lit([count / sum(smoothed) for count in smoothed])[F.weekday("day")]


def _estimate_scheduled_demand(events: DataFrame, history: DataFrame) -> DataFrame:
    """Sum upcoming performances by category and day, weighted by their lead week's order share."""
    counts = _count_orders_by(history, F.col("lead_week"))
    total = sum(counts.values())
    distribution = [
        {"lead_week": week, "share": count / total} for week, count in counts.items()
    ]
    lead_shares = F.from_json(
        F.lit(json.dumps(distribution)), "array<struct<lead_week int, share double>>"
    )
    week_end = F.date_sub("start_day", 7 * F.col("lead_week")).alias("week_end")
    return (
        events.groupBy("catid", date_of("starttime").alias("start_day"))
        .agg(F.count("*").alias("performances"))
        .select("*", F.inline(lead_shares))
        .groupBy("catid", week_end)
        .agg(F.sum(F.col("performances") * F.col("share") / 7).alias("pull"))
        .withColumn("day", F.explode(F.sequence(F.date_sub("week_end", 6), "week_end")))
        .drop("week_end")
    )


def forecast_orders(
    sales: DataFrame,
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return forecast and actual orders per category and day, starting at ``cutoff``.

    Each category's level is fitted on the full history, with weights that halve every
    ``half_life_days``.
    """
    last_day = cutoff + timedelta(horizon_days - 1)
    events = deduplicate_events(events, "catid", "starttime")
    lead_week = F.floor(days_between("saletime", "starttime") / 7)
    orders = materialize(
        lookup(sales.where(date_of("saletime") <= last_day), events, "eventid", "inner")
        .groupBy(
            "catid", date_of("saletime").alias("day"), lead_week.alias("lead_week")
        )
        .agg(F.count("*").alias("orders"))
    )
    is_past = F.col("day") < cutoff
    history = orders.where(is_past)
    weekday_share = _weekday_share(history)
    demand = _estimate_scheduled_demand(events, history)
    first_day = history.agg(F.min("day")).first()[0] or cutoff
    days = F.sequence(F.lit(first_day), F.lit(last_day))

    date_spine = history.select("catid").distinct().withColumn("day", F.explode(days))
    totals = (
        orders.unionByName(demand, allowMissingColumns=True)
        .groupBy("catid", "day")
        .agg(F.sum("orders").alias("orders"), F.sum("pull").alias("pull"))
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, risking a huge broadcast.
    daily = date_spine.join(totals.hint("merge"), ["catid", "day"], "left").select(
        "catid",
        "day",
        F.zeroifnull("orders").alias("orders"),
        ((F.zeroifnull("pull") + _BASELINE_DEMAND) * weekday_share).alias("pull"),
    )

    def decayed_sum(col_name: str) -> Column:
        weight = F.pow(0.5, F.datediff(F.lit(cutoff), "day") / half_life_days)
        return F.sum(F.when(is_past, weight * F.col(col_name))).over(
            Window.partitionBy("catid")
        )

    return daily.select(
        "catid",
        F.col("day").alias("forecast_date"),
        F.col("orders").alias("actual_orders"),
        (F.col("pull") * decayed_sum("orders") / decayed_sum("pull")).alias(
            "forecast_orders"
        ),
    ).where(F.col("forecast_date") >= cutoff)


def daily_orders_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 1)
) -> DataFrame:
    """Run ``forecast_orders`` on the extracts in ``data_dir``."""
    return forecast_orders(
        *read_extracts(spark, data_dir, "ticket_sales", "ticket_events"), cutoff
    )
