"""Detect data quality issues in the events table that distort show and venue reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_money_or_zero, sale_amount, sum_or_zero
from turnstile.functions.text import ascii_lower
from turnstile.operators.copies import deduplicate_by_key
from turnstile.operators.joins import lookup
from turnstile.operators.ordered import OrderedGroups
from turnstile.reports.common import DEDUPLICATED_EVENTS_SQL, deduplicate_events
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extract, read_extracts


def name_variants(events: DataFrame, sales: DataFrame) -> DataFrame:
    """Find show names that differ from the canonical name only in ASCII case or whitespace.

    Reports match names exactly, so each variant's performances and revenue are split from the
    show's totals. The canonical name (``usual_name``) is the spelling with the most performances,
    with ties going to the name that sorts first.
    """
    sales_by_event = sales.groupBy("eventid").agg(
        F.count("*").alias("orders"), F.sum(sale_amount()).alias("amount")
    )
    name_stats = materialize(
        deduplicate_events(events, "eventname")
        .dropna()
        .join(sales_by_event, "eventid", "left")
        .groupBy("eventname")
        .agg(
            F.count("*").alias("performances"),
            sum_or_zero("orders").alias("orders"),
            sum_money_or_zero("amount").alias("sum_sales"),
        )
        .withColumn(
            "show",
            ascii_lower(F.trim(F.regexp_replace("eventname", r"[ \t\r\n]+", " "))),
        )
    )
    canonical_names = name_stats.groupBy("show").agg(
        F.min_by("eventname", F.struct(-F.col("performances"), "eventname")).alias(
            "usual_name"
        )
    )
    return (
        lookup(name_stats, canonical_names, "show", "inner")
        .where(F.col("eventname") != F.col("usual_name"))
        .select("eventname", "usual_name", "performances", "orders", "sum_sales")
    )


def schedule_clashes(
    events: DataFrame, min_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find events that start less than ``min_gap`` after the previous event at the same venue.

    These are usually duplicates entered under different ids, which understate venue occupancy.
    Each event is compared only with the previous one, so n conflicting events yield n - 1 rows.
    """
    schedule = deduplicate_by_key(
        events.select("eventid", "venueid", "starttime").dropna(), "eventid"
    )
    return (
        OrderedGroups.of(materialize(schedule), ["venueid"], ["starttime", "eventid"])
        .with_previous("previous", F.struct("eventid", "starttime"))
        .rows()
        .where(F.col("starttime") < F.col("previous.starttime") + min_gap)
        .select(
            *schedule.columns,
            F.col("previous.eventid").alias("previous_eventid"),
            F.col("previous.starttime").alias("previous_starttime"),
        )
    )


def show_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``name_variants`` on the extracts in ``data_dir``."""
    return name_variants(
        *read_extracts(spark, data_dir, "ticket_events", "ticket_sales")
    )


def venue_schedule_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``schedule_clashes`` on the extracts in ``data_dir``."""
    return schedule_clashes(read_extract(spark, data_dir, "ticket_events"))


NAME_VARIANTS_SQL = rf"""
WITH spellings AS (
    SELECT eventname, count(DISTINCT eventid) AS performances, count(salesid) AS orders,
           coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS sum_sales,
           translate(eventname, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS lowered
    FROM ({DEDUPLICATED_EVENTS_SQL}) LEFT JOIN ticket_sales USING (eventid)
    WHERE eventname IS NOT NULL GROUP BY eventname
)
SELECT eventname,
       first(eventname) OVER (PARTITION BY regexp_extract_all(lowered, '[^ \t\r\n]+')
                              ORDER BY performances DESC, eventname) AS usual_name,
       performances, orders, sum_sales
FROM spellings QUALIFY eventname <> usual_name
"""

SCHEDULE_CLASHES_SQL = """
SELECT *, lag(eventid) OVER programme AS previous_eventid,
       lag(starttime) OVER programme AS previous_starttime
FROM (SELECT DISTINCT ON (eventid) eventid, venueid, starttime FROM ticket_events
      WHERE venueid IS NOT NULL AND starttime IS NOT NULL ORDER BY ALL)
WINDOW programme AS (PARTITION BY venueid ORDER BY starttime, eventid)
QUALIFY starttime - previous_starttime < INTERVAL 2 HOUR
"""
