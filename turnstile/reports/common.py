"""Shared helpers for reports and models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per event with each column's minimum non-null value, to avoid join fan-out."""
    return events.groupBy("eventid").agg(*[F.min(name).alias(name) for name in columns])


def filter_paid_purchases(sales: DataFrame) -> DataFrame:
    """Keep sales with a timestamp and a positive quantity and price (no refunds or free tickets)."""
    is_paid = (F.col("qtysold") > 0) & (F.col("pricepaid") > 0)
    return sales.where(is_paid & F.col("saletime").isNotNull())


DEDUPLICATED_EVENTS_SQL = """
SELECT eventid, min(catid) AS catid, min(venueid) AS venueid, min(eventname) AS eventname,
       min(starttime) AS starttime
FROM ticket_events GROUP BY eventid
"""
