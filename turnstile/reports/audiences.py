"""Audience reports: venue occupancy, sales flows between states and audience overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import TOTAL_TYPE, sum_money_or_zero, sale_amount
from turnstile.functions.text import ascii_upper, empty_as_null
from turnstile.operators.joins import lookup
from turnstile.operators.overlap import find_overlapping_sets
from turnstile.reports.common import DEDUPLICATED_EVENTS_SQL, deduplicate_events
from turnstile.scratch import materialize
from turnstile.sources.extracts import read_extracts


def occupancy(venues: DataFrame, events: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute each venue's event count, revenue and share of seats sold on the marketplace."""
    event_totals = sales.groupBy("eventid").agg(
        F.sum("qtysold").alias("tickets"), F.sum(sale_amount()).alias("amount")
    )
    venue_totals = (
        deduplicate_events(events, "venueid")
        .join(event_totals, "eventid", "left")
        .groupBy("venueid")
        .agg(
            F.count("*").alias("events"),
            *[F.sum(c).alias(c) for c in ("tickets", "amount")],
        )
    )
    seats = F.when(F.col("venueseats") > 0, F.col("venueseats"))
    return (
        venues.groupBy("venueid")
        .agg(F.max(seats).alias("seats"))
        .join(venue_totals, "venueid", "left")
        .select(
            "venueid",
            "seats",
            F.zeroifnull("events").alias("event_count"),
            F.zeroifnull("tickets").alias("tickets"),
            F.zeroifnull("amount").cast(TOTAL_TYPE).alias("sum_sales"),
            (F.zeroifnull("tickets") / (F.col("events") * F.col("seats"))).alias(
                "occupancy"
            ),
        )
    )


def _states(df: DataFrame, key_col: str, state_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(F.min(empty_as_null(ascii_upper(F.trim(state_col)))))


def state_flows(
    sales: DataFrame, users: DataFrame, events: DataFrame, venues: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct buyers and revenue by buyer state and venue state."""
    venue_states = _states(venues, "venueid", "venuestate").toDF(
        "venueid", "venue_state"
    )
    buyer_states = _states(users, "userid", "userstate").toDF("buyerid", "buyer_state")
    event_states = lookup(
        deduplicate_events(events, "venueid"), venue_states, "venueid"
    )
    buyer_totals_by_venue_state = (
        lookup(sales, event_states, "eventid")
        .groupBy("buyerid", "venue_state")
        .agg(F.count("*").alias("orders"), F.sum(sale_amount()).alias("amount"))
    )
    return (
        lookup(buyer_totals_by_venue_state, buyer_states, "buyerid")
        .groupBy("buyer_state", "venue_state")
        .agg(
            F.sum("orders").alias("orders"),
            F.count("buyerid").alias("buyers"),
            sum_money_or_zero("amount").alias("sum_sales"),
        )
    )


def shared_audiences(
    sales: DataFrame, events: DataFrame, min_shared: int = 5
) -> DataFrame:
    """Find pairs of shows with at least ``min_shared`` buyers in common.

    ``lift`` is the ratio of the observed overlap to that expected for independent shows with the
    same audience sizes. The search identifies each show by its minimum eventid instead of its name.
    """
    named_events = deduplicate_events(events, "eventname").dropna()
    show_ids = named_events.groupBy("eventname").agg(F.min("eventid").alias("set_id"))
    event_shows = lookup(named_events, show_ids, "eventname", "inner")
    purchases = sales.where(F.col("buyerid").isNotNull() & (F.col("qtysold") > 0))
    attendance = materialize(
        lookup(purchases, event_shows, "eventid", "inner")
        .select("set_id", F.col("buyerid").alias("member"))
        .distinct()
    )
    num_buyers = attendance.select("member").distinct().count()

    buyer_counts = attendance.groupBy("set_id").agg(F.count("*").alias("buyers"))
    shows = show_ids.join(buyer_counts, "set_id").select(
        "set_id", F.struct("eventname", "buyers")
    )
    pairs = find_overlapping_sets(attendance, min_shared)
    for side in ("a", "b"):
        pairs = lookup(pairs, shows.toDF(f"set_{side}", side), f"set_{side}")
    show_a = F.least("a", "b")
    show_b = F.greatest("a", "b")
    return pairs.select(
        show_a["eventname"].alias("show_a"),
        show_b["eventname"].alias("show_b"),
        F.col("shared").alias("shared_buyers"),
        show_a["buyers"].alias("buyers_a"),
        show_b["buyers"].alias("buyers_b"),
        (
            F.col("shared") * float(num_buyers) / show_a["buyers"] / show_b["buyers"]
        ).alias("lift"),
    )


def venue_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``occupancy`` on the extracts in ``data_dir``."""
    return occupancy(
        *read_extracts(spark, data_dir, "venues", "ticket_events", "ticket_sales")
    )


def state_sales_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``state_flows`` on the extracts in ``data_dir``."""
    table_names = ("ticket_sales", "ticket_users", "ticket_events", "venues")
    return state_flows(*read_extracts(spark, data_dir, *table_names))


def shows_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``shared_audiences`` on the extracts in ``data_dir``."""
    return shared_audiences(
        *read_extracts(spark, data_dir, "ticket_sales", "ticket_events")
    )


OCCUPANCY_SQL = f"""
SELECT venueid, seats, count(DISTINCT eventid) AS event_count,
       coalesce(sum(qtysold), 0)::BIGINT AS tickets,
       coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS sum_sales,
       tickets / nullif(event_count * seats, 0) AS occupancy
FROM (SELECT venueid, max(venueseats) FILTER (venueseats > 0) AS seats FROM venues GROUP BY 1)
LEFT JOIN ({DEDUPLICATED_EVENTS_SQL}) USING (venueid) LEFT JOIN ticket_sales USING (eventid)
GROUP BY venueid, seats
"""

_STATE_SQL = """
min(nullif(translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz',
                                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), ''))
"""

STATE_FLOWS_SQL = f"""
SELECT buyer_state, venue_state, count(*) AS orders, count(DISTINCT buyerid) AS buyers,
       coalesce(sum(pricepaid * qtysold), 0)::DECIMAL(26, 2) AS sum_sales
FROM ticket_sales LEFT JOIN ({DEDUPLICATED_EVENTS_SQL}) USING (eventid)
LEFT JOIN (SELECT venueid, {_STATE_SQL.format("venuestate")} AS venue_state FROM venues GROUP BY 1)
    USING (venueid)
LEFT JOIN (SELECT userid, {_STATE_SQL.format("userstate")} AS buyer_state
           FROM ticket_users GROUP BY 1) ON userid = buyerid
GROUP BY ALL
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH attendance AS (
    SELECT *, count(*) OVER (PARTITION BY eventname) AS buyers FROM (
        SELECT DISTINCT buyerid, eventname
        FROM ticket_sales JOIN ({DEDUPLICATED_EVENTS_SQL}) USING (eventid)
        WHERE buyerid IS NOT NULL AND eventname IS NOT NULL AND qtysold > 0)
)
SELECT a.eventname AS show_a, b.eventname AS show_b, count(*) AS shared_buyers,
       a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT buyerid) FROM attendance) / (a.buyers * b.buyers) AS lift
FROM attendance AS a JOIN attendance AS b ON a.buyerid = b.buyerid AND a.eventname < b.eventname
GROUP BY a.eventname, b.eventname, a.buyers, b.buyers HAVING count(*) >= 5
"""
