"""Tests for streaming jobs, covering late data, duplicates and mid-batch failures.

All users are synthetic test data.
"""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    parse_ts,
    row_multiset,
    local,
    crash_on_call,
    stored_files,
    table,
)
from turnstile.lake import writes
from turnstile.lake.tables import GOLD_TABLES, SALES_BY_DATE, raw, refined
from turnstile.lake.writes import append
from turnstile.maintenance.compaction import compact
from turnstile.maintenance.user_changes import UNKNOWN_USER_CHANGES
from turnstile.plans.enrich import DIMENSION_ENTITIES
from turnstile.plans.gold import build_missing_gold
from turnstile.reports.monthly import MONTHLY_REPORT
from turnstile.schemas import ENTITIES
from turnstile.session import settings
from turnstile.streaming import alerts, layers, quick_sales, sessions
from turnstile.streaming.runner import read_file_stream


@pytest.fixture
def feed(spark, lake, tmp_path, monkeypatch):
    """Return a function that writes rows to a job's input directories and runs the job.

    With ``crash_once``, the first attempt fails mid-batch and the job is restarted.
    """

    def write_and_run(job, crash_once=False, **inputs):
        for extract, records in inputs.items():
            table(spark, extract, *records).write.mode("append").parquet(
                str(tmp_path / extract)
            )

        def run_job():
            streams = [
                read_file_stream(spark, str(tmp_path / name), name) for name in inputs
            ]
            job(lake, *streams).awaitTermination()

        if crash_once:
            crash_on_call(monkeypatch, writes, "_drop")
            with pytest.raises(StreamingQueryException):
                run_job()
        run_job()

    return write_and_run


def make_sale(time=None, **overrides):
    return {"salesid": 1, "qtysold": 1, "pricepaid": 10, "saletime": time, **overrides}


def test_bronze_stream_continues_after_batch_load_and_compaction(spark, lake, feed):
    append(lake, raw("sales"), table(spark, "ticket_sales", make_sale(salesid=1)))
    feed(layers.land_sales, ticket_sales=[make_sale(salesid=2)] * 2, crash_once=True)
    compact(lake, raw("sales"))
    feed(layers.land_sales, ticket_sales=[make_sale(salesid=3)])
    feed(layers.land_sales, ticket_sales=[])
    assert row_multiset(lake.read(raw("sales")).select("salesid")) == {
        (1,): 1,
        (2,): 2,
        (3,): 1,
    }


def test_running_stream_ingests_files_of_any_age(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    delayed_dir = tmp_path / "delayed"
    table(spark, "ticket_sales", make_sale(salesid=1)).write.parquet(str(input_dir))
    table(spark, "ticket_sales", make_sale(salesid=2)).write.parquet(str(delayed_dir))
    query = layers.land_sales(
        lake, read_file_stream(spark, str(input_dir), "ticket_sales"), every="1 second"
    )
    try:
        query.processAllAvailable()
        for file in delayed_dir.iterdir():
            os.utime(file, (1_000_000, 1_000_000))
        delayed_dir.rename(input_dir / "delayed")
        query.processAllAvailable()
    finally:
        query.stop()
    assert row_multiset(lake.read(raw("sales")).select("salesid")) == {(1,): 1, (2,): 1}


def test_duplicates_are_dropped_regardless_of_lateness(lake, feed):
    old = make_sale("2020-01-01T00:00:00")
    null_time = make_sale()
    other = make_sale(qtysold=2)
    recent = make_sale("2024-01-01T00:00:00")
    feed(layers.refine_distinct_sales, ticket_sales=[old, old, null_time, recent])
    feed(
        layers.refine_distinct_sales,
        ticket_sales=[old, null_time, other, other],
        crash_once=True,
    )
    assert list(row_multiset(lake.read(refined("sales"))).values()) == [1, 1, 1, 1]


@pytest.fixture
def dimensions(spark, lake):
    date_rows = [
        {"dateid": 1, "caldate": "2024-01-31", "year": 2024, "month": "JAN"},
        {"dateid": 2, "caldate": "2024-02-01", "year": 2024, "month": "FEB"},
    ]
    records = {"date": date_rows, "listing": [{"listid": 7}] * 2}
    for entity in DIMENSION_ENTITIES:
        append(
            lake,
            refined(entity),
            table(spark, ENTITIES[entity], *records.get(entity, [])),
        )


def test_gold_stream_appends_to_existing_and_new_partitions(lake, feed, dimensions):
    feed(layers.extend_gold, ticket_sales=[make_sale(dateid=2, listid=7)])
    feed(
        layers.extend_gold,
        ticket_sales=[make_sale(dateid=1), make_sale(dateid=2), make_sale()],
        crash_once=True,
    )
    assert row_multiset(lake.read(SALES_BY_DATE).select("month")) == {
        ("JAN",): 1,
        ("FEB",): 3,
        (None,): 1,
    }


def test_skewed_partition_is_written_by_multiple_tasks(
    spark, lake, feed, dimensions, tmp_path
):
    append(lake, refined("sales"), table(spark, "ticket_sales"))
    build_missing_gold(lake)
    price = (F.pmod(F.hash("id"), 10**7) / 100).cast("decimal(8,2)")
    skewed_sales = spark.range(120_000, numPartitions=4).withColumns(
        {"dateid": F.lit(1).cast("bigint"), "pricepaid": price, "commission": -price}
    )
    skewed_sales.write.parquet(str(tmp_path / "ticket_sales"))

    feed(layers.extend_gold, ticket_sales=[])

    for gold_table in GOLD_TABLES:
        assert (
            lake.read(gold_table).count() == 120_000
            and len(stored_files(lake, gold_table)) > 1
        )


def test_late_sales_update_past_months_exactly_once(lake, feed, dimensions):
    job = layers.update_monthly_report
    feed(
        job,
        ticket_sales=[make_sale(dateid=1), make_sale(dateid=2, listid=7, commission=1)],
    )
    feed(
        job,
        ticket_sales=[make_sale(dateid=1), make_sale(pricepaid=None)],
        crash_once=True,
    )
    assert row_multiset(lake.read(MONTHLY_REPORT)) == row_multiset(
        [(2024, 1, 20, None, 2), (2024, 2, 20, 2, 2), (None, None, None, None, 1)]
    )


def test_out_of_order_changes_do_not_undo_newer_updates_or_deletes(spark, lake, feed):
    def make_change(changeid, changetype, userid, name=None):
        position = {"changeid": changeid, "changetime": "2025-01-01T00:00:00"}
        return {
            **position,
            "changetype": changetype,
            "userid": userid,
            "username": name,
        }

    accounts = [{"userid": userid, "username": "first"} for userid in (1, 2, 3, 3)]
    append(lake, refined("users"), table(spark, "ticket_users", *accounts))
    unknown = make_change(9, "X", 3)
    feed(
        layers.upsert_users,
        user_changes=[make_change(5, "U", 1, "newer"), make_change(6, "D", 2), unknown],
    )
    late = [
        make_change(1, "U", 1, "older"),
        make_change(2, "I", 2, "older"),
        make_change(3, "U", 4, "new"),
        unknown,
    ]
    feed(layers.upsert_users, user_changes=late, crash_once=True)

    users = lake.read(refined("users")).select("userid", "username")
    assert row_multiset(users) == {(1, "newer"): 1, (3, "first"): 2, (4, "new"): 1}
    assert lake.read(UNKNOWN_USER_CHANGES).count() == 1


def test_late_orders_count_toward_window_threshold(lake, feed):
    def make_orders(time, count):
        return [make_sale(time, eventid=1)] * count

    job = alerts.track_event_demand
    feed(
        job,
        ticket_sales=make_orders("2024-01-31T06:00:00", 3)
        + make_orders("2024-09-01T00:00:00", 1),
    )
    assert lake.read(alerts.EVENT_DEMAND).isEmpty()
    feed(
        job,
        ticket_sales=make_orders("2024-02-01T05:59:59", 2)
        + make_orders("2024-02-01T06:00:00", 1),
    )
    feed(job, ticket_sales=make_orders("2024-01-31T07:00:00", 1), crash_once=True)
    windows = lake.read(alerts.EVENT_DEMAND).drop("month_start")
    assert row_multiset(windows) == row_multiset(
        [(1, parse_ts("2024-01-31 06:00"), 6, 6, 60)]
    )


def test_refund_removes_listing_from_oversold_table(spark, lake, feed):
    listings = [{"listid": listid, "numtickets": 2} for listid in (1, 2, 3)]
    append(lake, refined("listing"), table(spark, "listings", *listings))
    job = alerts.track_oversold_listings
    feed(
        job,
        ticket_sales=[
            make_sale(listid=1, qtysold=3),
            make_sale(listid=2),
            make_sale(listid=3, qtysold=9),
        ],
    )
    assert row_multiset(
        lake.read(alerts.OVERSOLD_LISTINGS).drop("id_block")
    ) == row_multiset([(1, 2, 3, 1), (3, 2, 9, 7)])
    feed(
        job,
        ticket_sales=[make_sale(listid=1, qtysold=-1), make_sale(listid=2, qtysold=2)],
        crash_once=True,
    )
    assert row_multiset(
        lake.read(alerts.OVERSOLD_LISTINGS).drop("id_block")
    ) == row_multiset([(2, 2, 3, 1), (3, 2, 9, 7)])


def test_late_sale_merges_two_sessions_across_months(lake, feed):
    times = ["2024-01-31T23:40:00", "2024-02-01T00:40:00", "2024-03-01T00:00:00"]
    session_starts = [*times, "2024-03-01T00:30:00.000001"]
    feed(
        sessions.track_buyer_sessions,
        ticket_sales=[make_sale(time, buyerid=1) for time in session_starts],
    )
    assert lake.read(sessions.BUYER_SESSIONS).count() == 4

    late_sale = make_sale("2024-02-01T00:10:00", buyerid=1)
    feed(sessions.track_buyer_sessions, ticket_sales=[late_sale], crash_once=True)
    session_rows = sorted(
        lake.read(sessions.BUYER_SESSIONS).drop("month_start").collect()
    )
    assert len(session_rows) == 3
    assert tuple(session_rows[0]) == (1, parse_ts(times[0]), parse_ts(times[1]), 3, 30)


def test_sales_and_listings_join_regardless_of_arrival_order(lake, feed):
    def make_listing(listid):
        return {"listid": listid, "listtime": "2024-01-01T10:59:00"}

    def make_sales(listid):
        times = ["10:58:59", "10:59:00", "11:59:00", "11:59:01"]
        return [
            make_sale(f"2024-01-01T{t}", salesid=n, listid=listid)
            for n, t in enumerate(times)
        ]

    job = quick_sales.match_quick_sales
    feed(
        job,
        listings=[make_listing(1), make_listing(3)],
        ticket_sales=make_sales(2) + make_sales(3),
    )
    feed(
        job,
        listings=[make_listing(2), make_listing(3)],
        ticket_sales=make_sales(1),
        crash_once=True,
    )
    matches = lake.read(quick_sales.QUICK_SALES).select("listid", "salesid")
    assert row_multiset(matches) == {
        (1, 1): 1,
        (1, 2): 1,
        (2, 1): 1,
        (2, 2): 1,
        (3, 1): 2,
        (3, 2): 2,
    }


def corrupt_partition(lake, target_table, partition):
    """Corrupt a partition's files so that any job reading them fails, and return their paths."""
    partition_files = {
        path for path in stored_files(lake, target_table) if partition in path
    }
    assert partition_files
    for path in partition_files:
        local(path).write_bytes(b"not parquet")
    return partition_files


def test_unaffected_session_partitions_are_not_read_or_rewritten(lake, feed):
    job = sessions.track_buyer_sessions
    sessions_table = sessions.BUYER_SESSIONS
    start = parse_ts("2024-05-29 00:00")
    long_session = [
        make_sale((start + timedelta(minutes=30 * n)).isoformat(), buyerid=1)
        for n in range(481)
    ]
    feed(
        job,
        ticket_sales=[make_sale("2024-02-10T00:00:00", buyerid=1), *long_session[:-1]],
    )
    february_files = corrupt_partition(lake, sessions_table, "2024-02")

    feed(
        job,
        ticket_sales=[long_session[-1], make_sale("2023-11-10T00:00:00", buyerid=1)],
    )

    assert february_files < stored_files(lake, sessions_table)
    assert lake.read(sessions_table).where("month_start > '2024-03'").select(
        "orders"
    ).collect() == [(481,)]


def test_quick_sales_prunes_partitions_between_current_and_late_rows(lake, feed):
    times = [f"2024-{month}-15T10:00:00" for month in ("01", "04", "08")]
    job = quick_sales.match_quick_sales
    feed(
        job,
        listings=[{"listid": 1, "listtime": time} for time in times],
        ticket_sales=[],
    )
    corrupt_partition(lake, quick_sales.QUICK_SALE_CANDIDATES, "2024-04")
    feed(
        job,
        listings=[],
        ticket_sales=[make_sale(time, listid=1) for time in times[::2]],
    )
    assert lake.read(quick_sales.QUICK_SALES).count() == 2


def test_batch_rewrites_only_affected_oversold_partition(spark, lake, feed):
    old_id, recent_id = 1, 2**40
    listings = [{"listid": listid, "numtickets": 0} for listid in (old_id, recent_id)]
    append(lake, refined("listing"), table(spark, "listings", *listings))
    feed(
        alerts.track_oversold_listings,
        ticket_sales=[make_sale(listid=old_id), make_sale(listid=recent_id)],
    )
    files_before = stored_files(lake, alerts.OVERSOLD_LISTINGS)
    feed(
        alerts.track_oversold_listings,
        ticket_sales=[make_sale(listid=recent_id, qtysold=-1)],
    )
    assert set() < stored_files(lake, alerts.OVERSOLD_LISTINGS) < files_before


def test_state_store_partition_count_matches_shuffle_partitions(spark, lake, feed):
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        feed(
            alerts.track_event_demand,
            ticket_sales=[make_sale("2024-01-01T00:00:00", eventid=1)],
        )
    state_dir = (
        local(lake.state_folder())
        / "checkpoints"
        / "track_event_demand"
        / "state"
        / "0"
    )
    assert sorted(folder.name for folder in state_dir.glob("[0-9]*")) == ["0", "1", "2"]
