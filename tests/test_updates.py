"""Tests for incremental updates and job sequences on one lake. All users are synthetic."""

import pytest

from tests.support import (
    SimulatedCrash,
    row_multiset,
    crash_on_call,
    stored_files,
    table,
)
from turnstile.lake.catalog import LakeError
from turnstile.lake.tables import (
    GOLD_TABLES,
    LAYER_TABLE_PATTERN,
    increment_table,
    raw,
    refined,
)
from turnstile.maintenance.deduplicate import deduplicate_users
from turnstile.maintenance.drift import audit_gold, repair_gold
from turnstile.maintenance.erasure import erase_users
from turnstile.maintenance.event_snapshots import merge_event_snapshot
from turnstile.maintenance.incremental import load_new_sales, update_lake
from turnstile.maintenance.sale_changes import merge_sale_changes
from turnstile.maintenance.user_changes import merge_user_changes
from turnstile.plans import gold
from turnstile.plans.enrich import Dimensions
from turnstile.plans.full_run import run_lake
from turnstile.plans.loads import load_silver
from turnstile.quality.sales import validate_and_write_sales
from turnstile.reports import monthly
from turnstile.session import map_concurrently
from turnstile.sources.extracts import FileSource, get_extract_path
from turnstile.streaming import layers
from turnstile.streaming.runner import read_file_stream


def sale(salesid, buyerid=1, dateid=1):
    return {
        "salesid": salesid,
        "buyerid": buyerid,
        "dateid": dateid,
        "qtysold": 1,
        "pricepaid": 10,
    }


def user(userid):
    return {"userid": userid, "firstname": "User", "lastname": str(userid)}


def make_date_row(dateid, month):
    return {
        "dateid": dateid,
        "caldate": f"2024-{dateid:02}-01",
        "year": 2024,
        "month": month,
    }


@pytest.fixture
def add_to_source(spark, lake, tmp_path):
    """Build a lake with one sale and return a function that appends to its source extracts."""

    def append_records(**records):
        def write_extract(name):
            path = get_extract_path(str(tmp_path), name)
            table(spark, name, *records[name]).write.mode("append").parquet(path)

        map_concurrently(spark, write_extract, records)

    empty_extracts = dict.fromkeys(
        ["listings", "ticket_events", "venues", "categories"], ()
    )
    append_records(
        ticket_sales=[sale(5)],
        ticket_users=[user(1)],
        calendar_days=[make_date_row(1, "JAN")],
        **empty_extracts,
    )
    run_lake(
        spark, [FileSource.in_folder(spark, str(tmp_path))], lake.root, lake.database
    )
    return append_records


def all_files(lake):
    return {
        file
        for name in lake.table_names(LAYER_TABLE_PATTERN)
        for file in stored_files(lake, name)
    }


def test_new_rows_reach_every_layer_exactly_once_after_crash(
    lake, add_to_source, monkeypatch
):
    initial_files = all_files(lake)
    late_duplicates = [sale(3, buyerid=2, dateid=2)] * 2
    add_to_source(
        ticket_sales=[*late_duplicates, sale(5, buyerid=2)],
        ticket_users=[user(2)],
        calendar_days=[make_date_row(2, "FEB")],
    )
    crash_on_call(monkeypatch, gold, "append", call=2)
    with pytest.raises(SimulatedCrash):
        update_lake(lake)

    add_to_source(ticket_sales=[sale(9)])
    assert row_multiset(update_lake(lake)) == row_multiset(
        [(2024, 1, 10, None, 1), (2024, 2, 20, None, 2)]
    )
    assert row_multiset(update_lake(lake)) == row_multiset(
        [(2024, 1, 20, None, 2), (2024, 2, 20, None, 2)]
    )

    assert initial_files < all_files(lake)
    assert row_multiset(lake.read(refined("date")).select("month_int")) == row_multiset(
        zip([1, 2])
    )
    for layer in (raw, refined):
        assert row_multiset(
            lake.read(layer("sales")).select("salesid")
        ) == row_multiset(zip([3, 3, 5, 9]))
    for gold_table in GOLD_TABLES:
        assert audit_gold(lake, gold_table).where("NOT is_current").isEmpty()


def test_update_preserves_erasures_and_merged_changes(spark, lake, add_to_source):
    add_to_source(ticket_users=[user(2)])
    update_lake(lake)
    erase_users(lake, table(spark, "ticket_users", user(2)))
    assert lake.read(increment_table("users")).isEmpty()
    change = {
        "changeid": 1,
        "changetype": "I",
        "changetime": "2025-01-01T00:00:00",
        **sale(7),
    }
    merge_sale_changes(lake, table(spark, "sale_changes", change))

    add_to_source(ticket_sales=[sale(7)])
    assert row_multiset(update_lake(lake)) == row_multiset([(2024, 1, 20, None, 2)])
    for layer in (raw, refined):
        assert row_multiset(
            lake.read(layer("sales")).select("salesid")
        ) == row_multiset(zip([5, 7]))
        assert row_multiset(lake.read(layer("users")).select("userid")) == row_multiset(
            zip([1])
        )


def test_update_fails_before_initial_load(lake):
    with pytest.raises(LakeError, match="lacks raw_sales"):
        update_lake(lake)


def assert_matches_full_rebuild(lake, *sales):
    expected = table(lake.spark, "ticket_sales", *sales)
    assert row_multiset(lake.read(refined("sales"))) == row_multiset(expected)
    enriched = gold.enrich_sales(expected, Dimensions.from_silver(lake))
    for gold_table in GOLD_TABLES:
        assert row_multiset(lake.read(gold_table)) == row_multiset(
            gold.select_gold_columns(gold_table, enriched)
        )
    assert row_multiset(monthly.refresh_monthly_report(lake)) == row_multiset(
        monthly.monthly_totals(enriched)
    )


def make_change_log(spark, name, changeid, changetype, row):
    position = {"changeid": changeid, "changetime": "2025-01-01T00:00:00"}
    return table(spark, name, {**position, "changetype": changetype, **row})


@pytest.mark.parametrize(
    "streams",
    [
        [layers.extend_gold],
        [layers.refine_distinct_sales, layers.extend_gold],
        [layers.extend_gold, layers.refine_distinct_sales],
    ],
)
def test_rebuild_does_not_lose_or_duplicate_streamed_sales(
    spark, lake, add_to_source, tmp_path, streams
):
    input_dir = str(tmp_path / "inbox")
    for batch in ([sale(5), sale(6), sale(6)], [sale(6)]):
        table(spark, "ticket_sales", *batch).write.mode("append").parquet(input_dir)
        for stream in streams:
            stream(
                lake, read_file_stream(spark, input_dir, "ticket_sales")
            ).awaitTermination()
    assert set(repair_gold(lake).values()) == {0}
    erase_users(lake, table(spark, "ticket_users", user(99)))
    assert_matches_full_rebuild(lake, *map(sale, [5, 5, 6, 6, 6]))


def test_replayed_change_log_does_not_restore_deleted_sale(spark, lake, add_to_source):
    update_log = make_change_log(spark, "sale_changes", 1, "U", sale(5, buyerid=2))
    delete_log = make_change_log(spark, "sale_changes", 2, "D", {"salesid": 5})
    for change_log in (update_log, delete_log, update_log):
        merge_sale_changes(lake, change_log)
    update_lake(lake)
    assert_matches_full_rebuild(lake)


def test_late_data_does_not_restore_deleted_sale(spark, lake, add_to_source, tmp_path):
    merge_sale_changes(
        lake, make_change_log(spark, "sale_changes", 1, "D", {"salesid": 5})
    )
    input_dir = str(tmp_path / "inbox")
    table(spark, "ticket_sales", sale(5), sale(6)).write.parquet(input_dir)
    for stream in (layers.refine_distinct_sales, layers.extend_gold):
        stream(
            lake, read_file_stream(spark, input_dir, "ticket_sales")
        ).awaitTermination()
    assert_matches_full_rebuild(lake, sale(6))


def test_update_does_not_restore_deleted_event(spark, lake, add_to_source):
    add_to_source(ticket_events=[{"eventid": 1}, {"eventid": 2}])
    update_lake(lake)
    merge_event_snapshot(lake, table(spark, "ticket_events", {"eventid": 2}))
    update_lake(lake)
    assert row_multiset(lake.read(refined("event")).select("eventid")) == row_multiset(
        zip([2])
    )


def test_update_includes_rows_ingested_by_other_jobs_and_skips_quarantined_rows(
    spark, lake, add_to_source
):
    add_to_source(ticket_sales=[sale(6), sale(7), sale(8)])
    load_new_sales(lake, table(spark, "ticket_sales", sale(6), sale(7)))
    validate_and_write_sales(lake, table(spark, "ticket_sales", sale(7)))
    update_lake(lake)
    assert_matches_full_rebuild(lake, sale(5), sale(6), sale(8))


def test_update_reads_only_changed_gold_months(lake, add_to_source, monkeypatch):
    captured_inputs = []
    original_totals = monthly.monthly_totals
    monkeypatch.setattr(
        monthly,
        "monthly_totals",
        lambda *args: captured_inputs.append(args[0]) or original_totals(*args),
    )
    add_to_source(
        ticket_sales=[sale(6, dateid=2)], calendar_days=[make_date_row(2, "FEB")]
    )
    assert row_multiset(update_lake(lake)) == row_multiset(
        [(2024, 1, 10, None, 1), (2024, 2, 10, None, 1)]
    )
    assert [row_multiset(df.select("month")) for df in captured_inputs] == [
        {("FEB",): 1}
    ]


def test_closed_account_stays_deleted_after_silver_users_rebuild(
    spark, lake, add_to_source
):
    delete_log = make_change_log(spark, "user_changes", 1, "D", {"userid": 1})
    merge_user_changes(lake, delete_log)
    deduplicate_users(lake)
    assert lake.read(refined("users")).isEmpty()

    load_silver(lake, "users", "replace")
    merge_user_changes(lake, delete_log)
    repair_gold(lake)
    assert lake.read(refined("users")).isEmpty()
    assert_matches_full_rebuild(lake, sale(5))
