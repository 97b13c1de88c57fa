"""Tests for maintenance jobs: their output, which files they rewrite, and crash recovery.

All user data in these tests is synthetic.
"""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    simulate_new_process,
    parse_ts,
    row_multiset,
    frame,
    local,
    crash_on_call,
    stored_files,
    table,
)
from turnstile import files
from turnstile.lake import writes
from turnstile.lake.inventory import measure_storage
from turnstile.lake.tables import GOLD_TABLES, SALES_BY_DATE, raw, refined
from turnstile.lake.writes import append, replace
from turnstile.maintenance import sale_changes
from turnstile.maintenance.addresses import address_versions, build_address_history
from turnstile.maintenance.compaction import COMPACTION_JOURNAL, compact
from turnstile.maintenance.deduplicate import (
    DISCARDED_USERS,
    build_deduplicated_sales,
    deduplicate_users,
)
from turnstile.maintenance.drift import audit_gold, compare_partitions, repair_gold
from turnstile.maintenance.erased import ERASED_USERS
from turnstile.maintenance.erasure import (
    find_closed_accounts,
    erase_users,
    folders_to_purge,
)
from turnstile.maintenance.event_snapshots import EVENT_CHANGES, merge_event_snapshot
from turnstile.maintenance.incremental import load_new_sales
from turnstile.maintenance.sale_changes import UNKNOWN_SALE_CHANGES, merge_sale_changes
from turnstile.maintenance.user_changes import merge_user_changes
from turnstile.plans import gold as gold_plans
from turnstile.plans.enrich import Dimensions
from turnstile.plans.gold import (
    build_gold,
    build_gold_rows,
    build_lake_with_gold,
    derive_category_table,
)
from turnstile.plans.loads import create_lake_with_silver
from turnstile.plans.publish import publish_report
from turnstile.schemas import ENTITIES
from turnstile.session import map_concurrently
from turnstile.sources.extracts import read_extract

SALES = refined("sales")
ERASED_USER = {
    "userid": 1,
    "firstname": "Lea",
    "lastname": "Verov",
    "usercity": "Verovia",
}
RETAINED_USER = {"userid": 2, "firstname": "Sam", "lastname": "Stay"}


def make_change(changeid, changetype, day, **fields):
    change_time = f"2025-01-{day:02}T00:00:00"
    return {
        "changeid": changeid,
        "changetype": changetype,
        "changetime": change_time,
        **fields,
    }


def make_sale(salesid, dateid):
    return {
        "salesid": salesid,
        "dateid": dateid,
        "eventid": 1,
        "sellerid": 2,
        "buyerid": 1,
    }


@pytest.fixture
def shop_lake(spark, lake):
    """Build silver and gold tables with one sale per month from January to March."""
    months = enumerate(["JAN", "FEB", "MAR", "APR"], start=1)
    silver_rows = {
        "sales": [make_sale(1, 1), make_sale(2, 2), make_sale(3, 3)],
        "users": [ERASED_USER, RETAINED_USER],
        "listing": [],
        "event": [{"eventid": 1, "catid": 1}],
        "category": [{"catid": 1, "catgroup": "Music", "catname": "Jazz"}],
        "date": [
            {"dateid": dateid, "year": 2024, "month": month} for dateid, month in months
        ],
    }

    def load_entity(entity):
        append(
            lake, refined(entity), table(spark, ENTITIES[entity], *silver_rows[entity])
        )

    map_concurrently(spark, load_entity, silver_rows)
    build_gold(lake, SALES_BY_DATE)
    derive_category_table(lake)
    return lake


@pytest.fixture
def sale_log(spark):
    """Return a change log that moves February's only sale to April, with a no-op update for March."""
    unknown_change = make_change(3, "X", 3, salesid=1)
    changes = [
        make_change(1, "U", 1, **make_sale(2, 4)),
        make_change(2, "U", 2, **make_sale(3, 3)),
        unknown_change,
        unknown_change,
    ]
    return table(spark, "sale_changes", *changes)


def assert_gold_is_current(lake):
    for gold_table in GOLD_TABLES:
        expected_df = build_gold_rows(
            gold_table, lake.read(SALES), Dimensions.from_silver(lake)
        )
        assert row_multiset(lake.read(gold_table)) == row_multiset(expected_df)


def test_merge_rewrites_only_affected_partitions(shop_lake, sale_log):
    files_before = stored_files(shop_lake, SALES_BY_DATE)
    merge_sale_changes(shop_lake, sale_log)
    files_after = stored_files(shop_lake, SALES_BY_DATE)

    assert {path.split("/")[-2] for path in files_before & files_after} == {
        "month=JAN",
        "month=MAR",
    }
    assert [name[-3:] for name in shop_lake.partitions(SALES_BY_DATE)] == [
        "APR",
        "JAN",
        "MAR",
    ]
    assert_gold_is_current(shop_lake)

    merge_sale_changes(shop_lake, sale_log)
    assert stored_files(shop_lake, SALES_BY_DATE) == files_after
    assert row_multiset(shop_lake.read(UNKNOWN_SALE_CHANGES).select("changeid")) == {
        (3,): 1
    }


@pytest.mark.parametrize(
    ("owner", "step", "call"), [(writes, "_alter", 2), (sale_changes, "replace", 1)]
)
def test_rerun_completes_interrupted_merge(
    shop_lake, sale_log, monkeypatch, owner, step, call
):
    old_sales = row_multiset(shop_lake.read(SALES))
    crash_on_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedCrash):
        merge_sale_changes(shop_lake, sale_log)
    assert row_multiset(shop_lake.read(SALES)) == old_sales

    merge_sale_changes(shop_lake, sale_log)
    assert dict(shop_lake.read(SALES).select("salesid", "dateid").collect()) == {
        1: 1,
        2: 4,
        3: 3,
    }
    assert_gold_is_current(shop_lake)


def test_repair_rebuilds_only_stale_partitions(spark, shop_lake):
    files_before = stored_files(shop_lake, SALES_BY_DATE)
    swapped_sale = {**make_sale(2, 2), "sellerid": 1, "buyerid": 2}
    replace(
        shop_lake,
        SALES,
        table(spark, "ticket_sales", make_sale(1, 1), swapped_sale, make_sale(3, 9)),
    )
    assert row_multiset(audit_gold(shop_lake).drop("year")) == row_multiset(
        [
            ("JAN", 1, 1, True),
            ("FEB", 1, 1, False),
            ("MAR", 1, 0, False),
            (None, 0, 1, False),
        ]
    )

    assert repair_gold(shop_lake) == {
        "agg_sales_by_date": 3,
        "agg_sales_by_category": 1,
    }

    unchanged_files = files_before & stored_files(shop_lake, SALES_BY_DATE)
    assert {path.split("/")[-2] for path in unchanged_files} == {"month=JAN"}
    assert_gold_is_current(shop_lake)
    assert set(repair_gold(shop_lake).values()) == {0}


@pytest.mark.usefixtures("small_blocks")
def test_large_repair_does_not_materialize_sales_or_shuffle_gold(
    spark, shop_lake, rebalanced, monkeypatch
):
    files_before = stored_files(shop_lake, SALES_BY_DATE)
    append(
        shop_lake,
        SALES,
        table(spark, "ticket_sales", *(make_sale(n, 2) for n in range(4, 100))),
    )
    crash_on_call(monkeypatch, gold_plans, "materialize")

    assert repair_gold(shop_lake) == {
        "agg_sales_by_date": 1,
        "agg_sales_by_category": 1,
    }

    unchanged_files = files_before & stored_files(shop_lake, SALES_BY_DATE)
    assert {path.split("/")[-2] for path in unchanged_files} == {
        "month=JAN",
        "month=MAR",
    }
    assert rebalanced == []
    assert_gold_is_current(shop_lake)


def test_repair_is_noop_for_newly_built_gold_with_edge_case_partitions(spark, odd_dir):
    lake = build_lake_with_gold(spark, odd_dir, SALES_BY_DATE)
    derive_category_table(lake)
    assert repair_gold(lake) == {"agg_sales_by_date": 0, "agg_sales_by_category": 0}


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ([("a", None)], [(None, "a")]),
        ([("", "a")], [(None, "a")]),
        ([("a", "a")] * 2, [("b", "b")] * 2),
    ],
)
def test_fingerprints_detect_differences_in_nulls_and_duplicate_rows(
    spark, stored, expected
):
    schema = "seller string, buyer string, year int, month string"
    dfs = [frame(spark, schema, *rows) for rows in (stored, expected)]
    assert not compare_partitions(SALES_BY_DATE, *dfs).first().is_current


def find_files_containing(lake, text):
    parquet_files = local(lake.root).rglob("*.parquet")
    return [
        file
        for file in parquet_files
        if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_pii_from_all_files(spark, shop_lake):
    lake = shop_lake
    reopen_changes = [
        make_change(3, "D", 1, userid=2),
        make_change(4, "I", 2, **RETAINED_USER),
    ]
    changes_df = table(
        spark,
        "user_changes",
        make_change(1, "X", 1, **ERASED_USER),
        make_change(2, "D", 2, userid=1),
        *reopen_changes,
    )
    users_df = table(
        spark, "ticket_users", ERASED_USER, {**ERASED_USER, "phone": "1"}, RETAINED_USER
    )
    append(lake, raw("users"), users_df)
    deduplicate_users(lake)
    build_deduplicated_sales(lake)
    build_address_history(lake, users_df, changes_df)
    merge_user_changes(lake, changes_df.where("changetype = 'X'"))
    publish_report(lake, "top_buyers")
    assert len(find_files_containing(lake, "Verov")) >= 9

    for _ in range(2):
        erase_users(lake, find_closed_accounts(changes_df))

    assert find_files_containing(lake, "Verov") == folders_to_purge(lake) == []
    assert row_multiset(lake.read(ERASED_USERS).select("userid")) == {(1,): 1}
    for gold_table in GOLD_TABLES:
        assert row_multiset(lake.read(gold_table).select("seller", "buyer")) == {
            ("Sam Stay", None): 3
        }


@pytest.mark.usefixtures("small_blocks")
def test_large_erasure_does_not_shuffle_gold(spark, shop_lake, rebalanced):
    append(
        shop_lake,
        SALES,
        table(spark, "ticket_sales", *(make_sale(n, 2) for n in range(4, 100))),
    )

    assert erase_users(shop_lake, table(spark, "ticket_users", ERASED_USER)) == []

    assert rebalanced == find_files_containing(shop_lake, "Verov") == []
    for gold_table in GOLD_TABLES:
        assert row_multiset(shop_lake.read(gold_table).select("seller", "buyer")) == {
            ("Sam Stay", None): 99
        }


def test_replaying_old_change_log_does_not_restore_erased_user(spark, lake):
    for layer in (raw, refined):
        append(
            lake,
            layer("users"),
            table(spark, "ticket_users", ERASED_USER, RETAINED_USER),
        )
    append(
        lake,
        SALES,
        table(spark, "ticket_sales", {**make_sale(1, 1), "saletime": "2025-02-01"}),
    )
    erase_users(lake, table(spark, "ticket_users", ERASED_USER))
    updates = [
        make_change(1, "U", 1, **ERASED_USER, userstate="Verov"),
        make_change(2, "U", 1, userid=2, phone="7"),
    ]
    changes_df = table(
        spark, "user_changes", *updates, make_change(3, "X", 1, **ERASED_USER)
    )

    merge_user_changes(lake, changes_df)
    build_address_history(lake, lake.read(raw("users")), changes_df)
    buyer_states_df = publish_report(lake, "sales_buyer_state_as_of", log=changes_df)

    assert find_files_containing(lake, "Verov") == []
    assert row_multiset(buyer_states_df.select("saletime", "basis")) == row_multiset(
        [(parse_ts("2025-02-01"), "unknown")]
    )
    assert row_multiset(
        lake.read(refined("users")).select("userid", "phone")
    ) == row_multiset([(2, "7")])


def test_erasure_reports_all_stale_folders_containing_pii(
    spark, shop_lake, monkeypatch
):
    simulate_new_process(monkeypatch)
    to_purge = set(
        map(local, erase_users(shop_lake, table(spark, "ticket_users", ERASED_USER)))
    )
    pii_files = find_files_containing(shop_lake, "Verov")
    assert pii_files and all(to_purge.intersection(file.parents) for file in pii_files)
    for table_name in shop_lake.table_names():
        for file in stored_files(shop_lake, table_name):
            assert not to_purge.intersection(local(file).resolve().parents)


def test_compaction_merges_files_up_to_the_target_size(
    spark, lake, odd_dir, monkeypatch
):
    sales = read_extract(spark, odd_dir, "ticket_sales")
    append(lake, SALES, sales.repartition(12))
    total_bytes = files.folder_size(spark, lake.describe(SALES).location).total_bytes

    crash_on_call(monkeypatch, writes, "_alter")
    with pytest.raises(SimulatedCrash):
        compact(lake, SALES)
    assert row_multiset(lake.read(SALES)) == row_multiset(sales)

    assert 3 <= compact(lake, SALES, total_bytes // 3)["files_after"] <= 4
    assert compact(lake, SALES)["files_after"] == 1
    compacted_files = stored_files(lake, SALES)
    compact(lake, SALES)

    assert stored_files(lake, SALES) == compacted_files
    assert row_multiset(lake.read(SALES)) == row_multiset(sales)
    assert COMPACTION_JOURNAL.read(lake).agg(
        F.max("files_before"), F.count("*")
    ).first() == (12, 3)


def test_compaction_counts_and_merges_small_and_empty_files_among_full_files(
    spark, lake
):
    for num_rows, num_partitions in [(80_000, 4), (3, 3), (0, 1), (0, 1)]:
        append(
            lake,
            SALES,
            spark.range(num_rows, numPartitions=num_partitions).select(
                F.xxhash64("id").alias("n")
            ),
        )
    stats = measure_storage(lake).first()
    assert (stats.file_count, stats.row_count) == (9, 80_003)

    entry = compact(lake, SALES, stats.largest_file_bytes)

    assert (entry["files_before"], entry["files_after"]) == (9, 5)
    assert lake.read(SALES).count() == 80_003


def test_sorted_compaction_writes_balanced_range_partitioned_files(spark, lake):
    id_col = F.col("id")
    skewed_ids_df = spark.range(30_000).select(
        F.when(F.pmod(id_col, 3) > 0, F.hash(id_col)).otherwise(0)
    )
    append(lake, SALES, skewed_ids_df.toDF("salesid"))
    total_bytes = files.folder_size(spark, lake.describe(SALES).location).total_bytes

    compact(lake, SALES, total_bytes // 8, sort_by="salesid")

    ids_per_file = [
        pq.read_table(local(path))["salesid"] for path in stored_files(lake, SALES)
    ]
    ordered_ids = [
        value
        for values in sorted(ids.to_pylist() for ids in ids_per_file)
        for value in values
    ]
    assert ordered_ids == sorted(value for (value,) in skewed_ids_df.collect())
    assert max(map(len, ids_per_file)) < 6000


def test_compaction_rewrites_only_fragmented_gold_partitions(shop_lake):
    for _ in range(2):
        append(
            shop_lake,
            SALES_BY_DATE,
            shop_lake.read(SALES_BY_DATE).where("month = 'FEB'"),
        )
    files_before = stored_files(shop_lake, SALES_BY_DATE)
    rows_before = row_multiset(shop_lake.read(SALES_BY_DATE))

    entry = compact(shop_lake, SALES_BY_DATE)

    unchanged_files = files_before & stored_files(shop_lake, SALES_BY_DATE)
    assert (entry["files_before"], entry["files_after"]) == (5, 3)
    assert {path.split("/")[-2] for path in unchanged_files} == {
        "month=JAN",
        "month=MAR",
    }
    assert row_multiset(shop_lake.read(SALES_BY_DATE)) == rows_before


def test_incremental_load_adds_late_arriving_sales_and_recovers_from_crash(
    spark, lake, monkeypatch
):
    def make_source_df(*ids):
        return table(spark, "ticket_sales", *[{"salesid": salesid} for salesid in ids])

    load_new_sales(lake, make_source_df(5, 5, 9))
    initial_files = stored_files(lake, raw("sales"))
    full_source_df = make_source_df(1, 1, 1, 5, 5, 5, 9, 12).repartition(4)
    crash_on_call(monkeypatch, files, "move", call=3)
    with pytest.raises(SimulatedCrash):
        load_new_sales(lake, full_source_df)

    assert [load_new_sales(lake, full_source_df) for _ in range(2)] == [2, 3]
    loaded_df = lake.read(raw("sales")).select("salesid", "load_run")
    assert row_multiset(loaded_df) == {(5, 1): 2, (9, 1): 1, (1, 2): 3, (12, 2): 1}
    assert initial_files < stored_files(lake, raw("sales"))


def test_events_match_extract_after_snapshot_merge(spark, odd_dir):
    lake = create_lake_with_silver(spark, odd_dir, ["event"])
    extract_df = read_extract(spark, odd_dir, "event_extract")
    merge_event_snapshot(lake, extract_df)
    merged_df = lake.read(refined("event"))
    assert not lake.read(EVENT_CHANGES).isEmpty()
    assert set(row_multiset(merged_df)) == set(
        row_multiset(extract_df.select(*merged_df.columns))
    )
    assert merge_event_snapshot(lake, extract_df).isEmpty()


def test_deduplication_saves_each_discarded_version_once(spark, lake):
    incomplete_user = {**ERASED_USER, "firstname": None}
    append(
        lake,
        raw("users"),
        table(
            spark, "ticket_users", *[incomplete_user, ERASED_USER, RETAINED_USER] * 2
        ),
    )
    deduplicate_users(lake)
    assert row_multiset(lake.read(refined("users"))) == row_multiset(
        table(spark, "ticket_users", ERASED_USER, RETAINED_USER)
    )
    assert row_multiset(lake.read(DISCARDED_USERS)) == row_multiset(
        table(spark, "ticket_users", incomplete_user)
    )


def test_address_versions_track_address_changes_closure_and_reopening(spark):
    changes = [
        make_change(1, "U", 1, userid=1, usercity="Verovia", email="new@mail.example"),
        make_change(3, "U", 2, userid=1, usercity="C"),
        make_change(2, "U", 2, userid=1, usercity="B"),
        make_change(4, "D", 3, userid=1),
        make_change(5, "D", 4, userid=1),
        make_change(6, "X", 5, userid=1, usercity="Z"),
        make_change(7, "I", 6, userid=1, usercity="C"),
        make_change(8, "D", 1, userid=9),
    ]
    versions_df = address_versions(
        table(spark, "ticket_users", ERASED_USER),
        table(spark, "user_changes", *changes, changes[1]),
    )
    ts_by_day = {day: parse_ts(f"2025-01-0{day}") for day in range(1, 7)}
    assert row_multiset(versions_df.drop("userstate")) == row_multiset(
        [
            (1, 1, "Verovia", None, ts_by_day[2], False),
            (1, 2, "B", ts_by_day[2], ts_by_day[2], False),
            (1, 3, "C", ts_by_day[2], ts_by_day[3], False),
            (1, 4, "C", ts_by_day[6], None, True),
        ]
    )
