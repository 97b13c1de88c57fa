"""Test catalog recovery from the files stored in the lake."""

import pytest

from tests.support import (
    SimulatedCrash,
    simulate_new_process,
    row_multiset,
    frame,
    local,
    crash_on_call,
)
from turnstile.lake import writes
from turnstile.lake.catalog import Lake
from turnstile.lake.entries import recover_catalog
from turnstile.lake.formats import BUNDLED_AVRO
from turnstile.lake.journal import Journal
from turnstile.lake.tables import Table
from turnstile.lake.writes import append, replace, replace_partitions

AVRO_TABLE = Table("bronze", "things", BUNDLED_AVRO)
UNPARTITIONED_TABLE = Table("silver", "things")
PARTITIONED_TABLE = Table("gold", "things", partition_by=("kind",), bucket_by="size")


def make_things_df(spark, *rows):
    return frame(spark, "size smallint, kind string", *rows)


def drop_database(lake):
    lake.spark.sql(f"DROP DATABASE {lake.database} CASCADE")


def snapshot_lake(lake):
    names = [name for name in lake.table_names() if not name.startswith("draft_")]
    return {
        name: (
            lake.describe(name),
            lake.read(name).dtypes,
            row_multiset(lake.read(name)),
        )
        for name in names
    }


def test_recovery_restores_every_table_to_last_published_state(
    spark, lake, monkeypatch
):
    for table in (AVRO_TABLE, UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        append(
            lake,
            table,
            make_things_df(spark, (1, "a/b"), (2, None), (3, "gone"), (4, "kept")),
        )
    simulate_new_process(monkeypatch)
    append(
        lake,
        AVRO_TABLE,
        make_things_df(spark, (5, "c")).selectExpr("*", "true AS added"),
    )
    replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (6, "d")))
    replace_partitions(
        lake,
        PARTITIONED_TABLE,
        make_things_df(spark, (7, "a/b")),
        [("a/b",), ("gone",)],
    )
    append(lake, PARTITIONED_TABLE, make_things_df(spark, (8, "new"), (9, None)))
    Journal("notes", "text string").note(lake, text="kept")
    crash_on_call(monkeypatch, writes, "publish")
    with pytest.raises(SimulatedCrash):
        replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (10, "unfinished")))
    snapshot = snapshot_lake(lake)
    state_folder = lake.state_folder()
    file_mtimes = {
        file: file.stat().st_mtime_ns for file in local(lake.root).rglob("part-*")
    }

    drop_database(lake)
    Lake.open(spark, lake.root, lake.database)

    assert (
        recover_catalog(spark, lake.root, lake.database)
        == list(snapshot)
        == lake.table_names()
    )
    assert recover_catalog(spark, lake.root, lake.database) == []
    assert snapshot_lake(lake) == snapshot
    assert lake.state_folder() == state_folder
    assert {
        file: file.stat().st_mtime_ns for file in local(lake.root).rglob("part-*")
    } == file_mtimes


def test_recovery_skips_tables_dropped_by_reset(spark, lake, monkeypatch):
    append(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    simulate_new_process(monkeypatch)
    lake.reset()
    drop_database(lake)
    assert recover_catalog(spark, lake.root, lake.database) == lake.table_names() == []
