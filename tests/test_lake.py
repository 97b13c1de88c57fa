"""Tests for table writes, crash recovery, and restricting deletes to folders the process owns."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    simulate_new_process,
    row_multiset,
    frame,
    local,
    crash_on_call,
    stored_files,
)
from turnstile import files
from turnstile.lake import formats, writes
from turnstile.lake.catalog import DATABASE_DESCRIPTION, Lake, LakeError
from turnstile.lake.formats import BUNDLED_AVRO
from turnstile.lake.inventory import list_tables, measure_storage, find_stale_folders
from turnstile.lake.journal import Journal
from turnstile.lake.tables import Table
from turnstile.lake.writes import (
    SchemaConflictError,
    append,
    replace,
    replace_partitions,
)
from turnstile.scratch import (
    materialize,
    create_scratch_dir,
    get_scratch_root,
    scratch_scope,
)
from turnstile.session import map_concurrently, settings

UNPARTITIONED_TABLE = Table("silver", "things")
PARTITIONED_TABLE = Table("gold", "things", partition_by=("kind",), bucket_by="id")


def make_things_df(spark, *rows):
    return frame(spark, "id int, kind string", *rows)


@pytest.mark.parametrize("file_format", ["parquet", BUNDLED_AVRO])
def test_append_matches_columns_by_name_and_keeps_existing_files(
    spark, lake, file_format
):
    table = Table("bronze", "things", file_format)
    append(lake, table, frame(spark, "id smallint, name string", (1, "a")))
    initial_files = stored_files(lake, table)
    append(
        lake, table, frame(spark, "size tinyint, NAME string, id smallint", (7, "b", 2))
    )
    append(lake, table, frame(spark, "id smallint", (3,)))

    df = lake.read(table)
    assert df.dtypes == [("id", "smallint"), ("name", "string"), ("size", "tinyint")]
    assert row_multiset(df) == row_multiset(
        [(1, "a", None), (2, "b", 7), (3, None, None)]
    )
    assert initial_files < stored_files(lake, table)


def test_append_rejects_type_change_without_modifying_table(spark, lake):
    append(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    with pytest.raises(SchemaConflictError, match="id from int to string"):
        append(
            lake, UNPARTITIONED_TABLE, frame(spark, "id string, extra int", ("1", 2))
        )
    assert row_multiset(lake.read(UNPARTITIONED_TABLE)) == row_multiset([(1, "a")])


@pytest.mark.parametrize(
    "stored", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["flat", "partitioned"]
)
def test_replace_can_read_from_target_table(spark, lake, stored):
    replace(lake, stored, make_things_df(spark, (1, "a"), (2, "b")))
    replace(lake, stored, lake.read(stored).where("id = 2"))
    assert row_multiset(lake.read(stored)) == row_multiset([(2, "b")])
    assert len(files.list_names(spark, lake.folder(stored))) == 1
    assert lake.table_names() == [stored.name]


def test_append_from_another_session_uses_current_table_location(spark, lake):
    other_session = spark.newSession()
    for row_id in (1, 2):
        append(lake, UNPARTITIONED_TABLE, make_things_df(other_session, (row_id, "a")))
    replace(lake, UNPARTITIONED_TABLE, lake.read(UNPARTITIONED_TABLE))
    append(lake, UNPARTITIONED_TABLE, make_things_df(other_session, (3, "a")))
    assert row_multiset(lake.read(UNPARTITIONED_TABLE).select("id")) == row_multiset(
        zip([1, 2, 3])
    )


def test_replace_allows_schema_change(spark, lake):
    replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    replace(lake, UNPARTITIONED_TABLE, frame(spark, "other string", ("x",)))
    assert row_multiset(lake.read(UNPARTITIONED_TABLE)) == row_multiset([("x",)])


def test_failed_write_preserves_table_and_cleans_up_staging(spark, lake):
    replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    with pytest.raises(SparkRuntimeException):
        replace(
            lake,
            UNPARTITIONED_TABLE,
            lake.read(UNPARTITIONED_TABLE).withColumn(
                "id", F.raise_error("no").cast("int")
            ),
        )
    assert row_multiset(lake.read(UNPARTITIONED_TABLE)) == row_multiset([(1, "a")])
    assert lake.table_names() == [UNPARTITIONED_TABLE.name]
    assert find_stale_folders(lake) == []


def test_crash_between_catalog_renames_preserves_table(spark, lake, monkeypatch):
    replace(lake, PARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    crash_on_call(monkeypatch, Lake, "rename", call=2)
    with pytest.raises(SimulatedCrash):
        replace(lake, PARTITIONED_TABLE, make_things_df(spark, (2, "b")))
    assert row_multiset(
        Lake.open(spark, lake.root, lake.database).read(PARTITIONED_TABLE)
    ) == row_multiset([(1, "a")])


@pytest.mark.parametrize(
    "stored", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["flat", "partitioned"]
)
def test_task_retries_do_not_duplicate_rows(spark, lake, stored):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(30_000, numPartitions=2).withColumn("kind", F.lit("a"))
    for _ in range(2):
        append(lake, stored, df.mapInArrow(fail_first_attempt, df.schema))
    assert row_multiset(lake.read(stored)) == row_multiset(df.union(df))


def test_partition_values_keep_trailing_spaces_when_metastore_ignores_them(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(formats, "_has_metastore", lambda spark: True)
    rows = list(enumerate(["a", "a ", "a  ", "a~", "a ~", "~", " ", None]))
    replace(lake, PARTITIONED_TABLE, make_things_df(spark, *rows))
    assert len(
        {name.rstrip(" ") for name in lake.partitions(PARTITIONED_TABLE)}
    ) == len(rows)

    replace_partitions(
        lake, PARTITIONED_TABLE, make_things_df(spark, rows[3]), [("a ",), ("a~",)]
    )
    assert row_multiset(lake.read(PARTITIONED_TABLE)) == row_multiset(
        row for row in rows if row[1] != "a "
    )


def test_replace_partitions_overwrites_only_specified_partitions(spark, lake):
    special_chars = "a/b: 1+%2F'\\${x} "
    replace(
        lake,
        PARTITIONED_TABLE,
        make_things_df(spark, (1, "same"), (2, special_chars), (3, "gone"), (4, None)),
    )
    unchanged_files = {
        path for path in stored_files(lake, PARTITIONED_TABLE) if "kind=same" in path
    }

    df = make_things_df(spark, (5, special_chars), (6, ""), (7, "new"), (8, "same"))
    replace_partitions(
        lake, PARTITIONED_TABLE, df, [(special_chars,), ("gone",), (None,), ("new",)]
    )

    assert row_multiset(lake.read(PARTITIONED_TABLE)) == row_multiset(
        [(1, "same"), (5, special_chars), (6, None), (7, "new")]
    )
    assert unchanged_files < stored_files(lake, PARTITIONED_TABLE)
    assert "kind=gone" not in lake.partitions(PARTITIONED_TABLE)
    assert find_stale_folders(lake) == []


def test_append_to_dropped_partition_does_not_restore_old_rows(
    spark, lake, monkeypatch
):
    replace(lake, PARTITIONED_TABLE, make_things_df(spark, (1, "a"), (2, "b")))
    simulate_new_process(monkeypatch)
    replace_partitions(lake, PARTITIONED_TABLE, make_things_df(spark), [("a",)])
    append(lake, PARTITIONED_TABLE, make_things_df(spark, (3, "a"), (4, "b")))
    assert row_multiset(lake.read(PARTITIONED_TABLE)) == row_multiset(
        [(2, "b"), (3, "a"), (4, "b")]
    )
    assert [folder.split("/")[-1] for folder in find_stale_folders(lake)] == ["kind=a"]


@pytest.mark.parametrize(
    "stored", [UNPARTITIONED_TABLE, PARTITIONED_TABLE], ids=["flat", "partitioned"]
)
@pytest.mark.parametrize(
    ("owner", "step", "call"),
    [(files, "write_text", 1), (files, "move", 3), (writes, "_drop", 1)],
)
def test_append_with_commit_marker_is_idempotent(
    spark, lake, monkeypatch, stored, owner, step, call
):
    existing_rows = [(1, "a"), (2, "b")]
    new_rows = [(3, "a"), (4, "b"), (5, "c"), (6, "c")]
    append(lake, stored, make_things_df(spark, *existing_rows))
    df = make_things_df(spark, *new_rows).repartition(3)
    commit_marker = f"{lake.state_folder()}/receipt"

    crash_on_call(monkeypatch, owner, step, call)
    with pytest.raises(SimulatedCrash):
        append(lake, stored, df, commit_marker)
    append(lake, stored, df, commit_marker)
    append(lake, stored, df, commit_marker)
    assert row_multiset(lake.read(stored)) == row_multiset(existing_rows + new_rows)


def test_interrupted_append_resumes_after_table_is_replaced(spark, lake, monkeypatch):
    append(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    commit_marker = f"{lake.state_folder()}/receipt"
    crash_on_call(monkeypatch, writes, "_move_files")
    with pytest.raises(SimulatedCrash):
        append(
            lake, UNPARTITIONED_TABLE, make_things_df(spark, (2, "b")), commit_marker
        )

    replace(lake, UNPARTITIONED_TABLE, lake.read(UNPARTITIONED_TABLE))
    append(lake, UNPARTITIONED_TABLE, make_things_df(spark, (2, "b")), commit_marker)
    assert row_multiset(lake.read(UNPARTITIONED_TABLE)) == row_multiset(
        [(1, "a"), (2, "b")]
    )


def test_repeated_batches_leave_no_empty_folders(spark, lake):
    for batch_id in range(4):
        df = make_things_df(spark, (batch_id, "a"))
        append(lake, UNPARTITIONED_TABLE, df, f"{lake.state_folder()}/{batch_id}")
        replace_partitions(lake, PARTITIONED_TABLE, df, [("a",)])
    folder_counts = [
        len(files.list_names(spark, lake.folder(table)))
        for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE)
    ]
    assert folder_counts == [1, 2]
    assert (
        lake.read(UNPARTITIONED_TABLE).count(),
        row_multiset(lake.read(PARTITIONED_TABLE)),
    ) == (4, row_multiset([(3, "a")]))


def test_reset_clears_lake_and_preserves_unrelated_data(spark, tmp_path):
    lake = Lake.open(spark, str(tmp_path / "lake"), "reset_spares")
    other_lake = Lake.open(spark, str(tmp_path / "lake2"), "reset_neighbour")
    for target_lake in (lake, other_lake):
        replace(target_lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    unrelated_file = tmp_path / "lake" / "silver" / "things" / "notes.txt"
    unrelated_file.write_text("somebody else's")
    old_state_folder = lake.state_folder()

    lake.reset()
    lake.reset()

    assert lake.table_names() == []
    assert not list((tmp_path / "lake").rglob("*.parquet"))
    assert spark.catalog.getDatabase(lake.database).description == DATABASE_DESCRIPTION
    assert lake.state_folder() != old_state_folder
    assert unrelated_file.exists() and find_stale_folders(lake) == []
    assert other_lake.read(UNPARTITIONED_TABLE).count() == 1


def test_stale_folders_from_previous_processes_are_listed_but_not_deleted(
    spark, lake, monkeypatch
):
    replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
    original_location = lake.describe(UNPARTITIONED_TABLE).location
    simulate_new_process(monkeypatch)

    replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (2, "b")))
    assert find_stale_folders(lake) == [original_location]
    state_folder = lake.state_folder()
    assert lake.reset() == [original_location, state_folder]
    append(lake, UNPARTITIONED_TABLE, make_things_df(spark, (3, "c")))

    assert row_multiset(lake.read(UNPARTITIONED_TABLE)) == row_multiset([(3, "c")])
    assert find_stale_folders(lake) == [original_location, state_folder]


def test_only_owned_folders_can_be_removed(spark, tmp_path):
    owned_folder = files.create_owned_folder(spark, str(tmp_path))
    for folder, subfolder in [
        (files.qualify_path(spark, str(tmp_path)), ""),
        (owned_folder, ".."),
    ]:
        with pytest.raises(PermissionError):
            files.remove_owned_folder(spark, folder, subfolder)
    assert local(owned_folder).exists()


def test_open_rejects_database_or_root_conflicts_and_invalid_names(
    spark, lake, tmp_path
):
    with pytest.raises(LakeError, match="is not the lake at"):
        Lake.open(spark, str(tmp_path), "default")
    with pytest.raises(LakeError, match="is the root of database"):
        Lake.open(spark, lake.root, "somebody_else")
    with pytest.raises(ValueError, match="plain database name"):
        Lake.open(spark, str(tmp_path), "a; DROP DATABASE b")


def test_reset_refuses_to_drop_managed_tables(spark, lake):
    make_things_df(spark, (1, "a")).write.saveAsTable(lake.sql_name("analysis"))
    with pytest.raises(LakeError, match="managed tables"):
        lake.reset()
    assert lake.read("analysis").count() == 1


def test_list_tables_filters_by_pattern_and_reports_layout(spark, lake):
    for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        replace(lake, table, make_things_df(spark))
    assert row_multiset(list_tables(lake, "agg_*")) == row_multiset(
        [("agg_things", 2, "kind", "id", 1)]
    )
    assert lake.table_names("raw_*|refined_*") == ["refined_things"]
    assert list_tables(lake, "nothing").isEmpty()


def test_storage_metrics_match_file_system(spark, lake):
    avro_table = Table("bronze", "things", BUNDLED_AVRO)
    empty_table = Table("silver", "nothing")
    df = make_things_df(spark, (1, "a"), (1, "a"), (2, None), (3, "b/c"))
    table_without_files = Table("gold", "nothing", partition_by=("kind",))
    expected = [(table_without_files.name, 0, 0, 0, None, 0)]
    replace(lake, table_without_files, make_things_df(spark))
    for table, row_count in (
        (avro_table, 8),
        (UNPARTITIONED_TABLE, 8),
        (PARTITIONED_TABLE, 8),
        (empty_table, 0),
    ):
        append(lake, table, df.limit(row_count))
        append(lake, table, df.limit(row_count))
        sizes = [
            file.stat().st_size for file in local(lake.folder(table)).rglob("part-*")
        ]
        expected.append(
            (table.name, len(sizes), len(sizes), sum(sizes), max(sizes), row_count)
        )
    assert row_multiset(measure_storage(lake)) == row_multiset(expected)


def test_journal_supports_concurrent_writes(spark, lake):
    journal = Journal("notes", "number int")
    assert journal.read(lake).isEmpty()
    map_concurrently(spark, lambda number: journal.note(lake, number=number), range(12))
    assert sorted(entry.number for entry in journal.read(lake).collect()) == list(
        range(12)
    )


def test_materialized_results_stay_in_checkpoint_dir_until_scope_exits(spark, tmp_path):
    def count_scratch_dirs():
        return len(list((tmp_path / "turnstile").iterdir()))

    mutable_core_confs = settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    )
    with mutable_core_confs, settings(
        spark, {"spark.checkpoint.dir": tmp_path}
    ), scratch_scope():
        outer_df = materialize(spark.range(3))
        with scratch_scope():
            map_concurrently(spark, materialize, [outer_df, outer_df])
            assert count_scratch_dirs() == 3
        assert (count_scratch_dirs(), outer_df.count()) == (1, 3)
    assert count_scratch_dirs() == 0


def test_scratch_dir_can_be_removed_before_scope_exits(spark):
    with scratch_scope():
        removed_dir = create_scratch_dir(spark)
        remaining_dir = create_scratch_dir(spark)
        files.remove_owned_folder(spark, removed_dir)
    assert not local(removed_dir).exists() and not local(remaining_dir).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_lake_is_cleaned_up_on_scope_exit(spark):
    with pytest.raises(SimulatedCrash), scratch_scope():
        lake = Lake.scratch(spark)
        replace(lake, UNPARTITIONED_TABLE, make_things_df(spark, (1, "a")))
        raise SimulatedCrash
    assert (
        not spark.catalog.databaseExists(lake.database)
        and not local(lake.root).exists()
    )


def test_settings_are_restored_after_a_failure(spark):
    original_value = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(SimulatedCrash), settings(
        spark, {"spark.sql.shuffle.partitions": 7, "a.b": 1}
    ):
        raise SimulatedCrash
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_value
    assert spark.conf.get("a.b", None) is None
