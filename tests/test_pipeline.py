"""Test the behavior of loads, gold builds and full pipeline runs beyond their output rows."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    SimulatedCrash,
    simulate_new_process,
    assert_matches_sql,
    row_multiset,
    local,
    crash_on_call,
    stored_files,
    table,
)
from turnstile.lake.catalog import LakeError
from turnstile.lake.formats import BRONZE_FORMAT_SETTING
from turnstile.lake.tables import SALES_BY_CATEGORY, SALES_BY_DATE, raw, refined
from turnstile.lake.writes import append
from turnstile.plans import full_run
from turnstile.plans.enrich import Dimensions, enrich_sales, weight_sales_by_copies
from turnstile.plans.full_run import RUN_JOURNAL, run_lake
from turnstile.plans.gold import SALES_BY_CATEGORY_SQL, build_gold, build_lake_with_gold
from turnstile.plans.loads import create_lake_with_sources, load_silver, run_load
from turnstile.plans.silver import REFINED_SALES_SQL
from turnstile.reports.monthly import MONTHLY_REPORT, MONTHLY_TOTALS_SQL, monthly_totals
from turnstile.session import settings
from turnstile.sources.extracts import FileSource


def test_avro_bronze_preserves_types_and_values_in_silver(spark, odd_dir):
    lake = create_lake_with_sources(spark, odd_dir, ["sales"])
    with settings(spark, {BRONZE_FORMAT_SETTING: "avro"}):
        for job_name in ("bronze_sales", "silver_sales"):
            run_load(spark, job_name, lake.root, lake.database)
    assert all(name.endswith(".avro") for name in stored_files(lake, raw("sales")))
    assert lake.read(refined("sales")).dtypes == table(spark, "ticket_sales").dtypes
    assert_matches_sql(lake.read(refined("sales")), odd_dir, REFINED_SALES_SQL)


def test_silver_reads_bronze_and_writes_snappy_parquet(spark, lake):
    without_total = table(spark, "listings", {"listid": 1}).drop("totalprice")
    append(lake, raw("listing"), without_total)
    load_silver(lake, "listing")
    (file,) = stored_files(lake, refined("listing"))
    assert "/silver/listing/" in file
    assert pq.read_metadata(local(file)).row_group(0).column(0).compression == "SNAPPY"
    assert row_multiset(lake.read(refined("listing"))) == row_multiset(without_total)


def test_run_load_rejects_unknown_job_and_unregistered_source(spark, lake):
    with pytest.raises(ValueError, match="unknown job"):
        run_load(spark, "bronze_nothing", lake.root, lake.database)
    with pytest.raises(LakeError, match="must be registered"):
        run_load(spark, "bronze_sales", lake.root, lake.database)


def test_enrich_sales_keeps_unmatched_rows_and_fans_out_on_duplicate_keys(spark):
    # Synthetic test user.
    user = {"userid": 1, "firstname": "Ann", "lastname": "Lee"}
    event = {"eventid": 1, "catid": 1, "eventname": "Gala"}
    jazz, folk = ({"catid": 1, "catname": name} for name in ("Jazz", "Folk"))
    dimensions = Dimensions(
        listings=table(spark, "listings", *[{"listid": 1}] * 3),
        users=table(spark, "ticket_users", user, user),
        events=table(spark, "ticket_events", event),
        categories=table(spark, "categories", jazz, jazz, folk),
        calendar=table(spark, "calendar_days"),
    )
    matched_sale = {
        "salesid": 1,
        "listid": 1,
        "sellerid": 1,
        "buyerid": 1,
        "eventid": 1,
    }
    enriched = enrich_sales(
        table(spark, "ticket_sales", matched_sale, {"salesid": 2}), dimensions
    )
    assert row_multiset(enriched.select("seller", "buyer", "catname")) == {
        ("Ann Lee", "Ann Lee", "Jazz"): 12,
        ("Ann Lee", "Ann Lee", "Folk"): 12,
        (None, None, None): 1,
    }


def make_dimensions_with_duplicates(spark, num_copies):
    ids = spark.range(num_copies).select(F.lit(1).cast("bigint").alias("id"))
    users = ids.toDF("userid").withColumns(
        {"firstname": F.lit("A"), "lastname": F.lit("B")}
    )
    empty_tables = [
        table(spark, name) for name in ("ticket_events", "categories", "calendar_days")
    ]
    return Dimensions(ids.toDF("listid"), users, *empty_tables)


def test_large_join_fan_out_is_distributed_across_partitions(spark):
    sale = table(spark, "ticket_sales", {"salesid": 1, "listid": 1})
    enriched = enrich_sales(sale, make_dimensions_with_duplicates(spark, 100_000))
    partition_sizes = [
        size for _, size in enriched.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 35_000


def test_weighted_totals_count_gold_rows_without_materializing_them(spark):
    ids = dict.fromkeys(["salesid", "listid", "sellerid", "buyerid"], 1)
    sale = table(
        spark, "ticket_sales", {**ids, "qtysold": 2, "pricepaid": 10, "commission": 3}
    )
    weighted = weight_sales_by_copies(
        sale, make_dimensions_with_duplicates(spark, 100_000)
    )
    assert row_multiset(
        monthly_totals(weighted, orders=F.sum("copies"))
    ) == row_multiset([(None, None, 20 * 10**15, 3 * 10**15, 10**15)])


def test_gold_is_rebuilt_only_on_refresh(spark, odd_dir):
    lake = build_lake_with_gold(spark, odd_dir, SALES_BY_DATE)
    initial_files = stored_files(lake, SALES_BY_DATE)
    initial_count = lake.read(SALES_BY_DATE).count()
    assert len(initial_files) == len(lake.partitions(SALES_BY_DATE))
    append(lake, refined("sales"), table(spark, "ticket_sales", {"salesid": 1}))

    assert not build_gold(lake, SALES_BY_DATE)
    assert stored_files(lake, SALES_BY_DATE) == initial_files

    assert build_gold(lake, SALES_BY_DATE, refresh=True)
    metadata = lake.describe(SALES_BY_DATE)
    assert lake.read(SALES_BY_DATE).count() == initial_count + 1
    assert (metadata.partition_columns, metadata.bucket_columns) == (
        ["year", "month"],
        ["bucket_month"],
    )


def test_full_run_is_idempotent(spark, lake, odd_dir, monkeypatch):
    sources = [FileSource.in_folder(spark, odd_dir)]
    first_report = run_lake(spark, sources, lake.root, lake.database).collect()
    table_names = lake.table_names()
    simulate_new_process(monkeypatch)
    second_report = run_lake(spark, sources, lake.root, lake.database).collect()

    assert (second_report, lake.table_names()) == (first_report, table_names)
    months = [(row.sales_year, row.sales_month) for row in second_report]
    assert months == [*sorted(months[:-1]), (None, None)]
    assert row_multiset(monthly_totals(lake.read(SALES_BY_DATE))) == row_multiset(
        second_report
    )
    assert_matches_sql(lake.read(SALES_BY_CATEGORY), odd_dir, SALES_BY_CATEGORY_SQL)
    (report_file,) = stored_files(lake, MONTHLY_REPORT)
    assert local(report_file).read_text().startswith("sales_year,sales_month,sum_sales")


def test_resumed_run_skips_completed_tables(spark, lake, odd_dir, monkeypatch):
    sources = [FileSource.in_folder(spark, odd_dir)]
    crash_on_call(monkeypatch, full_run, "load_silver", call=3)
    with pytest.raises(SimulatedCrash):
        run_lake(spark, sources, lake.root, lake.database)
    completed_files = {
        name: stored_files(lake, name) for name in lake.table_names("raw_*|refined_*")
    }
    assert (len(completed_files), lake.table_names("agg_*")) == (13, [])

    simulate_new_process(monkeypatch)
    report = run_lake(spark, sources, lake.root, lake.database, resume=True)

    assert_matches_sql(report, odd_dir, MONTHLY_TOTALS_SQL)
    assert {
        name: stored_files(lake, name) for name in completed_files
    } == completed_files
    tables_per_run = (
        RUN_JOURNAL.read(lake).dropna(subset="table_name").groupBy("run_number").count()
    )
    assert dict(tables_per_run.collect()) == {1: 13, 2: 3}


def test_storage_report_has_row_counts_for_all_tables(spark, odd_dir):
    row_counts = full_run.lake_storage_report(spark, odd_dir).select(
        "table_name", "row_count"
    )
    expected_sql = f"SELECT table_name, row_count FROM ({full_run.TABLE_LISTING_SQL})"
    assert_matches_sql(row_counts, odd_dir, expected_sql)


def test_invalid_run_fails_before_modifying_lake(spark, lake, odd_dir, tmp_path):
    append(lake, raw("sales"), table(spark, "ticket_sales"))
    with pytest.raises(LakeError, match="no source has ticket_sales"):
        run_lake(
            spark,
            [FileSource.in_folder(spark, str(tmp_path))],
            lake.root,
            lake.database,
        )
    with pytest.raises(LakeError, match="no run to resume"):
        sources = [FileSource.in_folder(spark, odd_dir)]
        run_lake(spark, sources, lake.root, lake.database, resume=True)
    assert lake.exists(raw("sales"))
