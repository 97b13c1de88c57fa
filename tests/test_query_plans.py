"""Test the physical plan properties that determine how jobs perform at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import final_plan, table
from turnstile.lake.tables import SALES_BY_DATE
from turnstile.lake.writes import in_partitions
from turnstile.maintenance.drift import compare_partitions
from turnstile.operators.changes import get_latest_changes
from turnstile.operators.copies import deduplicate_by_key
from turnstile.operators.joins import lookup, filter_by_keys, filter_new_keys
from turnstile.plans.enrich import Dimensions, count_dimension_matches, enrich_sales
from turnstile.plans.gold import (
    build_gold_rows,
    build_lake_with_gold,
    sales_in_partitions,
)
from turnstile.reports import (
    audiences,
    buyers,
    categories,
    inventory,
    monthly,
    prices,
    restatement,
    revenue,
)
from turnstile.session import settings
from turnstile.sources.extracts import read_extract, read_extracts


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE size thresholds."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.sources.bucketing.enabled": "true",
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, conf_overrides):
        yield


def wide_sales(spark, data_dir):
    sales = read_extract(spark, data_dir, "ticket_sales")
    return enrich_sales(sales, Dimensions.from_extracts(spark, data_dir))


def make_skewed_df(spark):
    id_col = F.col("id")
    key = F.when(F.pmod(id_col, 3) == 0, 1).otherwise(id_col)
    return spark.range(150_000, numPartitions=8).withColumn("key", key)


def test_grouping_by_join_key_still_uses_skew_join(spark, capsys):
    matching = filter_by_keys(
        make_skewed_df(spark), spark.range(50_000).toDF("key"), "key"
    )
    assert "skew=true" in final_plan(matching.groupBy("key").agg(F.sum("id")), capsys)


def test_lookup_on_aggregated_table_uses_skew_join(spark, capsys):
    id_col = F.col("id")
    skewed_df = make_skewed_df(spark)
    totals = spark.range(50_000).groupBy(F.floor(id_col / 2).alias("key")).count()
    joined = lookup(skewed_df, totals, "key").agg(F.sum("count"), F.sum("id"))
    assert "skew=true" in final_plan(joined, capsys)


@pytest.mark.parametrize(
    "job",
    [
        wide_sales,
        audiences.shows_bought_together,
        audiences.state_sales_flows,
        buyers.buyer_value_scores,
        restatement.monthly_totals_restatement,
        prices.sale_price_outliers,
        revenue.daily_revenue_trend,
    ],
    ids=lambda job: job.__name__,
)
def test_no_forced_broadcast_cross_join_or_python_udf(spark, odd_dir, capsys, job):
    assert not re.search(
        "Broadcast|Cartesian|Python", final_plan(job(spark, odd_dir), capsys)
    )


def test_enrich_sales_prunes_columns_and_scans_users_once(spark, odd_dir, capsys):
    match_counts = count_dimension_matches(
        Dimensions.from_extracts(spark, odd_dir), names=True
    )
    plans = [
        final_plan(df, capsys) for df in (*match_counts, wide_sales(spark, odd_dir))
    ]
    read_schemas = re.findall(
        r"FileScan.*\.parquet\].*ReadSchema: struct<(.*)>", "".join(plans)
    )
    assert "listid:bigint" in read_schemas
    assert [schema for schema in read_schemas if "userid" in schema] == [
        "userid:bigint,firstname:string,lastname:string"
    ]


def test_partition_rebuild_filters_before_large_joins(spark, odd_dir, capsys):
    sales = read_extract(spark, odd_dir, "ticket_sales")
    dimensions = Dimensions.from_extracts(spark, odd_dir)
    november_df = sales_in_partitions(
        SALES_BY_DATE, [("2024", "NOV")], sales, dimensions
    )
    plan = final_plan(build_gold_rows(SALES_BY_DATE, november_df, dimensions), capsys)
    large_join_offsets = [
        plan.index(f"Join [{key}id") for key in ("list", "seller", "buyer", "event")
    ]
    assert max(large_join_offsets) < plan.rindex("Join [dateid") < plan.index("NOV")


@pytest.mark.parametrize("keys", [[("2024", "NOV")], [("2024", "NOV"), (None, None)]])
def test_partition_rebuild_pushes_date_range_down_to_sales_scan(
    spark, samples, capsys, keys
):
    sales = read_extract(spark, str(samples / "sf0.001"), "ticket_sales")
    dimensions = Dimensions.from_extracts(spark, str(samples / "sf0.001"))
    plan = final_plan(
        sales_in_partitions(SALES_BY_DATE, keys, sales, dimensions), capsys
    )
    assert re.search(r"ticket_sales.*PushedFilters: .*Than\w*\(dateid", plan)


def test_batch_key_ranges_are_pushed_down_to_dimension_scans(spark, odd_dir, capsys):
    batch = table(
        spark,
        "ticket_sales",
        {"listid": 3, "sellerid": 5, "buyerid": 900, "eventid": 7},
    )
    dimensions = Dimensions.from_extracts(spark, odd_dir).needed_by(batch)
    for dimension_df, filter_pattern in [
        (dimensions.listings, r"LessThanOrEqual\(listid,3\)"),
        (
            dimensions.users,
            r"LessThanOrEqual\(userid,5\).*GreaterThanOrEqual\(userid,900\)",
        ),
    ]:
        dimension_df.explain()
        assert re.search(f"PushedFilters: .*{filter_pattern}", capsys.readouterr().out)


def test_deduplication_applies_partial_group_limit_before_shuffle(
    spark, odd_dir, capsys
):
    users, change_log = read_extracts(spark, odd_dir, "ticket_users", "user_changes")
    for deduplicated in (
        deduplicate_by_key(users, "userid"),
        get_latest_changes(change_log, "userid"),
    ):
        assert re.search(
            r"Exchange.*\n.*WindowGroupLimit.*Partial", final_plan(deduplicated, capsys)
        )


def test_new_key_range_is_pushed_down_to_source(spark, odd_dir, capsys):
    listings = read_extract(spark, odd_dir, "listings")
    new_rows = filter_new_keys(listings, listings.where("listid < 20"), "listid")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(listid,2\d\)",
        final_plan(new_rows, capsys),
    )


def test_month_filters_prune_partitions_and_totals_avoid_bucketed_scan(
    spark, odd_dir, capsys
):
    gold = build_lake_with_gold(spark, odd_dir, SALES_BY_DATE).read(SALES_BY_DATE)
    filtered = gold.where(in_partitions(SALES_BY_DATE, [("2024", "NOV")]))
    for november_df in (monthly.days_of_month(gold, 2024, "NOV"), filtered):
        assert re.search(
            r"PartitionFilters: \[.*NOV.*PushedFilters", final_plan(november_df, capsys)
        )
    assert "Bucketed: false" in final_plan(monthly.monthly_totals(gold), capsys)
    assert "Bucketed: true" not in final_plan(
        compare_partitions(SALES_BY_DATE, gold, gold), capsys
    )


def test_top_shows_applies_partial_group_limit_before_shuffle(spark, odd_dir, capsys):
    plan = final_plan(categories.top_shows_by_category(spark, odd_dir), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_sell_through_uses_one_shuffle(spark, odd_dir, capsys):
    assert (
        final_plan(inventory.listing_sell_through(spark, odd_dir), capsys).count(
            "Exchange"
        )
        == 1
    )


def test_daily_revenue_trend_scans_sales_once(spark, odd_dir, capsys):
    assert (
        final_plan(revenue.daily_revenue_trend(spark, odd_dir), capsys).count(
            "FileScan"
        )
        == 1
    )
