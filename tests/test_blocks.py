"""Test the block-partitioned joins and gold writes used for large sales tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, row_multiset, final_plan
from turnstile.lake.tables import GOLD_TABLES
from turnstile.operators.blocks import Blocks, lookup_in_block
from turnstile.operators.joins import lookup
from turnstile.plans.enrich import (
    GOLD_ENTITIES,
    WIDE_SALES_SQL,
    Dimensions,
    enrich_sales,
)
from turnstile.plans.gold import SALES_BY_CATEGORY_SQL, SALES_BY_DATE_SQL
from turnstile.plans.loads import create_lake_with_silver
from turnstile.plans.release import release_gold
from turnstile.session import settings
from turnstile.sources.extracts import read_extract


def test_hot_key_is_evenly_partitioned_and_joins_all_matches(spark):
    row_id = F.col("id")
    key = F.when(row_id < 6000, 1).when(row_id < 7900, row_id % 50)
    fact_df = spark.range(8000).withColumns({"key": key, "cell": F.zeroifnull(key)})
    dim_df = spark.range(80).select((row_id % 40).alias("key"), row_id.alias("version"))

    blocks = Blocks.cut(fact_df, ["cell"], F.xxhash64("id"))
    partitioned_df = blocks.deal(blocks.rows)
    joined_df = lookup_in_block(
        partitioned_df, blocks.supply(dim_df, "key", "key"), "key"
    )

    expected_df = fact_df.join(dim_df, "key", "left")
    assert row_multiset(joined_df.select(*expected_df.columns)) == row_multiset(
        expected_df
    )
    assert (
        max(
            size
            for _, size in partitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 1200
    )


@pytest.mark.usefixtures("small_blocks")
def test_large_sales_table_is_not_shuffled_by_seller_or_buyer(spark, odd_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        sales_df = read_extract(spark, odd_dir, "ticket_sales")
        enriched_df = enrich_sales(sales_df, Dimensions.from_extracts(spark, odd_dir))
        assert not re.search(
            r"hashpartitioning\((seller|buyer)id", final_plan(enriched_df, capsys)
        )
        assert_matches_sql(enriched_df, odd_dir, WIDE_SALES_SQL)


@pytest.mark.usefixtures("small_blocks")
def test_large_release_does_not_shuffle_gold_rows(spark, odd_dir, rebalanced):
    lake = create_lake_with_silver(spark, odd_dir, GOLD_ENTITIES)
    release_gold(lake)

    assert rebalanced == []
    for gold_table, sql in zip(GOLD_TABLES, (SALES_BY_DATE_SQL, SALES_BY_CATEGORY_SQL)):
        assert_matches_sql(lake.read(gold_table), odd_dir, sql)
        assert lake.describe(gold_table).partition_columns == list(
            gold_table.partition_by
        )
        assert lake.describe(gold_table).bucket_columns == [gold_table.bucket_by]


@pytest.mark.usefixtures("small_blocks")
def test_shared_key_is_not_looked_up_once_per_block(spark, monkeypatch):
    row_id = F.col("id")
    foreign_keys = {"common": row_id % 3, "rare": F.when(row_id % 7 == 0, row_id % 500)}
    fact_df = spark.range(70 * 40).withColumns(
        {**foreign_keys, "cell": F.floor(row_id / 40)}
    )
    dim_df = spark.range(600).select(
        (row_id % 400).alias("key"), row_id.alias("version")
    )
    blocks = Blocks.cut(fact_df, ["cell"], row_id)
    lookup_counts = []

    def lookup_spy(keys_df, *args):
        lookup_counts.append(keys_df.where("key = 1").count())
        return lookup(keys_df, *args)

    monkeypatch.setattr("turnstile.operators.blocks.lookup", lookup_spy)
    replicated_df = blocks.supply(dim_df, "key", *foreign_keys)

    key_block_pairs = {
        (row[name], row["_block"])
        for row in blocks.rows.collect()
        for name in foreign_keys
    }
    assert row_multiset(
        replicated_df.select("key", "version", "_block")
    ) == row_multiset(
        (*row, n)
        for row in dim_df.collect()
        for n in range(70)
        if (row.key, n) in key_block_pairs
    )
    assert (blocks.count, lookup_counts) == (70, [2])
