"""Test that approximate reports match exact results within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, run_sql, table
from turnstile.reports import sketches
from turnstile.reports.common import DEDUPLICATED_EVENTS_SQL

CATEGORISED_SALES_SQL = (
    f"ticket_sales LEFT JOIN ({DEDUPLICATED_EVENTS_SQL}) USING (eventid)"
)


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, samples, odd_dir):
    return odd_dir if request.param == "odd" else str(samples / request.param)


def test_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT CASE grouping(catid, month) WHEN 0 THEN 'month' WHEN 1 THEN 'category'
               ELSE 'total' END, catid, month, count(*), count(DISTINCT buyerid)
        FROM (SELECT *, date_trunc('month', saletime)::DATE AS month FROM {CATEGORISED_SALES_SQL})
        WHERE buyerid IS NOT NULL AND saletime IS NOT NULL GROUP BY ROLLUP (catid, month)
        """,
    ).fetchall()
    estimated = sketches.approx_distinct_buyers(spark, data_dir).collect()
    assert len(estimated) == len(exact)
    assert {row[:4]: row[4] for row in estimated} == pytest.approx(
        {row[:4]: row[4] for row in exact}, rel=0.05, abs=2
    )


def test_buyer_estimate_is_zero_for_empty_sales(spark, lake):
    empty_tables = table(spark, "ticket_sales"), table(spark, "ticket_events")
    assert row_multiset(sketches.estimate_buyers(lake, *empty_tables)) == {
        ("total", None, None, 0, 0): 1
    }


def test_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    groups = run_sql(
        data_dir,
        f"""
        SELECT catid, year(saletime), list(pricepaid ORDER BY pricepaid) FROM {CATEGORISED_SALES_SQL}
        WHERE pricepaid > 0 AND saletime IS NOT NULL GROUP BY ALL
        """,
    ).fetchall()
    prices_by_group = {(catid, year): prices for catid, year, prices in groups}
    for catid, year, order_count, *quantiles in sketches.approx_price_quantiles(
        spark, data_dir
    ).collect():
        prices = prices_by_group.pop((catid, year))
        assert order_count == len(prices) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((probability - 0.005) * order_count))
            assert (
                quantile
                in prices[min_rank - 1 : math.ceil((probability + 0.005) * order_count)]
            )
    assert not prices_by_group


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows, id_col = 1_000_000, F.col("id")
    bucket = F.pmod(id_col, 1000)
    key = (
        F.when(bucket < 10, -1)
        .when(bucket < 14, -2)
        .when(bucket < 347, -3)
        .when(bucket < 500, None)
        .otherwise(id_col)
    )
    sales = spark.range(total_rows, numPartitions=16).select(
        key.alias("sellerid"),
        *[id_col.alias(name) for name in sketches.JOIN_KEYS if name != "sellerid"],
    )
    hot_keys = sketches.hot_join_keys(sales).collect()
    assert {(row.column_name, row.total_rows) for row in hot_keys} == {
        ("sellerid", total_rows)
    }
    assert {row.key_value: row.rows_estimate for row in hot_keys} == pytest.approx(
        {-1: 10_000, -3: 333_000}, abs=0.0025 * total_rows
    )


def test_sales_hot_key_estimates_are_within_error_bounds(spark, data_dir):
    join_keys = ", ".join(sketches.JOIN_KEYS)
    counts_sql = f"SELECT name, value, count(*) FROM (UNPIVOT ticket_sales ON {join_keys}) GROUP BY ALL"
    exact = {
        (name, value): count
        for name, value, count in run_sql(data_dir, counts_sql).fetchall()
    }
    hot_keys = sketches.approx_hot_join_keys(spark, data_dir).collect()
    total_rows = hot_keys[0].total_rows
    assert {key for key, count in exact.items() if count >= total_rows / 100} <= {
        row[:2] for row in hot_keys
    }
    for name, value, estimate, _ in hot_keys:
        assert exact[name, value] >= total_rows / 200
        assert abs(estimate - exact[name, value]) <= total_rows / 400
