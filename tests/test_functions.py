"""Test column expressions against hand-computed values."""

from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from tests.support import frame
from turnstile.functions.dates import month_number, time_bucket
from turnstile.functions.money import commission_percent, sale_amount
from turnstile.functions.text import ascii_lower, ascii_upper, full_name

SALE_SCHEMA = "pricepaid decimal(8,2), qtysold smallint, commission decimal(8,2)"


@pytest.mark.parametrize(
    ("sale", "expected"),
    [
        (("100.00", 2, "15.00"), ("200.00", "7.50", "8.00")),
        (("728.00", 4, "109.20"), ("2912.00", "3.75", "4.00")),
        (("100.00", -2, "15.00"), ("-200.00", "-7.50", "-8.00")),
        (("200.00", 1, "0.01"), ("200.00", "0.01", "0.00")),
        (("200.01", 1, "0.01"), ("200.01", "0.00", "0.00")),
        (("0.01", 1, "999999.99"), ("0.01", "9999999900.00", "9999999900.00")),
        (("999999.99", 32767, "1.00"), ("32766999672.33", "0.00", "0.00")),
        (("0.00", 3, "1.00"), ("0.00", None, None)),
        (("5.00", None, "1.00"), (None, None, None)),
    ],
)
def test_sale_amount_and_commission_percentages(spark, sale, expected):
    result = frame(spark, SALE_SCHEMA, sale).select(
        sale_amount(), commission_percent(), commission_percent(ratio_places=2)
    )
    assert tuple(result.first()) == tuple(text and Decimal(text) for text in expected)


def test_price_overflow_raises(spark):
    sale_df = frame(spark, "pricepaid double, qtysold smallint", (10_000_000.0, 1))
    with pytest.raises(ArithmeticException):
        sale_df.select(sale_amount()).collect()


def test_month_number_requires_exact_match(spark):
    months = {
        "JAN": 1,
        "SEP": 9,
        "DEC": 12,
        "jan": None,
        "JAN  ": None,
        "": None,
        None: None,
    }
    df = frame(spark, "month string", *[(month,) for month in months])
    assert dict(df.select("month", month_number("month")).collect()) == months


def test_full_name_is_null_when_a_part_is_null(spark):
    users_df = frame(
        spark, "firstname string, lastname string", ("Ann", None), ("", " Lee")
    )
    assert [name for (name,) in users_df.select(full_name()).collect()] == [
        None,
        "  Lee",
    ]


def test_case_conversion_only_affects_ascii(spark):
    df = frame(spark, "text string", ("aßZİ",))
    assert tuple(df.select(ascii_upper("text"), ascii_lower("text")).first()) == (
        "AßZİ",
        "aßzİ",
    )


def test_time_buckets_use_wall_clock_time_across_dst_transition(spark):
    times = ["01:59:59", "02:00:00", "02:29:59", "02:30:00", "03:00:00"]
    df = frame(
        spark, "time timestamp_ntz", *[(f"2024-03-10T{time}",) for time in times]
    )
    buckets = [
        bucket for (bucket,) in df.select(time_bucket(F.col("time"), 30)).collect()
    ]
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 3]
