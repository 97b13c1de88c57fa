"""Exact quantiles computed without loading an entire group into memory."""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.copies import count_row_occurrences
from turnstile.operators.ordered import OrderedGroups
from turnstile.scratch import materialize

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame, keys: list[str], value_col: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Return ``group_size`` and one column per named fraction for each group, ignoring null values.

    A quantile is the smallest value whose cumulative frequency reaches the given fraction. Values
    are not interpolated, so the median of an even-sized group is the lower middle value.
    """
    histogram = count_row_occurrences(
        df.select(*keys, value_col).dropna(subset=[value_col]), "_count"
    )
    return histogram_quantiles(
        materialize(histogram), keys, value_col, "_count", fractions
    )


def histogram_quantiles(
    histogram: DataFrame,
    keys: list[str],
    value_col: str,
    count_col: str,
    fractions: Mapping[str, Fraction],
) -> DataFrame:
    """Compute ``exact_quantiles`` from pre-aggregated counts with one row per group and value."""
    cumulative_df = (
        OrderedGroups.of(
            histogram.select(*keys, value_col, count_col), keys, [value_col]
        )
        .with_sum_before("_smaller", F.col(count_col))
        .with_total("group_size", F.col(count_col))
        .rows()
    )
    cum_count = F.col("_smaller") + F.col(count_col)
    size = F.col("group_size")
    quantiles = [
        F.min(
            F.when(cum_count * q.denominator >= size * q.numerator, F.col(value_col))
        ).alias(name)
        for name, q in fractions.items()
    ]
    return cumulative_df.groupBy(*keys).agg(F.max(size).alias("group_size"), *quantiles)
