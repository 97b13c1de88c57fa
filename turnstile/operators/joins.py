"""Join helpers that handle key skew and minimize shuffled data."""

from collections.abc import Iterable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.scratch import materialize

_MAX_PARTITIONS = 2**31 - 1

# Ids are aggregated into this many bins, then split into ranges at the widest gaps between bins.
_ID_BINS = 4096
MAX_ID_RANGES = 16


def clear_output_partitioning(rows: DataFrame) -> DataFrame:
    """Return the same rows with their key partitioning hidden from the Spark planner.

    Adaptive query execution splits skewed join partitions only if both sides come directly from
    a shuffle and no downstream operator relies on the join's partitioning. Use this between a join
    and an aggregation on the same key. The ``coalesce`` merges no partitions and moves no data.
    """
    return rows.coalesce(_MAX_PARTITIONS)


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "left"
) -> DataFrame:
    """Join rows with arbitrarily skewed keys to a lookup table that has few rows per key.

    Spark broadcasts the table if its measured size is small enough. Otherwise both sides are
    shuffled, even if the table was just aggregated by the key, and hot keys are split across tasks.
    """
    return rows.join(clear_output_partitioning(table), on, how)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, on: str | list[str] | Column
) -> DataFrame:
    """Semi-join rows to distinct keys. The result can safely be grouped by the join key."""
    return clear_output_partitioning(lookup(rows, keys, on, "left_semi"))


def in_ranges(key: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate for ids in any inclusive range. It pushes down to files and databases."""
    return reduce(or_, (F.col(key).between(*bounds) for bounds in ranges), F.lit(False))


def covering_range_predicate(batch: DataFrame, key: str) -> Column:
    """Build an ``in_ranges`` predicate that covers all ids in ``batch`` with a few tight ranges.

    Ids increase over time, so this lets a scan skip most of a table for a batch of recent rows,
    even if the batch includes a few much older ids.
    """
    ids = batch.select(key).dropna()
    min_id, max_id = ids.agg(F.min(key), F.max(key)).first()
    if min_id is None:
        return F.lit(False)
    bin_bits = ((max_id - min_id) // _ID_BINS).bit_length()
    binned = ids.groupBy(F.shiftright(F.col(key).cast("long"), bin_bits))
    bins = sorted(
        binned.agg(F.min(key).alias("least"), F.max(key).alias("greatest")).collect()
    )
    gaps = [
        (lower_bin.greatest, upper_bin.least) for lower_bin, upper_bin in pairwise(bins)
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_ID_RANGES - 1]
    bounds = sorted(
        [
            min_id,
            max_id,
            *(bound for gap in widest_gaps if gap[1] - gap[0] > 1 for bound in gap),
        ]
    )
    return in_ranges(key, zip(bounds[::2], bounds[1::2]))


def filter_by_ids(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the ids in ``batch``, scanning only the ranges that cover them."""
    return filter_by_keys(
        rows.where(covering_range_predicate(batch, key)),
        batch.select(key).distinct(),
        key,
    )


def distinct_except(rows: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows that are not in ``existing``, using null-safe equality.

    Equivalent to ``subtract``, but uses one aggregation so that both sides are partially
    deduplicated before the shuffle.
    """
    combined = rows.withColumn("_held", F.lit(False)).unionByName(
        existing.select(*rows.columns, F.lit(True).alias("_held"))
    )
    distinct_rows = combined.groupBy(*rows.columns).agg(
        F.bool_or("_held").alias("_held")
    )
    return distinct_rows.where(~F.col("_held")).drop("_held")


def filter_new_keys(source: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return all source rows whose integer id is not in ``existing``, treating null as an id.

    Only the id columns are compared, packed into one 64-bit mask per 64 consecutive ids to keep
    the shuffle small. Full rows are then read only from the ranges that cover the new ids.
    """
    id_col = F.col(key).cast("long")
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.zeroifnull(id_col % 64).cast("int")
    )
    block = F.shiftright(id_col, 6).alias("block")
    id_bits = source.select(block, bit.alias("offered")).unionByName(
        existing.select(block, bit.alias("held")), allowMissingColumns=True
    )
    new_id_mask = F.bit_or("offered").bitwiseAND(
        F.bitwise_not(F.zeroifnull(F.bit_or("held")))
    )
    new_ids = materialize(
        id_bits.groupBy("block")
        .agg(new_id_mask.alias("mask"))
        .where(F.col("mask") != 0)
        .withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.getbit("mask", "place") == 1)
        .select((F.col("block") * 64 + F.col("place")).alias(key))
    )
    predicate = covering_range_predicate(new_ids, key)
    if not new_ids.where(F.col(key).isNull()).isEmpty():
        predicate |= F.col(key).isNull()
    return filter_by_keys(
        source.where(predicate), new_ids.toDF("_id"), id_col.eqNullSafe(F.col("_id"))
    )
