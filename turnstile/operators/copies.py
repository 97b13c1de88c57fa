"""Utilities for duplicate rows and keys. The source databases do not enforce uniqueness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 4096


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns. Duplicate rows have the same hash."""
    # Spark's hashes skip nulls, so null flags are needed to distinguish (x, null) from (null, x).
    return F.xxhash64(*df.columns, *[F.col(name).isNull() for name in df.columns])


def count_row_occurrences(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias(count_col))


def repeat_rows(
    df: DataFrame, num_copies: Column, number: str | None = None, spread: bool = False
) -> DataFrame:
    """Emit each row ``num_copies`` times (at least 1), numbered from 1 in ``number`` if given.

    Copies are generated in chunks to bound memory use. With ``spread``, the chunks are first
    repartitioned across the cluster. This costs a shuffle, but is worthwhile when a single row
    may expand into a large share of the output.
    """
    chunk_starts = F.sequence(F.lit(1), num_copies, F.lit(COPIES_PER_CHUNK))
    chunks = df.withColumn("_start", F.explode(chunk_starts))
    if spread:
        # Distribute each row's chunks round-robin, starting from its current partition.
        target = F.spark_partition_id() + F.floor(F.col("_start") / COPIES_PER_CHUNK)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartitionById(
            num_partitions, F.pmod(target, num_partitions).cast("int")
        )
    copy_numbers = F.sequence(
        "_start", F.least(num_copies, F.col("_start") + (COPIES_PER_CHUNK - 1))
    )
    return chunks.withColumn(number or "_number", F.explode(copy_numbers)).drop(
        "_start", "_number"
    )


def first_row_per_key(df: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark reduces each partition to one row per key before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, sorting by all columns from left to right, ascending, nulls last.

    The result depends only on the values, so it is deterministic regardless of row order or how
    many times a table was loaded.
    """
    return first_row_per_key(df, key, [F.asc_nulls_last(name) for name in df.columns])
