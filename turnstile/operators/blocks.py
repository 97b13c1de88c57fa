"""Join a large DataFrame to several large lookup tables while shuffling it only once.

Chained joins shuffle the rows once per join key, and the rows get wider with each join. Instead,
this module partitions the rows into equal-sized blocks and replicates to each block the lookup
rows it references. All joins for a block then run in one task. A hot key costs one lookup row
per block.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnstile.operators.joins import lookup
from turnstile.scratch import materialize

BLOCK_ROWS_SETTING = "spark.turnstile.blockRows"

_DEFAULT_BLOCK_ROWS = 1_000_000
_BLOCKS_PER_CORE = 2
_BLOCK_COLUMN = "_block"
_MASK_BITS = 64


def _get_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(_DEFAULT_BLOCK_ROWS)))


def fits_one_block(df: DataFrame) -> bool:
    """Return whether ``df`` fits in one block, in which case avoiding shuffles is not worth it."""
    return df.count() <= _get_block_rows(df.sparkSession)


@dataclass(frozen=True)
class Blocks:
    """A DataFrame whose rows are each tagged with the ID of one of ``count`` blocks."""

    rows: DataFrame
    count: int

    @classmethod
    def cut(cls, df: DataFrame, group_cols: list[str], salt: Column) -> "Blocks":
        """Assign rows to blocks in ``group_cols`` order.

        ``group_cols`` must be non-null and have bounded cardinality. ``salt`` is a hash that splits
        a large group across blocks. ``df`` is read several times, so it must be deterministic.
        """
        spark = df.sparkSession
        offset = F.sum("_size").over(Window.orderBy(*group_cols)) - F.col("_size")
        sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
        groups = materialize(sizes.withColumn("_first", offset))
        total_rows = groups.agg(F.sum("_size")).first()[0] or 1
        min_blocks = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
        num_blocks = max(math.ceil(total_rows / _get_block_rows(spark)), min_blocks)
        position = F.col("_first") + F.pmod(salt, F.col("_size"))
        block_id = F.floor(position / math.ceil(total_rows / num_blocks)).cast("int")
        return cls(
            lookup(df, groups, group_cols).select(
                *df.columns, block_id.alias(_BLOCK_COLUMN)
            ),
            num_blocks,
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by block ID, with one partition per block."""
        return df.repartitionById(self.count, F.col(_BLOCK_COLUMN))

    def supply(self, table: DataFrame, key: str, *foreign_keys: str) -> DataFrame:
        """Replicate each row of ``table`` to the blocks whose ``foreign_keys`` reference its key.

        As the block count grows, more blocks reference the same key. Each key is therefore joined
        with one bitmask per 64 blocks, and only the matching rows are replicated per block.
        """
        bit_index = F.col(_BLOCK_COLUMN) % _MASK_BITS
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        key_masks = (
            self.rows.select(
                F.explode(F.array(*foreign_keys)).alias(key), _BLOCK_COLUMN
            )
            .groupBy(key, (F.col(_BLOCK_COLUMN) - bit_index).alias("_base"))
            .agg(F.bit_or(bit).alias("_mask"))
        )
        # Force a sort-merge join: Spark estimates the size of key_masks from its source, and might
        # otherwise broadcast all of it.
        matched = lookup(key_masks, table.hint("merge"), key, "inner")
        bit_indices = F.sequence(F.lit(0), F.lit(min(self.count, _MASK_BITS) - 1))
        return self.deal(
            matched.withColumn("_place", F.explode(bit_indices))
            .where(F.getbit("_mask", "_place") == 1)
            .select(
                *table.columns, (F.col("_base") + F.col("_place")).alias(_BLOCK_COLUMN)
            )
        )


def lookup_in_block(dealt: DataFrame, supplied: DataFrame, key: str) -> DataFrame:
    """Left-join the outputs of ``Blocks.deal`` and ``Blocks.supply`` without a shuffle."""
    return dealt.join(supplied.hint("merge"), [key, _BLOCK_COLUMN], "left")
