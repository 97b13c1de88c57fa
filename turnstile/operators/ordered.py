"""Skew-tolerant window functions over groups of any size.

A standard window sorts each group in a single task. Here, the few groups that are too large for
one task are first range-partitioned into slices. The window runs within each slice, and one
summary row per slice propagates state across slice boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from turnstile.operators.joins import lookup
from turnstile.scratch import materialize

HOT_GROUP_SETTING = "spark.turnstile.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 20_000

# Slices are hash-partitioned across tasks, which is balanced only with several slices per task.
_SLICES_PER_TASK = 4
_UNSLICED = -1


def get_hot_group_threshold(spark: SparkSession) -> int:
    """Return the minimum row count at which a group is split across tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def repartition_by_range_evenly(
    df: DataFrame, columns: list[str], num_partitions: int
) -> DataFrame:
    """Repartition by range, keeping partitions balanced even when a third of the rows are equal.

    A row id acts as a tiebreaker so that equal rows can span partitions. Sorting first makes the
    ids deterministic across task retries.
    """
    with_row_ids = df.sortWithinPartitions(*df.columns).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    return with_row_ids.repartitionByRange(num_partitions, *columns, "_row").drop(
        "_row"
    )


def _split_into_slices(
    df: DataFrame, sort_columns: list[str], num_slices: int
) -> DataFrame:
    """Assign slice ids and materialize the result so that boundaries stay stable downstream."""
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = repartition_by_range_evenly(
        df, sort_columns, min(num_slices, _SLICES_PER_TASK * num_tasks)
    )
    return materialize(slices.withColumn("_slice", F.spark_partition_id()))


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, ascending with nulls first.

    Create an instance with ``of``, chain the ``with_*`` methods, and call ``rows`` for the result.
    """

    frame: DataFrame
    keys: list[str]
    order: list[str]
    sliced: bool

    @classmethod
    def of(cls, df: DataFrame, keys: list[str], order: list[str]) -> "OrderedGroups":
        """Compute group sizes in one pass over the key columns and split hot groups into slices."""
        threshold = get_hot_group_threshold(df.sparkSession)
        group_hash = F.xxhash64(*keys)
        group_sizes = df.groupBy(group_hash.alias("_group")).agg(
            F.count("*").alias("_size")
        )
        hot_groups = materialize(group_sizes.where(F.col("_size") >= threshold))
        if not (hot_row_count := hot_groups.agg(F.sum("_size")).first()[0]):
            return cls(df, keys, order, sliced=False)
        is_hot = group_hash == F.col("_group")
        hot_df, unsliced_df = (
            lookup(df, hot_groups, is_hot, how) for how in ("semi", "anti")
        )
        hot_df = _split_into_slices(
            hot_df, [*keys, *order], hot_row_count // threshold + 1
        )
        unsliced_df = unsliced_df.withColumn("_slice", F.lit(_UNSLICED))
        return cls(unsliced_df.unionByName(hot_df), keys, order, sliced=True)

    def rows(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        return self.frame.drop("_slice")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows. Subsequent operations see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def with_previous(self, name: str, value: Column) -> "OrderedGroups":
        """Add the last non-null value among the group's preceding rows."""
        sort_key = F.when(value.isNotNull(), F.struct(*self.order))
        return self._add(
            name,
            value,
            summary=F.max_by(value, sort_key),
            scan=lambda column, window: F.last(column, ignorenulls=True).over(
                _preceding_rows_frame(window)
            ),
            merge=F.coalesce,
        )

    def with_next(self, name: str, value: Column) -> "OrderedGroups":
        """Add the value from the group's next row. ``value`` must never be null."""
        return self._add(
            name,
            value,
            summary=F.min_by(value, F.struct(*self.order)),
            scan=lambda column, window: F.lead(column).over(window),
            merge=F.coalesce,
        )

    def with_sum_before(self, name: str, value: Column) -> "OrderedGroups":
        """Add the running sum over the group's preceding rows, which is zero for the first row."""
        return self._add(
            name,
            value,
            summary=F.sum(value),
            scan=lambda column, window: F.zeroifnull(
                F.sum(column).over(_preceding_rows_frame(window))
            ),
            merge=lambda within_slice, across_slices: within_slice
            + F.zeroifnull(across_slices),
        )

    def with_balance_before(
        self, name: str, delta: Column, opening: Column
    ) -> "OrderedGroups":
        """Add the running balance over the group's preceding rows, floored at zero after each row.

        This equals the unclamped running balance plus its largest deficit so far.
        """
        unclamped = opening + F.col("_changed")
        groups = self.with_sum_before("_changed", delta)._add(
            "_lowest",
            unclamped + delta,
            summary=F.min(unclamped + delta),
            scan=lambda column, window: F.min(column).over(
                _preceding_rows_frame(window)
            ),
            merge=F.least,
        )
        with_balance = groups.frame.withColumn(
            name, unclamped - F.least("_lowest", F.lit(0))
        )
        return replace(groups, frame=with_balance.drop("_changed", "_lowest"))

    def with_total(self, name: str, value: Column) -> "OrderedGroups":
        """Add the sum over the whole group."""
        return self._add(
            name,
            value,
            summary=F.sum(value),
            scan=lambda column, window: F.sum(column).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
            merge=lambda within_slice, across_slices: F.coalesce(
                across_slices, within_slice
            ),
        )

    def _add(
        self,
        name: str,
        value: Column,
        summary: Column,
        scan: Callable[[Column, WindowSpec], Column],
        merge: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Apply ``scan`` within slices and over each group's slice summaries; merge the results."""
        part_cols = [*self.keys, "_slice"] if self.sliced else self.keys
        within_slice = scan(value, Window.partitionBy(*part_cols).orderBy(*self.order))
        df = self.frame.withColumn(name, within_slice)
        if self.sliced:
            across_slices = scan(
                F.col("_summary"), Window.partitionBy(*self.keys).orderBy("_slice")
            )
            slice_state = materialize(
                self.frame.where(F.col("_slice") != _UNSLICED)
                .groupBy(*part_cols)
                .agg(summary.alias("_summary"))
                .select(
                    F.struct(*part_cols).alias("_part"), across_slices.alias("_carried")
                )
            )
            df = (
                lookup(df, slice_state, F.struct(*part_cols) == F.col("_part"))
                .withColumn(name, merge(F.col(name), F.col("_carried")))
                .drop("_part", "_carried")
            )
        return replace(self, frame=df)
