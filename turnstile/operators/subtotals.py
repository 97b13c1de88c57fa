"""Subtotals along a hierarchy of columns."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from turnstile.session import create_literal_df


def group_by_grain(df: DataFrame, keys: list[str], grains: list[str]) -> GroupedData:
    """Group like ``rollup``, adding a ``grain`` column to distinguish subtotals from null keys.

    ``grains[n]`` names the grouping by the first n keys. Unlike ``rollup``, this adds a placeholder
    row to produce a grand total even for empty input, so aggregate with sums, not row counts. Each
    row is replicated once per grain, so pre-aggregate the input by all keys.
    """
    grain = F.col("grain")
    grouping_cols = [
        F.when(grain.isin(grains[depth:]), F.col(key)).alias(key)
        for depth, key in enumerate(keys, start=1)
    ]
    grand_total = create_literal_df(
        df.sparkSession, [{"grain": grains[0]}], "grain string"
    )
    return (
        df.withColumn("grain", F.explode(F.lit(grains)))
        .unionByName(grand_total, allowMissingColumns=True)
        .groupBy(grain, *grouping_cols)
    )
