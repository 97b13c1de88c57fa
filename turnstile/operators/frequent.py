"""Approximate most frequent values per column, computed in one pass without shuffling rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With this many counters, a sketch's count error is below 0.05% of the total row count.
_COUNTERS = 4096
# A single task merges the sketches, so their number must not grow with the input size.
_MAX_SKETCHES = 8192


def frequent_values(df: DataFrame, top: int) -> DataFrame:
    """Return one row with ``total_rows`` and an array of ``top`` (item, count) pairs per column."""
    sketches = [
        F.expr(f"approx_top_k(`{name}`, {top}, {_COUNTERS})").alias(name)
        for name in df.columns
    ]
    return df.coalesce(_MAX_SKETCHES).agg(F.count("*").alias("total_rows"), *sketches)
