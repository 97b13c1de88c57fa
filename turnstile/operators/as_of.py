"""As-of join: match each row to the latest preceding record with the same key."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.ordered import OrderedGroups


def as_of_join(
    df: DataFrame, history: DataFrame, keys: list[str], time_col: str, inclusive: bool
) -> DataFrame:
    """Add a ``latest`` struct holding the latest preceding history record for each row's key.

    Both DataFrames must have ``keys`` and ``time_col``; the struct holds the remaining history
    columns. ``inclusive`` also matches records at exactly the row's timestamp. Ties are broken by
    the greatest values in the remaining columns. Null keys never match, and null timestamps sort
    first.

    Both sides are unioned and sorted into one timeline per key, which avoids a many-to-many join.
    The timelines of hot keys are split across tasks.
    """
    payload = F.struct(
        *[name for name in history.columns if name not in (*keys, time_col)]
    )
    right_df = history.dropna(subset=keys).select(
        *keys,
        time_col,
        F.lit(-1 if inclusive else 1).alias("_turn"),
        payload.alias("_entry")
    )
    has_key = reduce(and_, (F.col(key).isNotNull() for key in keys))
    left_df = df.where(has_key).withColumn("_turn", F.lit(0))
    timeline = left_df.unionByName(right_df, allowMissingColumns=True)
    return (
        OrderedGroups.of(timeline, keys, [time_col, "_turn", "_entry"])
        .with_previous("latest", F.col("_entry"))
        .rows()
        .where(F.col("_turn") == 0)
        .select(*df.columns, "latest")
        .unionByName(df.where(~has_key), allowMissingColumns=True)
    )
