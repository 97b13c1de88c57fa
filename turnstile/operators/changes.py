"""Change data capture (CDC) logs: records that insert, update or delete rows by key.

Each record has ``changeid``, ``changetype`` and ``changetime``, followed by the full row after
the change. Only the latest record per key matters, so logs may contain duplicate or out-of-order
records, and applying a log is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.operators.copies import first_row_per_key
from turnstile.operators.joins import lookup, covering_range_predicate

INSERT, UPDATE, DELETE = "I", "U", "D"
CHANGE_ORDER = ["changetime", "changeid"]


def filter_known_changes(changes: DataFrame) -> DataFrame:
    """Return the insert, update and delete records."""
    return changes.where(F.col("changetype").isin(INSERT, UPDATE, DELETE))


def filter_unknown_changes(changes: DataFrame) -> DataFrame:
    """Return records with a null or unrecognized change type, for manual review."""
    return changes.where(
        ~F.coalesce("changetype", F.lit("")).isin(INSERT, UPDATE, DELETE)
    )


def get_latest_changes(changes: DataFrame, key: str) -> DataFrame:
    """Return the latest valid change record for each key."""
    return first_row_per_key(
        filter_known_changes(changes), key, [F.desc(name) for name in CHANGE_ORDER]
    )


def get_upsert_rows(latest_changes: DataFrame, like: DataFrame) -> DataFrame:
    """Return the inserted and updated rows, projected to the columns of ``like``."""
    columns = [
        (
            field.name
            if field.name in latest_changes.columns
            else F.lit(None).cast(field.dataType).alias(field.name)
        )
        for field in like.schema
    ]
    return latest_changes.where(F.col("changetype") != DELETE).select(*columns)


def apply_changes(df: DataFrame, latest_changes: DataFrame, key: str) -> DataFrame:
    """Apply the output of ``get_latest_changes`` to ``df``. Unchanged keys keep all their rows.

    Only rows in the key ranges covering the changes are joined; the rest are not shuffled.
    """
    in_range = covering_range_predicate(latest_changes, key)
    unchanged = lookup(df.where(in_range), latest_changes.select(key), key, "left_anti")
    out_of_range = df.where(~in_range | F.col(key).isNull())
    return out_of_range.unionByName(unchanged).unionByName(
        get_upsert_rows(latest_changes, like=df)
    )
