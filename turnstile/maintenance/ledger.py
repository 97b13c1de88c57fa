"""Track applied changes so that merges tolerate late, duplicate and out-of-order CDC batches.

A ledger stores only the key and log position of each applied change. A change that is not newer
than the last one applied for its key is ignored, so a late arrival cannot undo a newer change or
restore a deleted row. A merge writes its ledger last: retrying an interrupted batch reapplies the
same changes, which is idempotent. Reloading from bronze clears the ledger.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table, applied_changes
from turnstile.lake.writes import append
from turnstile.operators.changes import (
    CHANGE_ORDER,
    get_latest_changes,
    filter_unknown_changes,
)
from turnstile.operators.joins import lookup, filter_by_ids
from turnstile.schemas import get_key_column
from turnstile.scratch import materialize
from turnstile.session import run_concurrently


def get_pending_changes(
    lake: Lake, entity: str, log: DataFrame, quarantine: Table
) -> DataFrame:
    """Return the latest change per key, unless it or a newer one is already in the ledger.

    Changes of unknown type are written to ``quarantine`` only once, even if redelivered.
    """
    pending_changes, _ = run_concurrently(
        lake.spark,
        lambda: materialize(_filter_unapplied_changes(lake, entity, log)),
        lambda: _quarantine_unknown_changes(lake, quarantine, log),
    )
    return pending_changes


def record_applied_changes(lake: Lake, entity: str, changes: DataFrame) -> None:
    """Append changes that have been applied to silver to the ledger."""
    append(
        lake,
        applied_changes(entity),
        changes.select(get_key_column(entity), *CHANGE_ORDER),
    )


def exclude_superseded_rows(lake: Lake, entity: str, df: DataFrame) -> DataFrame:
    """Filter out incoming rows that an applied change has already corrected or deleted."""
    key = get_key_column(entity)
    ledger = applied_changes(entity)
    if not lake.exists(ledger):
        return df
    lake.refresh(ledger)
    superseded_keys = filter_by_ids(lake.read(ledger), df, key).select(key)
    return materialize(lookup(df, superseded_keys, key, "left_anti"))


def _filter_unapplied_changes(lake: Lake, entity: str, log: DataFrame) -> DataFrame:
    key = get_key_column(entity)
    ledger = applied_changes(entity)
    latest_changes = get_latest_changes(log, key)
    if not lake.exists(ledger):
        return latest_changes
    lake.refresh(ledger)
    position = F.struct(*CHANGE_ORDER)
    applied = filter_by_ids(lake.read(ledger), log, key)
    return (
        latest_changes.join(
            applied.groupBy(key).agg(F.max(position).alias("_reached")), key, "left"
        )
        .where(F.col("_reached").isNull() | (position > F.col("_reached")))
        .drop("_reached")
    )


def _quarantine_unknown_changes(lake: Lake, quarantine: Table, log: DataFrame) -> None:
    unknown_changes = filter_unknown_changes(log).distinct()
    if lake.exists(quarantine):
        unknown_changes = unknown_changes.join(
            lake.read(quarantine), "changeid", "left_anti"
        )
    append(lake, quarantine, unknown_changes)
