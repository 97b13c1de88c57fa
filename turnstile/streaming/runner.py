"""Shared streaming utilities: the file source, checkpointing and exactly-once micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.schemas import SCHEMAS
from turnstile.scratch import materialize, scratch_scope
from turnstile.session import settings

DEFAULT_BATCH_BYTES = 256 * 1024**3
STATE_PARTITIONS_SETTING = "spark.turnstile.statePartitions"


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. On restart, Spark replays an uncommitted batch with the same rows."""

    rows: DataFrame
    number: int
    checkpoint: str

    def receipt(self, table: Table) -> str:
        """Return the commit marker path that makes this batch's write to ``table`` idempotent."""
        return f"{self.checkpoint}/receipts/{table.name}/{self.number}"


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    extract: str,
    max_batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under ``input_dir`` using the extract's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[extract])
        .option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default Spark ignores files that are a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(input_dir)
    )


def start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[MicroBatch], None],
    trigger_interval: str | None,
    stateful: bool = False,
) -> StreamingQuery:
    """Start a streaming query from its checkpoint in the lake.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes the available data and terminates, which suits scheduled runs. A ``stateful``
    stream is an aggregation whose batches contain the updated totals. These are materialized to
    scratch storage first, so state is updated only once however often a batch is read. Scratch
    files are deleted after each batch.
    """
    checkpoint = f"{lake.state_folder()}/checkpoints/{name}"

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            # Use the lake's session, because AQE is disabled in a stateful stream's own session.
            process_batch(
                MicroBatch(
                    materialize(batch_df, lake.spark) if stateful else batch_df,
                    batch_id,
                    checkpoint,
                )
            )

    writer = (
        stream.writeStream.queryName(f"{lake.database}.{name}")
        .outputMode("update" if stateful else "append")
        .option("checkpointLocation", checkpoint)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(run_batch)
    )
    state_settings = (
        _get_state_settings(lake.spark, keeps_running=bool(trigger_interval))
        if stateful
        else {}
    )
    with settings(stream.sparkSession, state_settings):
        return writer.start()


def _get_state_settings(spark: SparkSession, keeps_running: bool) -> dict[str, object]:
    """Return the state store settings.

    The state partition count is fixed at first start and defaults to the session's shuffle
    partition count.
    """
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return {
        "spark.sql.shuffle.partitions": spark.conf.get(
            STATE_PARTITIONS_SETTING, default_partitions
        ),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        # A short run ends before Spark takes a snapshot, so each start would replay all changelogs.
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": keeps_running,
        # The row count is only used for a metric and costs a lookup before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    }


def refresh_and_read(lake: Lake, table: Table) -> DataFrame:
    """Refresh and read a table that other jobs may have rewritten since the stream last read it."""
    lake.refresh(table)
    return lake.read(table)


def get_months_in_window(
    df: DataFrame, time_column: str, before: timedelta, after: timedelta
) -> list[date]:
    """Return the distinct months that overlap the window around each row's timestamp.

    A late-arriving row adds only the months of its own window, not those in between.
    """
    bounds = F.col(time_column) - before, F.col(time_column) + after
    first_month, last_month = (F.trunc(bound.cast("date"), "month") for bound in bounds)
    months = df.select(
        F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    )
    return [month for (month,) in months.distinct().collect()]
