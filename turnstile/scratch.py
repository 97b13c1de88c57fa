"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from turnstile import files

_current_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The library's corner of the folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{files.qualify_path(spark, checkpoint_dir)}/turnstile"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage, deleted when the innermost active scope exits.

    Call ``files.remove_owned_folder`` to delete it earlier.
    """
    scratch_dir = files.create_owned_folder(spark, get_scratch_root(spark))

    def remove_scratch_dir() -> None:
        if files.is_owned_folder(scratch_dir):
            files.remove_owned_folder(spark, scratch_dir)

    register_cleanup(remove_scratch_dir)
    return scratch_dir


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the innermost scope exits. No-op if no scope is active."""
    if scope := _current_scope.get():
        scope.callback(callback)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories and lakes created in a ``with`` block when it exits.

    DataFrames that read them become unusable, so write or show results inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet on shared storage and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so later joins broadcast
    the result exactly when it is small enough. Pass ``spark`` to read it in another session.
    """
    spark = spark or rows.sparkSession
    scratch_dir = create_scratch_dir(spark)
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)
