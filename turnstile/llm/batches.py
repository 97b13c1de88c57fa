"""Helpers for running NumPy and Arrow code on executors in batches of a few megabytes."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import turnstile
from turnstile import files
from turnstile.scratch import get_scratch_root

# Bounds worker memory: the intermediate arrays for a slice take tens of times its size.
SLICE_BYTES = 1 << 21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on executors and limit the Arrow batch size.

    Spark's default batches are up to 64 MB, with several copies held off-heap. A batch size
    already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors as a zip file, so it need not be installed on them."""
    package_dir = Path(turnstile.__file__).parent
    with _shipping_lock:
        # If the package is not a directory, it is in an archive that spark-submit already distributed.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = files.create_owned_folder(spark, get_scratch_root(spark))
        path = f"{folder}/turnstile_{files.unique_name()}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a non-empty sequence of rows to an Arrow record batch."""
    return pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Split a string or list array into slices of about ``SLICE_BYTES``, never splitting a value."""
    if pa.types.is_list(values.type) or pa.types.is_large_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    slice_ids = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // SLICE_BYTES
    offsets = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(offsets))


def arrow_struct_column(
    spark: SparkSession,
    values: Column,
    compute: Callable[[pa.Array], Sequence],
    schema_ddl: str,
) -> Column:
    """Build a struct column with an Arrow UDF. ``compute`` maps each slice to one array per field.

    Only ``values`` is serialised to Python, so the other columns can be of any size and type.
    """
    prepare_workers(spark)
    schema = arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch):
                yield pa.record_batch(
                    list(compute(batch[row_slice])), schema=schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(
        process_batches, StructType.fromDDL(schema_ddl)
    ).asNondeterministic()(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values, in the format of ``lengths_to_offsets``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Unsigned 64-bit hashes are reinterpreted as Spark's signed longs."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
