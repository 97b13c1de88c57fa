"""Write pages to indexed WARC files and read back the records selected by a query.

An archive is a directory of ``.warc.gz`` files and a Parquet table, ``index``, with each record's
file, offset, length, URL and digest. Only indexed files belong to the archive: each task attempt
writes its own files, and Spark commits the index rows of just one attempt. Use ``index_files`` to
index files from other crawlers.
"""

import sys
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile import files
from turnstile.llm.batches import (
    SLICE_BYTES,
    arrow_schema,
    prepare_workers,
    to_record_batch,
    iter_slices,
)
from turnstile.llm.columns import text_or_empty
from turnstile.llm.tables import read_table
from turnstile.llm.warc.ranges import (
    Extent,
    read_extents,
    iter_gzip_members,
    resolve_filesystem,
)
from turnstile.llm.warc.records import (
    RESPONSE,
    REVISIT,
    Capture,
    parse_record,
    read_record,
    write_record,
)
from turnstile.operators.joins import lookup
from turnstile.scratch import materialize, create_scratch_dir

# Smaller payloads take less space than the revisit headers that would replace them.
MIN_REVISIT_BYTES = 100
# File size recommended by the WARC standard.
MAX_FILE_BYTES = 1_000_000_000

_TASK_BYTES = 64 << 20
_INDEX_SCHEMA = (
    "page_id long, url string, payload_digest string, record_type string, "
    "file string, offset long, length long"
)
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id long, target_uri string, "
    "payload_digest string, refers_to_record string, payload binary"
)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return (capture, payload, original) rows, linking each duplicate to its original capture.

    Duplicates are detected by digest alone and joined back one-to-one. This avoids skew from
    shuffling all payloads of a heavily duplicated page to a single task.
    """
    payload = text_or_empty("html").cast("binary")
    page_id = F.col("page_id").cast("long")
    digest = F.sha2(payload, 256)
    capture = F.struct(page_id.alias("page_id"), "url", digest.alias("digest"))
    captures = pages.select(capture.alias("capture"), payload.alias("payload"))

    candidates = captures.where(F.length("payload") >= min_revisit_bytes)
    digests = materialize(candidates.select("capture")).select(
        "capture", "capture.digest"
    )
    originals = digests.groupBy("digest").agg(
        F.min("capture").alias("original"), F.count("*").alias("pages")
    )
    joined = lookup(digests, originals.where("pages > 1"), "digest", "inner")
    duplicates = (
        joined.where("capture != original").select("capture", "original").distinct()
    )
    return lookup(captures, materialize(duplicates), "capture")


class _GzipMember(NamedTuple):
    capture: Capture
    record_type: str
    content: bytes


def _build_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[_GzipMember]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["payload"])
    )
    for row in chain.from_iterable(chunk.to_pylist() for chunk in chunks):
        capture = Capture(**row["capture"])
        original = Capture(**row["original"]) if row["original"] else None
        content = write_record(capture, date, row["payload"], original)
        yield _GzipMember(capture, REVISIT if original else RESPONSE, content)


def _write_members(
    members: Iterator[_GzipMember], archive_dir: str, max_bytes: int
) -> Iterator[tuple]:
    """Write records, rolling over to a new file at ``max_bytes``, and yield their index rows."""
    for first_member in members:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        file_system, path = resolve_filesystem(f"{archive_dir}/{file_name}")
        with file_system.open_output_stream(
            f"{path}.open", None, buffer_size=SLICE_BYTES
        ) as sink:
            for capture, record_type, content in chain([first_member], members):
                sink.write(content)
                yield (*capture, record_type, file_name, offset, len(content))
                offset += len(content)
                if offset >= max_bytes:
                    break
        file_system.move(f"{path}.open", path)


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += sum(map(sys.getsizeof, row))
        if batch_bytes >= SLICE_BYTES:
            yield to_record_batch(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield to_record_batch(batch, schema)


def write_archive(
    pages: DataFrame,
    parent_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> str:
    """Write (page_id, url, html) rows to a new archive under ``parent_dir`` and return its path.

    Executors must be able to access the path through Arrow: a shared mount, HDFS, S3, GCS or Azure.
    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id (then
    URL, nulls first) becomes a response record and the rest become revisit records. Every row
    produces one record, so duplicate rows produce identical records.

    The payload is the UTF-8 encoded HTML, with no size limit, or empty if the HTML is null. A null
    URL is written as ``about:blank`` and a null id is omitted. Other columns are ignored. Empty
    input produces an empty index and no WARC files.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    archive_dir = files.create_owned_folder(spark, parent_dir)
    schema = arrow_schema(_INDEX_SCHEMA)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            _write_members(
                _build_gzip_members(batches, date), archive_dir, max_file_bytes
            ),
            schema,
        )

    index = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{archive_dir}/index")
    return archive_dir


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read an archive's index, resolving file paths against its current location.

    Filter or join the result to select records.
    """
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")
    return index.withColumn(
        "file", F.concat(F.lit(f"{files.qualify_path(spark, archive_dir)}/"), "file")
    )


def _scan_index_rows(file: str) -> Iterator[tuple]:
    try:
        for extent, content in iter_gzip_members(file):
            record = parse_record(content)
            digest = record.payload_digest
            if not digest and record.record_type != REVISIT:
                digest = sha256(record.payload).hexdigest()
            yield (
                record.page_id,
                record.target_uri,
                digest,
                record.record_type,
                *extent,
            )
    except (KeyError, ValueError, zlib.error) as exc:
        raise ValueError(f"{file} is damaged: {exc!r}") from exc


def index_files(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Index all ``.warc.gz`` files under a directory, using the same schema as ``read_index``.

    Each file is streamed once, record by record, without a shuffle. Save the result so later jobs
    can fetch only the records they need. Every record gets a row regardless of type, including
    duplicates; missing headers are null. The digest comes from the record header, with any
    ``sha256:`` prefix removed, and falls back to the payload's SHA-256 for non-revisit records.

    Each record must be a separate gzip member, as is standard for crawlers. A nonconforming or
    corrupt file raises an error naming the file. If no files match, the index is empty.
    """
    prepare_workers(spark)
    schema = arrow_schema(_INDEX_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return _to_record_batches(
            chain.from_iterable(map(_scan_index_rows, paths)), schema
        )

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return (
        reader.load(warc_dir, "binaryFile")
        .select("path")
        .mapInArrow(scan_partition, _INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the record for each index row, with the fields of ``Record`` as columns.

    Rows are sorted by file and offset so adjacent records can be fetched in a single read. A
    corrupt record raises an error.
    """
    spark = index.sparkSession
    schema = arrow_schema(_RECORD_SCHEMA)
    prepare_workers(spark)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extents = (Extent(**row) for batch in batches for row in batch.to_pylist())
        return _to_record_batches(map(read_record, read_extents(extents)), schema)

    byte_ranges = index.select(*Extent._fields)
    # Spark would size partitions by the index, which is tiny compared to the data it references.
    total_bytes = byte_ranges.agg(F.zeroifnull(F.sum("length"))).first()[0]
    num_partitions = max(
        total_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
    )
    partitioned = byte_ranges.repartitionByRange(num_partitions, "file", "offset")
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, _RECORD_SCHEMA
    )


def measure_payloads(index: DataFrame) -> DataFrame:
    """Read an entire archive and compute each page's payload size and digest from the stored bytes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and, for revisits,
    the original page id in ``refers_to``. Size and digest are null for a revisit whose response
    record is missing.
    """
    records = materialize(
        read_records(index).select(
            "page_id",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            "record_type",
            F.coalesce("refers_to_record", "record_id").alias("holder"),
        )
    )
    responses = records.where(F.col("record_type") == RESPONSE)
    revisits = records.where(F.col("record_type") == REVISIT)
    originals = (
        responses.withColumnRenamed("page_id", "refers_to")
        .drop("record_type")
        .distinct()
    )
    resolved = lookup(
        revisits.select("page_id", "record_type", "holder"), originals, "holder"
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("holder")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a corpus's pages to scratch storage, read them back, and return payload metrics."""
    archive_dir = write_archive(
        read_table(spark, data_dir, "pages"), create_scratch_dir(spark)
    )
    return measure_payloads(read_index(spark, archive_dir))
