"""Schemas and helpers for corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.extracts import get_extract_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, which is expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(get_extract_path(data_dir, name))


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` labels, for use in broadcast joins."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
