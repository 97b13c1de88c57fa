"""File format options and conversions that preserve types and values across writes and reads."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BRONZE_FORMAT_SETTING = "spark.turnstile.bronzeFormat"

# Spark 4 ships its Avro reader and writer under this name even without the spark-avro package.
BUNDLED_AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

_FORMAT_OPTIONS = {
    # Spreadsheet-style CSV: doubled quotes, multiline quoted fields and no whitespace trimming.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"mode": "FAILFAST"},
}
_WIDENED_COMMENT_PREFIX = "widened from "
_END_MARKER = "~"
_END_MARKER_COMMENT = f"a final {_END_MARKER} is not part of the value"


def get_bronze_format(spark: SparkSession) -> str:
    """Return the format for new bronze tables: Avro if spark-avro is available, else Parquet.

    Set ``spark.turnstile.bronzeFormat`` to ``avro`` or ``parquet`` to override this default.
    """
    configured_format = spark.conf.get(BRONZE_FORMAT_SETTING, None)
    if configured_format not in (None, "avro", "parquet"):
        raise ValueError(
            f"{BRONZE_FORMAT_SETTING} must be avro or parquet, not {configured_format!r}"
        )
    try:
        spark.read.format("avro").schema("id int").load([])
    except AnalysisException:
        return BUNDLED_AVRO if configured_format == "avro" else "parquet"
    return configured_format or "avro"


def is_avro(file_format: str) -> bool:
    """Return whether a format is Avro, by either its short name or its class name."""
    return file_format in ("avro", BUNDLED_AVRO)


def options(file_format: str) -> dict[str, str]:
    """Return the options used to register a table in the given format."""
    return _FORMAT_OPTIONS.get(file_format, {"compression": "snappy"})


def to_storage_types(df: DataFrame, file_format: str) -> DataFrame:
    """Widen small integers to Avro's 32-bit minimum, recording the original type in a comment."""
    if not is_avro(file_format):
        return df
    for name, dtype in df.dtypes:
        if dtype in ("tinyint", "smallint"):
            widened_df = df.withColumn(name, F.col(name).cast("int"))
            df = widened_df.withMetadata(
                name, {"comment": _WIDENED_COMMENT_PREFIX + dtype}
            )
    return df


def add_end_markers(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
    """Append an end marker to partition values with a trailing space when using a Hive metastore.

    The metastore's backing database ignores trailing spaces, so it rejects ``month=NOV `` as a
    duplicate of ``month=NOV``. Values ending in the marker get another to keep this reversible.
    """
    if not _has_metastore(df.sparkSession):
        return df
    for name, dtype in df.dtypes:
        if name in partition_columns and dtype == "string":
            marked_col = F.regexp_replace(
                name, rf"[ {_END_MARKER}]\z", f"$0{_END_MARKER}"
            )
            df = df.withColumn(name, marked_col).withMetadata(
                name, {"comment": _END_MARKER_COMMENT}
            )
    return df


def strip_end_marker(spark: SparkSession, value: str | None) -> str | None:
    """Reverse ``add_end_markers`` for a value parsed from a partition name."""
    return value.removesuffix(_END_MARKER) if value and _has_metastore(spark) else value


def _has_metastore(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") == "hive"


def from_storage_types(df: DataFrame) -> DataFrame:
    """Restore the types and values changed by ``to_storage_types`` and ``add_end_markers``."""
    for field in df.schema:
        comment = field.metadata.get("comment", "")
        if comment.startswith(_WIDENED_COMMENT_PREFIX):
            narrowed_col = F.col(field.name).cast(
                comment.removeprefix(_WIDENED_COMMENT_PREFIX)
            )
            df = df.withColumn(field.name, narrowed_col)
        elif comment == _END_MARKER_COMMENT:
            df = df.withColumn(
                field.name, F.regexp_replace(field.name, rf"{_END_MARKER}\z", "")
            )
    return df
