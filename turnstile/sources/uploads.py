"""Ingest sellers' bulk uploads: pipe-delimited text files with one listing per line.

The files are written by hand or by third-party software, so every field is validated against
a strict format before it is cast. Malformed lines are quarantined and never fail the load.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.formats import get_bronze_format
from turnstile.lake.tables import Table, raw
from turnstile.lake.writes import append
from turnstile.scratch import materialize
from turnstile.session import map_concurrently
from turnstile.sources.extracts import read_extract

MALFORMED_LINES = Table("quarantine", "listing_lines")

_ID_FORMAT = (r"[0-9]{1,18}", "bigint")
_MONEY_FORMAT = (r"[0-9]{1,6}(\.[0-9]{1,2})?", "decimal(8,2)")
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Field name -> (validation regex, target data type), in the order the fields appear in a line.
FIELD_FORMATS = {
    "listid": _ID_FORMAT,
    "sellerid": _ID_FORMAT,
    "eventid": _ID_FORMAT,
    "dateid": _ID_FORMAT,
    "numtickets": (r"[0-9]{1,4}", "smallint"),
    "priceperticket": _MONEY_FORMAT,
    "totalprice": _MONEY_FORMAT,
    "listtime": (_TIMESTAMP_PATTERN, "timestamp_ntz"),
}


def read_upload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path`` as one (lineid, sourcefile, rawline) row per line."""
    return spark.read.text(path, lineSep="\n").select(
        F.monotonically_increasing_id().alias("lineid"),
        F.col("_metadata.file_name").alias("sourcefile"),
        F.col("value").alias("rawline"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``outcome`` and eight typed listing columns, populated only if it is ``ok``.

    The outcomes ``blank`` and ``header`` mark lines that can be skipped, while ``field_count`` and
    ``bad_value`` mark malformed lines. Any field except ``listid`` may be empty.
    """
    raw_fields = {name: F.col("_text")[name] for name in FIELD_FORMATS}
    typed_fields = {name: F.col("_value")[name] for name in FIELD_FORMATS}
    trim_exprs = [
        _strip(F.get("_parts", index)).alias(name)
        for index, name in enumerate(FIELD_FORMATS)
    ]
    cast_exprs = [
        F.when(
            raw_fields[name].rlike(rf"\A{pattern}\z"),
            raw_fields[name].try_cast(data_type),
        ).alias(name)
        for name, (pattern, data_type) in FIELD_FORMATS.items()
    ]
    has_invalid_field = reduce(
        or_,
        [
            (raw_fields[name] != "") & typed_fields[name].isNull()
            for name in FIELD_FORMATS
        ],
    )
    outcome = (
        F.when(F.col("rawline").isNull() | (_strip(F.col("rawline")) == ""), "blank")
        .when(raw_fields["listid"] == "listid", "header")
        .when(F.size("_parts") != len(FIELD_FORMATS), "field_count")
        .when((raw_fields["listid"] == "") | has_invalid_field, "bad_value")
        .otherwise("ok")
    )
    listing_columns = [
        F.when(F.col("outcome") == "ok", typed_fields[name]).alias(name)
        for name in FIELD_FORMATS
    ]
    return (
        lines.withColumn("_parts", F.split("rawline", r"\|"))
        .withColumn("_text", F.struct(*trim_exprs))
        .withColumn("_value", F.struct(*cast_exprs))
        .withColumn("outcome", outcome)
        .select(*lines.columns, "outcome", *listing_columns)
    )


def ingest_listings(lake: Lake, lines: DataFrame) -> DataFrame:
    """Append valid lines to bronze listings, quarantine malformed ones, and return all outcomes."""
    is_malformed = F.col("outcome").isin("field_count", "bad_value")
    parsed = materialize(
        parse_lines(lines).withColumn("rawline", F.when(is_malformed, F.col("rawline")))
    )
    valid = parsed.where(F.col("outcome") == "ok").select(*FIELD_FORMATS)
    malformed = parsed.where(is_malformed).select(
        *lines.columns, F.col("outcome").alias("reason")
    )
    loads = [
        (raw("listing", get_bronze_format(lake.spark)), valid),
        (MALFORMED_LINES, malformed),
    ]
    map_concurrently(lake.spark, lambda load: append(lake, *load), loads)
    return parsed.select("lineid", "outcome", *FIELD_FORMATS)


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(" \r"))


def listing_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads in ``data_dir`` into a scratch lake and return each line's outcome."""
    return ingest_listings(
        Lake.scratch(spark), read_extract(spark, data_dir, "listing_uploads")
    )


LINE_OUTCOMES_SQL = r"""
WITH split AS (
    SELECT lineid, coalesce(trim(rawline, ' ' || chr(13)), '') AS stripped,
           [trim(part, ' ' || chr(13)) FOR part IN string_split(rawline, '|')] AS f
    FROM listing_uploads
), judged AS (
    SELECT lineid, f, CASE
        WHEN stripped = '' THEN 'blank'
        WHEN f[1] = 'listid' THEN 'header'
        WHEN len(f) <> 8 THEN 'field_count'
        WHEN regexp_full_match(array_to_string(f, '|'),
                 '\d{1,18}(\|\d{0,18}){3}\|\d{0,4}(\|(\d{1,6}(\.\d\d?)?)?){2}'
                 || '\|(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
             AND (f[8] = '' OR try_cast(f[8] AS TIMESTAMP) >= TIMESTAMP '0001-01-01') THEN 'ok'
        ELSE 'bad_value' END AS outcome
    FROM split
), kept AS (
    SELECT lineid, outcome, CASE WHEN outcome = 'ok' THEN f END AS f FROM judged
)
SELECT lineid, outcome, try_cast(f[1] AS BIGINT) AS listid, try_cast(f[2] AS BIGINT) AS sellerid,
       try_cast(f[3] AS BIGINT) AS eventid, try_cast(f[4] AS BIGINT) AS dateid,
       try_cast(f[5] AS SMALLINT) AS numtickets, try_cast(f[6] AS DECIMAL(8, 2)) AS priceperticket,
       try_cast(f[7] AS DECIMAL(8, 2)) AS totalprice, try_cast(f[8] AS TIMESTAMP) AS listtime
FROM kept
"""
