"""Column profiling for detecting data drift in the sources."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.operators.copies import count_row_occurrences
from turnstile.schemas import ENTITIES
from turnstile.session import create_literal_df, union_all
from turnstile.sources.extracts import read_source_extracts


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for each column.

    String columns also get a blank count and maximum length. Columns of the same type are
    unpivoted to (column index, value), so each column is read once, no casts are needed, and only
    each task's distinct values are shuffled.
    """
    columns, dfs_by_type = [], defaultdict(list)
    for table_name, df in tables.items():
        for dtype, names in _group_columns_by_type(df).items():
            unpivoted = df.select(
                F.posexplode(F.array(*names)).alias("number", "value")
            )
            dfs_by_type[dtype].append(
                unpivoted.withColumn("number", F.col("number") + len(columns))
            )
            columns += [
                {
                    "number": index,
                    "table_name": table_name,
                    "column_name": name,
                    "type": dtype,
                }
                for index, name in enumerate(names, start=len(columns))
            ]
    stats = union_all(
        _compute_column_stats(union_all(dfs), dtype)
        for dtype, dfs in dfs_by_type.items()
    )
    schema = "number int, table_name string, column_name string, type string"
    return (
        create_literal_df(stats.sparkSession, columns, schema)
        .join(stats, "number", "left")
        .select(
            "table_name",
            "column_name",
            *[
                F.zeroifnull(c).alias(c)
                for c in ("row_count", "null_count", "distinct_count")
            ],
            F.when(F.col("type") == "string", F.zeroifnull("blank_count")).alias(
                "blank_count"
            ),
            "max_length",
        )
    )


def _group_columns_by_type(df: DataFrame) -> dict[str, list[str]]:
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    return columns_by_type


def _compute_column_stats(unpivoted: DataFrame, dtype: str) -> DataFrame:
    value = F.col("value")
    occurrences = F.col("copies")
    string_value = value if dtype == "string" else F.lit(None).cast("string")
    return (
        count_row_occurrences(unpivoted, "copies")
        .groupBy("number")
        .agg(
            F.sum(occurrences).alias("row_count"),
            F.sum(F.when(value.isNull(), occurrences)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.sum(F.when(F.trim(string_value) == "", occurrences)).alias("blank_count"),
            F.max(F.length(string_value)).alias("max_length"),
        )
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``profile_columns`` on the seven source table extracts in ``data_dir``."""
    return profile_columns(read_source_extracts(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count, count(DISTINCT cell) AS distinct_count,
           CASE WHEN column_type = 'VARCHAR'
                THEN count(*) FILTER (replace(cell, ' ', '') = '') END AS blank_count,
           CASE WHEN column_type = 'VARCHAR' THEN max(length(cell))::INT END AS max_length
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {name})
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (DESCRIBE {name}) USING (column_name) GROUP BY column_name, column_type
    """ for name in ENTITIES.values())
