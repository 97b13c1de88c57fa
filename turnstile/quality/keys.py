"""Audits of the source tables' unenforced primary and foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.functions.money import sum_or_zero
from turnstile.operators.copies import count_row_occurrences
from turnstile.operators.joins import filter_by_keys
from turnstile.schemas import ENTITIES
from turnstile.scratch import materialize
from turnstile.session import union_all
from turnstile.sources.extracts import read_source_extracts

# Table -> {foreign key column: referenced table}. Each key references its target's first column.
FOREIGN_KEYS = {
    "ticket_sales": {
        "listid": "listings",
        "sellerid": "ticket_users",
        "buyerid": "ticket_users",
        "eventid": "ticket_events",
        "dateid": "calendar_days",
    },
    "listings": {
        "sellerid": "ticket_users",
        "eventid": "ticket_events",
        "dateid": "calendar_days",
    },
    "ticket_events": {
        "venueid": "venues",
        "catid": "categories",
        "dateid": "calendar_days",
    },
}
_FOREIGN_KEY_RELATIONS = [
    (name, column, target)
    for name, keys in FOREIGN_KEYS.items()
    for column, target in keys.items()
]


def audit_foreign_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the null and orphaned rows for each foreign key."""
    return union_all(
        _count_orphans(tables[name].select(column), _select_ids(tables[target])).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for name, column, target in _FOREIGN_KEY_RELATIONS
    )


def _select_ids(df: DataFrame) -> DataFrame:
    return df.select(df.columns[0])


def _count_orphans(foreign_keys: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Count nulls and orphans with a union and group-by, which reduces a hot key to one row."""
    fk_values = foreign_keys.toDF("value").withColumn("is_id", F.lit(False))
    pk_values = primary_keys.toDF("value").withColumn("is_id", F.lit(True))
    key_counts = (
        fk_values.union(pk_values)
        .groupBy("value")
        .agg(
            F.count_if(~F.col("is_id")).alias("rows"), F.bool_or("is_id").alias("found")
        )
    )
    is_null = F.col("value").isNull()
    is_orphan = ~is_null & ~F.col("found")
    return key_counts.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.when(is_null, F.col("rows"))).alias("null_rows"),
        sum_or_zero(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )


def audit_repeated_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate values in each table's primary key (its first column).

    Exact duplicates are safe to drop. A key is ``conflicting`` if its rows differ, which needs
    manual resolution. Keys are counted first, so full rows are compared only for duplicate keys.
    """
    key_cols = ["table_name", "key_value"]
    ids = union_all(
        _select_ids(df).select(F.lit(name), "*").toDF(*key_cols)
        for name, df in tables.items()
    )
    duplicate_keys = materialize(
        count_row_occurrences(ids, "rows").where(F.col("rows") > 1)
    )

    version_counts = []
    for name, df in tables.items():
        primary_key = F.col(df.columns[0]).cast("bigint")
        table_duplicates = duplicate_keys.where(F.col("table_name") == name)
        duplicate_rows = filter_by_keys(
            df, table_duplicates, primary_key == F.col("key_value")
        )
        version_counts.append(
            count_row_occurrences(duplicate_rows, "_copies").select(
                F.lit(name), primary_key, "_copies"
            )
        )
    return (
        union_all(counts.toDF(*key_cols, "copies") for counts in version_counts)
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
        .withColumn("conflicting", F.col("version_count") > 1)
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``audit_foreign_keys`` on the extracts in ``data_dir``."""
    return audit_foreign_keys(read_source_extracts(spark, data_dir))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``audit_repeated_keys`` on the extracts in ``data_dir``."""
    return audit_repeated_keys(read_source_extracts(spark, data_dir))


FOREIGN_KEY_COUNTS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_rows,
           count({column}) FILTER (id IS NULL) AS orphan_rows,
           count(DISTINCT {column}) FILTER (id IS NULL) AS orphan_keys
    FROM {name} LEFT JOIN (SELECT DISTINCT #1 AS id FROM {target}) ON id = {column}
    """ for name, column, target in _FOREIGN_KEY_RELATIONS)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, key_value, count(*) AS row_count,
           count(DISTINCT whole) AS version_count, version_count > 1 AS conflicting
    FROM (SELECT #1 AS key_value, {name} AS whole FROM {name}) GROUP BY 2 HAVING count(*) > 1
    """ for name in ENTITIES.values())
