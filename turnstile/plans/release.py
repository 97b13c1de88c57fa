"""Rebuild gold using write-audit-publish, so a bad load never reaches readers or the report."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.functions.dates import month_start
from turnstile.functions.money import sum_or_zero
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import SALES_BY_CATEGORY, SALES_BY_DATE, Table, refined
from turnstile.lake.writes import (
    append,
    discard_staging_table,
    publish,
    write_staging_table,
)
from turnstile.operators.blocks import fits_one_block
from turnstile.plans.enrich import Dimensions
from turnstile.plans.gold import (
    gold_file_size,
    build_gold_rows,
    select_gold_columns,
    needs_repartition,
)
from turnstile.reports.monthly import refresh_monthly_report
from turnstile.scratch import scratch_scope

GOLD_CHECKS = Table("results", "gold_checks")
DEFAULT_MAX_CHANGE = 0.5


def count_rows_by_month(gold_df: DataFrame, count_column: str) -> DataFrame:
    """Count gold rows per ``month_start``. Rows with a null date form their own group."""
    return gold_df.groupBy(month_start("caldate").alias("month_start")).agg(
        F.count("*").alias(count_column)
    )


def compare_monthly_counts(
    published: DataFrame, candidate: DataFrame, max_change: float
) -> DataFrame:
    """Return both row counts for each month with a ``passed`` flag. New months always pass."""
    combined_counts = count_rows_by_month(published, "published_rows").unionByName(
        count_rows_by_month(candidate, "candidate_rows"), allowMissingColumns=True
    )
    monthly_counts = combined_counts.groupBy("month_start").agg(
        *(sum_or_zero(c).alias(c) for c in combined_counts.columns[1:])
    )
    published_count = F.col("published_rows")
    candidate_count = F.col("candidate_rows")
    tolerance = Fraction(max_change).limit_denominator(10_000)
    within_tolerance = (
        F.abs(candidate_count - published_count) * tolerance.denominator
        <= published_count * tolerance.numerator
    )
    return monthly_counts.withColumn(
        "passed", (published_count == 0) | within_tolerance
    )


@scratch_scope()
def release_gold(lake: Lake, max_change: float = DEFAULT_MAX_CHANGE) -> DataFrame:
    """Rebuild gold from silver and publish it unless a month changes by more than ``max_change``.

    ``max_change`` is a fraction of the month's published row count. If all months pass, both gold
    tables and the monthly report are replaced; otherwise all are left unchanged. Either way, the
    ``compare_monthly_counts`` result is appended to ``result_gold_checks`` and returned. If the
    job is interrupted between publishing the two tables, rerun it to complete the release.
    """
    if max_change < 0:
        raise ValueError("the allowed change cannot be negative")
    with gold_file_size(lake):
        sales = lake.read(refined("sales"))
        gold_df = build_gold_rows(SALES_BY_DATE, sales, Dimensions.from_silver(lake))
        should_repartition = needs_repartition(SALES_BY_DATE, sales)
        staged_by_date = write_staging_table(
            lake, SALES_BY_DATE, gold_df, gather=should_repartition
        )
        candidate = lake.read(staged_by_date)
        checks = _run_gold_checks(lake, candidate, max_change)
        if not checks.where(~F.col("passed")).isEmpty():
            discard_staging_table(lake, SALES_BY_DATE, staged_by_date)
            return checks
        gold_df = select_gold_columns(SALES_BY_CATEGORY, candidate)
        staged_by_category = write_staging_table(
            lake, SALES_BY_CATEGORY, gold_df, gather=fits_one_block(gold_df)
        )
    publish(lake, SALES_BY_DATE, staged_by_date)
    publish(lake, SALES_BY_CATEGORY, staged_by_category)
    refresh_monthly_report(lake)
    return checks


def _run_gold_checks(lake: Lake, candidate: DataFrame, max_change: float) -> DataFrame:
    existing_tables = [
        table for table in (SALES_BY_DATE, SALES_BY_CATEGORY) if lake.exists(table)
    ]
    published = lake.read(existing_tables[0]) if existing_tables else candidate.limit(0)
    last_attempt = (
        lake.exists(GOLD_CHECKS)
        and lake.read(GOLD_CHECKS).agg(F.max("attempt")).first()[0]
    )
    attempt = (last_attempt or 0) + 1
    checks = compare_monthly_counts(published, candidate, max_change)
    append(lake, GOLD_CHECKS, checks.select(F.lit(attempt).alias("attempt"), "*"))
    return lake.read(GOLD_CHECKS).where(F.col("attempt") == attempt)
