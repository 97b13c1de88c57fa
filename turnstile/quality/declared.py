"""Validate extracts against the source schema's declared constraints before loading."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import replace
from turnstile.session import union_all
from turnstile.sources.extracts import get_extract_path

RULE_VIOLATIONS = Table("quarantine", "rule_violations")


@dataclass(frozen=True)
class ColumnRule:
    """A column constraint: a length limit if ``max_length`` is set, otherwise NOT NULL."""

    column: str
    max_length: int | None = None

    def broken(self) -> Column:
        """Return a predicate that is true for rows violating the rule."""
        if self.max_length is None:
            return F.col(self.column).isNull()
        return F.length(self.column) > self.max_length

    def labels(self) -> list[Column]:
        """Return the literal columns that identify the rule in a report."""
        rule_name = "not_null" if self.max_length is None else "max_length"
        return [
            F.lit(self.column).alias("column_name"),
            F.lit(rule_name).alias("rule_name"),
        ]


# NOT NULL and length constraints declared by the source databases.
_VENUE_RULES = (
    ColumnRule("venueid"),
    ColumnRule("venuename", 100),
    ColumnRule("venuecity", 30),
    ColumnRule("venuestate", 2),
)
_CATEGORY_RULES = (
    ColumnRule("catid"),
    ColumnRule("catgroup", 10),
    ColumnRule("catname", 10),
    ColumnRule("catdesc", 50),
)
_EVENT_RULES = (
    ColumnRule("eventid"),
    ColumnRule("venueid"),
    ColumnRule("catid"),
    ColumnRule("dateid"),
    ColumnRule("eventname", 200),
)
DECLARED_RULES = {
    "venues": _VENUE_RULES,
    "categories": _CATEGORY_RULES,
    "ticket_events": _EVENT_RULES,
    "event_extract": _EVENT_RULES,
}


def validate_declared_rules(lake: Lake, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Count violations per declared rule and quarantine each invalid row with the rule it failed.

    Invalid rows are stored as JSON because all extracts share one quarantine table.
    """
    for table_name, df in extracts.items():
        if missing_columns := sorted(
            {rule.column for rule in DECLARED_RULES[table_name]} - set(df.columns)
        ):
            raise ValueError(
                f"{table_name} lacks declared columns: {', '.join(missing_columns)}"
            )
    replace(
        lake,
        RULE_VIOLATIONS,
        union_all(_find_violations(*item) for item in extracts.items()),
    )
    return union_all(_count_violations(*item) for item in extracts.items())


def _find_violations(table_name: str, df: DataFrame) -> DataFrame:
    violation_exprs = [
        F.when(rule.broken(), F.struct(*rule.labels()))
        for rule in DECLARED_RULES[table_name]
    ]
    return df.withColumn(
        "_rule", F.explode(F.array_compact(F.array(*violation_exprs)))
    ).select(
        F.lit(table_name).alias("table_name"),
        "_rule.*",
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias(
            "offending_row"
        ),
    )


def _count_violations(table_name: str, df: DataFrame) -> DataFrame:
    count_exprs = [
        F.struct(
            *rule.labels(),
            F.count("*").alias("rows_checked"),
            F.count_if(rule.broken()).alias("violations"),
        )
        for rule in DECLARED_RULES[table_name]
    ]
    counts_df = df.agg(F.array(*count_exprs).alias("tallies"))
    return counts_df.select(F.lit(table_name).alias("table_name"), F.inline("tallies"))


def declared_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``validate_declared_rules`` on ``data_dir``, quarantining rows in a scratch lake."""
    # Use each file's own schema, because the declared schema would fill in missing columns.
    extracts = {
        name: spark.read.parquet(get_extract_path(data_dir, name))
        for name in DECLARED_RULES
    }
    return validate_declared_rules(Lake.scratch(spark), extracts)


RULE_VIOLATION_COUNTS_SQL = """
WITH all_events AS (
    SELECT 'ticket_events' AS table_name, * FROM ticket_events
    UNION ALL BY NAME SELECT 'event_extract' AS table_name, * FROM event_extract
), verdicts AS (
    SELECT table_name,
           unnest(['eventid', 'venueid', 'catid', 'dateid', 'eventname']) AS column_name,
           unnest([eventid IS NULL, venueid IS NULL, catid IS NULL, dateid IS NULL,
                   length(eventname) > 200]) AS broken
    FROM all_events
    UNION ALL
    SELECT 'venues', unnest(['venueid', 'venuename', 'venuecity', 'venuestate']),
           unnest([venueid IS NULL, length(venuename) > 100, length(venuecity) > 30,
                   length(venuestate) > 2])
    FROM venues
    UNION ALL
    SELECT 'categories', unnest(['catid', 'catgroup', 'catname', 'catdesc']),
           unnest([catid IS NULL, length(catgroup) > 10, length(catname) > 10,
                   length(catdesc) > 50])
    FROM categories
)
SELECT table_name, column_name,
       CASE WHEN column_name LIKE '%id' THEN 'not_null' ELSE 'max_length' END AS rule_name,
       count(*) AS rows_checked, count(*) FILTER (broken) AS violations
FROM verdicts GROUP BY ALL
"""
