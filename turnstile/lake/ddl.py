"""Helpers for building safely quoted SQL fragments for DDL statements."""

from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql.types import StructField

# Spark's placeholder partition value for nulls and empty strings.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def identifier(name: str) -> str:
    """Quote a database, table or column name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(value: str | None) -> str:
    """Return an escaped SQL string literal, or ``NULL`` for None."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def columns(fields: Iterable[StructField]) -> str:
    """Build a parenthesised list of column definitions, including their comments."""
    definitions = []
    for field in fields:
        definition = f"{identifier(field.name)} {field.dataType.simpleString()}"
        comment = field.metadata.get("comment")
        definitions.append(
            f"{definition} COMMENT {string_literal(comment)}" if comment else definition
        )
    return f"({', '.join(definitions)})"


def properties(values: Mapping[str, str]) -> str:
    """Build a parenthesised key-value list for OPTIONS or TBLPROPERTIES."""
    return f"({', '.join(f'{string_literal(key)} = {string_literal(value)}' for key, value in values.items())})"


def parse_partition_values(partition: str) -> dict[str, str | None]:
    """Parse the column values from a partition name such as ``year=2024/month=NOV``."""
    pairs = (part.split("=") for part in partition.split("/"))
    return {
        key: None if value == _NULL_PARTITION else unquote(value)
        for key, value in pairs
    }


def partition_clause(partition: str) -> str:
    """Build the PARTITION clause for a partition name."""
    values = parse_partition_values(partition).items()
    return f"PARTITION ({', '.join(f'{identifier(k)} = {string_literal(v)}' for k, v in values)})"
