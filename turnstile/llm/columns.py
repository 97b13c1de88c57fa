"""Column expressions shared by several operators. All of them run in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str) -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row however often it is referenced.

    Spark's subexpression elimination does not apply to the lambdas of higher-order functions.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each array element with the one ``offset`` positions later, where one exists."""

    def zip_slices(array: Column) -> Column:
        length = F.greatest(F.size(array) - offset, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, length), F.slice(array, offset + 1, length), combine
        )

    return let(values, zip_slices)


def hash_pairs(values: Column, offset: int = 1) -> Column:
    """Compute a 64-bit hash of each array element and the one ``offset`` positions later."""
    return zip_with_offset(values, offset, lambda left, right: F.xxhash64(left, right))


def prefix_sums(counts: Column) -> Column:
    """Return the cumulative sums of an array of counts, with a leading zero.

    Uses a unary encoding of the counts because ``aggregate`` would copy its result at every step.
    """
    unary = F.transform(
        counts, lambda n: F.array_append(F.array_repeat(F.lit(False), n), True)
    )
    ends = F.array_compact(
        F.transform(F.flatten(unary), lambda is_end, pos: F.when(is_end, pos))
    )
    return F.array_prepend(F.transform(ends, lambda pos, i: pos - i), 0)


def large_literal(value: object, data_type: str) -> Column:
    """Pass a large literal to Spark as one JSON string, parsed once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns of the same name."""
    temp_col = temp_column_name(df)
    struct_df = df.withColumn(temp_col, struct)
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: F.col(temp_col)[name] for name in names}).drop(
        temp_col
    )
