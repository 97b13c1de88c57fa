"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.batches import arrow_schema

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00",
    "ÄÖ é\u0301 İ ΣΑΣ 漢字 🙂\u00a0x\u2028y",
    "a" * 50_000,
]


def create_df(
    spark: SparkSession, schema: str, rows: list[tuple], partitions: int = 2
) -> DataFrame:
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema).repartition(partitions)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its ``doc_id``."""
    return create_df(spark, "doc_id long, text string", list(enumerate(texts)))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in names})


def prose(chance: random.Random, words: int, vocabulary: int = 2000) -> str:
    return " ".join(f"w{int(vocabulary ** chance.random())}" for _ in range(words))


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = chance.randrange(len(words) + 1)
        words[index : index + chance.randint(0, 1)] = prose(
            chance, chance.randint(0, 1)
        ).split()
    return " ".join(words)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_sample_column(sf_dir: Path, table_name: str, key: str, column: str) -> dict:
    table = pq.read_table(sf_dir / f"{table_name}.parquet")
    return dict(zip(table[key].to_pylist(), table[column].to_pylist()))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(
        keyword in physical_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
