"""Source tables delivered as Parquet extracts, one ``<name>.parquet`` file or folder per table."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from turnstile import files
from turnstile.schemas import ENTITIES, SCHEMAS

_SUFFIX = ".parquet"


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the path of a table's extract in ``data_dir``."""
    return f"{data_dir}/{name}{_SUFFIX}"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_extract_path(data_dir, name))


def read_extracts(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named extracts in the given order."""
    return [read_extract(spark, data_dir, name) for name in names]


def read_source_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all seven source tables, keyed by extract name."""
    return {name: read_extract(spark, data_dir, name) for name in ENTITIES.values()}


@dataclass(frozen=True)
class FileSource:
    """Parquet extracts to register in a lake, as a mapping of table names to paths."""

    spark: SparkSession
    paths: Mapping[str, str]
    name: str = "extracts"

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "FileSource":
        """Create a source from all extracts currently in ``data_dir``."""
        if not files.exists(spark, str(data_dir)):
            raise FileNotFoundError(f"there is no folder of extracts at {data_dir}")
        file_names = [
            name
            for name in files.list_names(spark, str(data_dir))
            if name.endswith(_SUFFIX)
        ]
        return cls(
            spark,
            {name.removesuffix(_SUFFIX): f"{data_dir}/{name}" for name in file_names},
        )

    def tables(self) -> dict[str, str]:
        """Map table names to their fully qualified paths."""
        return {
            name: files.qualify_path(self.spark, path)
            for name, path in self.paths.items()
        }

    def schema(self, origin: str) -> StructType:
        """Infer the schema from the Parquet files at ``origin``."""
        return self.spark.read.parquet(origin).schema
