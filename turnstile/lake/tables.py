"""Lake table definitions: names, layers, file formats, partitioning and bucketing."""

from dataclasses import dataclass

# Maps each layer (a folder under the lake root) to its table name prefix in the catalog.
LAYER_PREFIXES = {
    "bronze": "raw_",
    "silver": "refined_",
    "gold": "agg_",
    "results": "result_",
    "models": "model_",
    "quarantine": "quarantine_",
    "control": "control_",
}
# Matches the names of all tables built by a full pipeline run.
LAYER_TABLE_PATTERN = "raw_*|refined_*|agg_*"


@dataclass(frozen=True)
class Table:
    """A lake table definition. Setting ``bucket_by`` creates a single bucket on that column."""

    layer: str
    subject: str
    file_format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    bucket_by: str | None = None

    @property
    def name(self) -> str:
        """The table's name in the lake's database."""
        return LAYER_PREFIXES[self.layer] + self.subject


def raw(entity: str, file_format: str = "parquet") -> Table:
    """Return an entity's bronze table. The format applies only when creating or replacing it."""
    return Table("bronze", entity, file_format)


def refined(entity: str) -> Table:
    """Return an entity's silver table."""
    return Table("silver", entity)


def increment_table(entity: str) -> Table:
    """Return the control table of an entity's rows loaded into silver by the latest update."""
    return Table("control", f"new_{entity}")


def applied_changes(entity: str) -> Table:
    """Return the control table that tracks changes merged into an entity's silver table."""
    return Table("control", f"applied_{entity.removesuffix('s')}_changes")


SALES_BY_CATEGORY = Table(
    "gold",
    "sales_by_category",
    partition_by=("catgroup", "catname"),
    bucket_by="bucket_catname",
)
SALES_BY_DATE = Table(
    "gold", "sales_by_date", partition_by=("year", "month"), bucket_by="bucket_month"
)
# Listed in build order: SALES_BY_DATE contains all the columns that SALES_BY_CATEGORY needs.
GOLD_TABLES = (SALES_BY_DATE, SALES_BY_CATEGORY)
