"""Journals: small, append-only JSON tables that record job activity."""

import json
import threading
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from turnstile import files
from turnstile.lake.catalog import Lake
from turnstile.lake.tables import Table
from turnstile.lake.writes import create_empty_table

_creation_lock = threading.Lock()


@dataclass(frozen=True)
class Journal:
    """A control table that stores one file per entry so jobs can append to it concurrently."""

    subject: str
    columns: str

    def note(self, lake: Lake, **entry: object) -> None:
        """Append a timestamped entry. The entry is durably stored when this method returns."""
        json_line = json.dumps(
            {**entry, "noted_at": datetime.now(timezone.utc).isoformat()}
        )
        table = self._table(lake)
        folder = lake.describe(table).location
        files.write_text(
            lake.spark, f"{folder}/{files.unique_name()}.json", f"{json_line}\n"
        )
        lake.refresh(table)

    def read(self, lake: Lake) -> DataFrame:
        """Read all entries written since the lake was last reset."""
        table = self._table(lake)
        lake.refresh(table)
        return lake.read(table)

    def _table(self, lake: Lake) -> Table:
        table = Table("control", self.subject, file_format="json")
        with _creation_lock:
            if not lake.exists(table):
                create_empty_table(
                    lake,
                    table,
                    StructType.fromDDL(f"{self.columns}, noted_at timestamp"),
                )
        return table
