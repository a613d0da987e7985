"""Keyed tables maintained by streaming upserts. Each micro-batch writes only the rows it changed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from dwellflow.sources.parts import TOMBSTONE_COLUMN, with_tombstones
from dwellflow.sources.schemas import PRIMARY_KEYS
from dwellflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class LiveTable:
    """A table with one row per primary key (see ``PRIMARY_KEYS``) that is safe to read while its stream runs."""

    warehouse: Warehouse
    name: str
    schema: str

    def holds(self, label: str) -> bool:
        """Return whether the micro-batch with this label has been applied."""
        return self.warehouse.holds(self.name, label)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self.warehouse.read(self.name, self.schema, missing_ok=True)

    def upsert(
        self, df: DataFrame, label: str, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert rows by primary key, once per label. Keys in `instead_of` but not in `df` are deleted."""
        if not self.warehouse.has(self.name):
            self.warehouse.append(self.name, df, label)
            return
        # Explode each row into an insert and a tombstone, so a stateful stream's batch is computed only once.
        changes = df.withColumn(TOMBSTONE_COLUMN, explode(lit([None, True])))
        if instead_of is not None:
            changes = with_tombstones(
                changes, instead_of.select(*PRIMARY_KEYS[self.name])
            )
        self.warehouse.edit(self.name, changes, label)
