"""Exactly-once processing for jobs that make several writes and can fail between any two of them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from dwellflow.sources.parts import ADD
from dwellflow.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Journal:
    """A write-ahead log that records the decision for each input before it is applied.

    `carry_out` receives one run's entries and the label to write under. Its final write goes to `last_table`, so
    entries whose label is missing from that table are replayed. Only one job at a time may use a journal.
    """

    store: Warehouse
    table: str
    key: Sequence[str]
    carry_out: Callable[[DataFrame, str], object]
    last_table: str

    def unseen(self, inputs: DataFrame, key_filter: str = "true") -> DataFrame:
        """Replay the last run if it was interrupted, then return the inputs that have no journal entry.

        `key_filter` is a SQL predicate on the key that all inputs must satisfy, used to skip older entries.
        """
        if not (last_write := self.store.last_write(self.table)):
            return inputs
        if last_write.kind == ADD and not self.store.holds(
            self.last_table, last_write.label
        ):
            self.carry_out(
                self.store.spark.read.parquet(last_write.path), last_write.label
            )
        processed = self.store.read(self.table, inputs.select(*self.key).schema).filter(
            key_filter
        )
        return inputs.join(processed, list(self.key), "left_anti")

    def record(self, entries: DataFrame) -> object:
        """Append the entries to the journal, then apply them."""
        label = uuid4().hex
        return self.carry_out(self.store.append(self.table, entries, label), label)
