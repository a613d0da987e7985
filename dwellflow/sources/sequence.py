"""Per-table ID sequences from which concurrent jobs reserve non-overlapping ranges."""

from dwellflow.operators.ids import next_id
from dwellflow.sources import files
from dwellflow.sources.warehouse import Warehouse


class IdSequence:
    """Allocates IDs above the table's maximum ID. IDs are never reused, even after their rows are deleted.

    Each range is a numbered directory that only one job can claim, with an entry ``<first id>.<count>.<label>``.
    """

    def __init__(self, warehouse: Warehouse, table: str, id_column: str):
        self._spark = warehouse.spark
        self._folder = warehouse.path(table, "_ids")
        self._least_id = (
            next_id(warehouse.read(table), id_column) if warehouse.has(table) else 1
        )
        self._serial = max(
            map(int, filter(str.isdigit, files.list_names(self._spark, self._folder))),
            default=0,
        )

    def reserve(self, count: int, label: str) -> int:
        """Reserve `count` consecutive IDs and return the first. An immediate retry gets the same range."""
        while True:
            first_id, is_retry = self._least_id, False
            for entry in files.list_names(
                self._spark, f"{self._folder}/{self._serial}"
            ):
                if entry[0].isdigit():
                    start, size, entry_label = entry.split(".", 2)
                    is_retry = (entry_label, int(size)) == (label, count) and int(
                        start
                    ) >= first_id
                    first_id = (
                        int(start)
                        if is_retry
                        else max(first_id, int(start) + int(size))
                    )
            if is_retry:
                return first_id
            self._serial += 1
            if files.try_claim_folder(
                self._spark,
                f"{self._folder}/{self._serial}",
                f"{first_id}.{count}.{label}",
            ):
                return first_id
