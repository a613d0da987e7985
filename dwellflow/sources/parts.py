"""Point-in-time snapshots of a table directory, with deletes merged on read.

A table starts from an optional initial extract. Each write then adds one immutable directory of Parquet files::

    0000000001-add-<label>     appended rows
    0000000002-edit-<label>    appended rows, plus tombstones that delete all earlier rows with the same key
    0000000003-full-<label>    a full overwrite, superseding all earlier writes

A *pack* under ``packs/`` is a compaction of consecutive writes and is read in their place. It adds no new data, so
it can be created while other jobs write, and streams ignore it.
"""

import zlib
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, regexp_extract, zeroifnull
from pyspark.sql.types import StructType

from dwellflow.operators.sizing import as_lookup
from dwellflow.session import create_local_df
from dwellflow.sources.schemas import PRIMARY_KEYS

ADD, EDIT, FULL = "add", "edit", "full"
DIGITS = 10
PACKS = "packs"
TOMBSTONE_COLUMN = "_removes"

Schema = StructType | str | None


class Part(NamedTuple):
    """A committed write. The initial extract is a full part with sequence number 0."""

    number: int
    kind: str
    label: str
    path: str


class Changes(NamedTuple):
    """Row-level changes since an earlier table version. `removed` and `kept` are None if there were no deletes."""

    added: DataFrame
    removed: DataFrame | None = None
    kept: DataFrame | None = None


def with_tombstones(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Build an edit that inserts the rows of `df` and deletes earlier rows matching `keys`."""
    return df.unionByName(
        keys.withColumn(TOMBSTONE_COLUMN, lit(True)), allowMissingColumns=True
    )


def with_tombstone_column(schema: StructType | str) -> StructType:
    return StructType(
        list(StructType.fromDDL(schema) if isinstance(schema, str) else schema)
    ).add(TOMBSTONE_COLUMN, "boolean")


@dataclass(frozen=True)
class Snapshot:
    """A table's writes and packs in order. `origin` identifies the table by its directory and extract size."""

    spark: SparkSession
    table: str
    writes: list[Part]
    packs: list[Part]
    origin: str

    @property
    def number(self) -> int:
        """The sequence number of the latest write."""
        return max(
            (part.number for part in self.writes[-1:] + self.packs[-1:]), default=0
        )

    @property
    def version(self) -> str:
        """An identifier for this table state, which can later be passed to `changes_since`."""
        latest_labels = [
            part.label for part in self.writes if part.number == self.number
        ]
        return f"{self.number}.{zlib.crc32(repr((self.origin, latest_labels)).encode()):08x}"

    def live_parts(self, start_seq: int = 0) -> list[Part]:
        """Return the fewest parts that cover all non-superseded writes from `start_seq` onwards."""
        parts, covered_seq = [], start_seq - 1
        for pack_start, _, pack in sorted(
            (start, -pack.number, pack) for start, pack in self._complete_packs
        ):
            if pack_start > covered_seq:
                parts += [*self.writes_between(covered_seq + 1, pack_start - 1), pack]
                covered_seq = pack.number
        parts += self.writes_between(covered_seq + 1, self.number)
        base = [part for part in parts if part.kind == FULL][-1:]
        return base + [
            part
            for part in parts
            if part.kind != FULL and (not base or part.number >= base[0].number)
        ]

    def up_to(self, end_seq: int) -> Self:
        """Return the snapshot as of write `end_seq`, inclusive."""
        packs = [pack for pack in self.packs if pack.number <= end_seq]
        return replace(self, writes=self.writes_between(0, end_seq), packs=packs)

    def writes_between(self, start_seq: int, end_seq: int) -> list[Part]:
        return self.writes[
            bisect_left(self._numbers, start_seq) : bisect_right(self._numbers, end_seq)
        ]

    def has_writes_from(self, start_seq: int) -> bool:
        """Return whether all writes from `start_seq` onwards are still retained."""
        return (
            len({part.number for part in self.writes_between(start_seq, self.number)})
            == self.number - start_seq + 1
        )

    def rows(self, schema: Schema, start_seq: int = 0) -> DataFrame:
        """Read the table's rows, optionally only those written from `start_seq` onwards."""
        parts = self.live_parts(start_seq)
        if not parts:
            return create_local_df(self.spark, [], schema)
        if all(part.kind != EDIT for part in parts):
            return self._scan(parts, schema)
        return self.without_removed(
            self._scan(parts, schema and with_tombstone_column(schema)), start_seq
        )

    def removals(self, schema: Schema, start_seq: int = 0) -> DataFrame | None:
        """Return the keys deleted from `start_seq` onwards, each with its latest delete's number as ``removed_in``."""
        if not (
            edits := [part for part in self.live_parts(start_seq) if part.kind == EDIT]
        ):
            return None
        tombstones = self._scan(edits, schema and with_tombstone_column(schema)).filter(
            TOMBSTONE_COLUMN
        )
        return tombstones.groupBy(*PRIMARY_KEYS[self.table]).agg(
            F.max(self.written_in()).alias("removed_in")
        )

    def without_removed(self, raw_df: DataFrame, start_seq: int = 0) -> DataFrame:
        """Filter tombstones and the rows they delete out of a direct scan of the table's files."""
        df = (
            raw_df.filter(isnull(TOMBSTONE_COLUMN))
            .withColumn("_file", col("_metadata.file_path"))
            .drop(TOMBSTONE_COLUMN)
        )
        if (
            deleted_keys := self.removals(
                raw_df.drop(TOMBSTONE_COLUMN).schema, start_seq
            )
        ) is not None:
            key_cols = PRIMARY_KEYS[self.table]
            tombstones = as_lookup(
                deleted_keys.toDF(
                    *[f"_struck_{name}" for name in key_cols], "_removed_in"
                )
            )
            key_conditions = [
                col(name).eqNullSafe(col(f"_struck_{name}")) for name in key_cols
            ]
            df = df.join(
                tombstones,
                [*key_conditions, self.written_in("_file") < col("_removed_in")],
                "left_anti",
            )
        return df.drop("_file")

    def written_in(self, path_col: str = "_metadata.file_path") -> Column:
        """Extract the part's sequence number from a file path column."""
        seq = regexp_extract(
            path_col, rf".*/{self.table}/(?:{PACKS}/)?(\d{{{DIGITS}}})-", 1
        )
        return zeroifnull(seq.try_cast("bigint"))

    def changes_since(self, version: str | None, schema: Schema) -> Changes | None:
        """Return changes since `version`, or None if the table was overwritten or the version is unknown or expired."""
        seq_text = (version or "").partition(".")[0]
        if not seq_text.isdigit():
            return None
        previous = self.up_to(previous_seq := int(seq_text))
        is_overwritten = any(
            part.kind == FULL
            for part in self.writes_between(previous_seq + 1, self.number)
        )
        if (
            previous.version != version
            or is_overwritten
            or not self.has_writes_from(previous_seq + 1)
        ):
            return None
        added = self.rows(schema, previous_seq + 1)
        deleted_keys = self.removals(schema, previous_seq + 1)
        if deleted_keys is None:
            return Changes(added)
        before = previous.rows(schema)
        tombstones = as_lookup(deleted_keys)
        key_cols = list(PRIMARY_KEYS[self.table])
        return Changes(
            added,
            before.join(tombstones, key_cols, "left_semi"),
            before.join(tombstones, key_cols, "left_anti"),
        )

    @cached_property
    def _numbers(self) -> list[int]:
        return [part.number for part in self.writes]

    @cached_property
    def _complete_packs(self) -> list[tuple[int, Part]]:
        """``(start, pack)`` pairs, excluding packs that miss a late write. Labels are ``<start>.<write count>``."""
        spans = [(*map(int, pack.label.split(".")), pack) for pack in self.packs]
        return [
            (start, pack)
            for start, count, pack in spans
            if len(self.writes_between(start, pack.number)) <= count
        ]

    def _scan(self, parts: list[Part], schema: Schema) -> DataFrame:
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", len(parts) > 1)
        )
        return reader.parquet(*[part.path for part in parts])
