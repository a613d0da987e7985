"""A directory of Parquet tables that jobs read, append to, edit and replace without ever deleting a file.

A table consists of an optional extract ``<name>.parquet`` and the parts under ``<name>/`` (see `parts`). Each part is
staged under a hidden name and committed by a rename, so a job that fails midway leaves the table unchanged. A write
whose label is already committed is skipped, so replays are idempotent. The output directory of one job is thus a valid
input directory for the next. Jobs may append to and edit a table concurrently. A job that replaces such a table uses
optimistic concurrency control (see `Warehouse.watching`) and fails rather than overwrite concurrent writes.
"""

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dwellflow.session import run_concurrently, new_work_path
from dwellflow.sources import files
from dwellflow.sources.parts import (
    ADD,
    DIGITS,
    EDIT,
    FULL,
    PACKS,
    Part,
    Schema,
    Snapshot,
    with_tombstone_column,
    with_tombstones,
)
from dwellflow.sources.schemas import PRIMARY_KEYS, TABLES

# By default, a stream processes a backlog in micro-batches of about this many bytes per core.
BATCH_BYTES_PER_CORE = 128 * 2**20
# Tiered compaction: writes, and then compacted parts, are merged in groups of this size, up to the byte limit.
PACKED_PARTS = 16
MAX_PACK_BYTES = 2**30

_LABEL_PATTERN = re.compile(r"[\w.-]+")
_PART_PATTERN = re.compile(rf"(\d{{{DIGITS}}})-({ADD}|{EDIT}|{FULL})-(.+)")
_EXTRACT_LINK = "_extract"


class StagedWrite(NamedTuple):
    """Rows staged under a hidden `path`, or the part already committed with the same label."""

    table: str
    label: str
    schema: StructType
    path: str
    is_new: bool


@dataclass(frozen=True)
class Warehouse:
    """The tables under one root directory. `watched` holds the expected table versions for conflict detection."""

    spark: SparkSession
    root: str
    watched: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> Self:
        """Return the warehouse at `root`, or a new one on shared storage if no root is given."""
        return cls(spark, root or new_work_path(spark))

    def watching(self, table: str) -> Self:
        """Return a copy of this warehouse that raises on replacing the table if it was modified after this call."""
        return type(self)(
            self.spark, self.root, {**self.watched, table: self.snapshot(table).version}
        )

    def starting_from(self, source: Self, *tables: str) -> Self:
        """Initialize missing tables from `source`. Extract-only tables are linked rather than copied."""
        for table in tables:
            if not self.has(table) and (parts := source.live_parts(table)):
                if parts[-1].number:
                    self.replace(table, source.snapshot(table).rows(None))
                else:
                    extract_path = files.qualify_path(self.spark, parts[0].path)
                    staging_path = self._draft_path(table)
                    files.create(self.spark, staging_path, extract_path.encode())
                    files.publish(
                        self.spark, staging_path, self.path(table, _EXTRACT_LINK)
                    )
        return self

    def path(self, *names: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([str(self.root).rstrip("/"), *names])

    def snapshot(self, table: str) -> Snapshot:
        """Return a snapshot of the table, isolated from later writes."""
        link_path = self.path(table, _EXTRACT_LINK)
        extract_path = self.path(f"{table}.parquet")
        if is_linked := files.exists(self.spark, link_path):
            extract_path = files.read_text(self.spark, link_path)
        extracts = (
            [Part(0, FULL, "extract", extract_path)]
            if is_linked or files.exists(self.spark, extract_path)
            else []
        )
        origin = f"{self.path(table)} {sum(files.total_size(self.spark, part.path) for part in extracts)}"
        compacted_parts = self._parts_in(table, PACKS)
        return Snapshot(
            self.spark, table, extracts + self._parts_in(table), compacted_parts, origin
        )

    def live_parts(self, table: str) -> list[Part]:
        """Return the parts needed to read the table, oldest first."""
        return self.snapshot(table).live_parts()

    def holds(self, table: str, label: str) -> bool:
        """Return whether a write with the given label has been committed."""
        return any(part.label == label for part in self._parts_in(table))

    def last_write(self, table: str) -> Part | None:
        """Return the latest committed write, if any."""
        return max(self._parts_in(table), default=None)

    def last_label(self, table: str) -> str | None:
        """Return the label of the latest committed write, if any."""
        return part.label if (part := self.last_write(table)) else None

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return bool(self.live_parts(table))

    def read(
        self, table: str, schema: Schema = None, *, missing_ok: bool = False
    ) -> DataFrame:
        """Read the current snapshot with the given schema, falling back to the declared one, then the inferred one."""
        schema = schema or TABLES.get(table)
        return (
            self.snapshot(table) if missing_ok and schema else self.existing(table)
        ).rows(schema)

    def existing(self, table: str) -> Snapshot:
        """Return a snapshot of the table, or raise `FileNotFoundError` if it does not exist."""
        if not (snapshot := self.snapshot(table)).live_parts():
            raise FileNotFoundError(f"there is no table {table} in {self.root}")
        return snapshot

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's existing rows and all rows written later. The table need not exist yet.

        Emitted rows are never retracted: an update arrives as an additional row, and deletes are not emitted.
        """
        if not files.exists(self.spark, self.path()):
            raise FileNotFoundError(f"there is no folder {self.root}")
        snapshot = self.snapshot(table)
        start = max(
            (part.number for part in snapshot.writes if part.kind == FULL), default=0
        )
        if not snapshot.has_writes_from(max(start, 1)):
            raise FileNotFoundError(
                f"writes of {table} have been expired; replace the table to stream it again"
            )
        is_mutable = table in PRIMARY_KEYS
        reader = self.spark.readStream.schema(
            with_tombstone_column(TABLES[table]) if is_mutable else TABLES[table]
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
        extract_path = next(
            (part.path for part in snapshot.writes_between(0, 0)),
            self.path(f"{table}.parquet"),
        )
        df = reader.parquet(
            files.combine_globs(self.spark, extract_path, self.path(table, "[0-9]*"))
        )
        df = df.filter(snapshot.written_in() >= start) if start else df
        return snapshot.without_removed(df) if is_mutable else df

    def append(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows to a table, at most once per label, and return them as stored."""
        return self._stored(self.publish(self.draft(table, df, label), ADD))

    def edit(self, table: str, changes: DataFrame, label: str | None = None) -> None:
        """Write rows and tombstones (see `with_tombstones`), at most once per label. Other rows are not rewritten."""
        self.publish(self.draft(table, changes, label), EDIT)

    def replace(
        self,
        table: str,
        df: DataFrame,
        label: str | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table with the given rows, at most once per label, and return them as stored."""
        return self._supersede([self.draft(table, df, label, partition_by)])[table]

    def replace_all(
        self, tables: Mapping[str, DataFrame], label: str | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite several tables and return them as stored.

        The tables are staged concurrently, and none is committed until all are staged.
        """
        staged_writes = run_concurrently(
            self.spark,
            *[partial(self.draft, table, df, label) for table, df in tables.items()],
        )
        return self._supersede(staged_writes)

    def draft(
        self,
        table: str,
        df: DataFrame,
        label: str | None,
        partition_by: Sequence[str] = (),
    ) -> StagedWrite:
        """Stage rows under a hidden path for `publish`, unless the label is already committed."""
        if label and not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label may hold only letters, digits, dots and dashes, unlike {label!r}"
            )
        for part in self._parts_in(table) if label else ():
            if part.label == label:
                return StagedWrite(table, label, df.schema, part.path, False)
        df.write.partitionBy(*partition_by).parquet(path := self._draft_path(table))
        return StagedWrite(table, label or uuid4().hex, df.schema, path, True)

    def publish(self, staged: StagedWrite, kind: str) -> StagedWrite:
        """Commit a staged write as a part of the table."""
        if not staged.is_new:
            return staged
        part_number = (
            latest.number + 1 if (latest := self.last_write(staged.table)) else 1
        )
        path = self.path(staged.table, _folder_name(part_number, kind, staged.label))
        files.publish(self.spark, staged.path, path)
        if kind != FULL and part_number % PACKED_PARTS == 0:
            self._pack_latest(self.snapshot(staged.table), part_number)
        return staged._replace(path=path, is_new=False)

    def compact(self, table: str) -> None:
        """Compact the whole table, merging the schemas of all parts. Safe to run with concurrent writers."""
        if len((snapshot := self.snapshot(table)).live_parts()) > 1:
            self._pack(snapshot, 0)

    def _pack_latest(self, snapshot: Snapshot, part_number: int) -> None:
        """Compact the last N writes up to `part_number`; N is the largest aligned power of `PACKED_PARTS` that fits."""
        snapshot = snapshot.up_to(part_number)
        span = PACKED_PARTS
        while part_number % (span * PACKED_PARTS) == 0:
            span *= PACKED_PARTS
        while span > 1:
            parts = snapshot.live_parts(part_number - span + 1)
            if (
                sum(files.total_size(self.spark, part.path) for part in parts)
                <= MAX_PACK_BYTES
            ):
                self._pack(
                    snapshot, 0 if parts[0].kind == FULL else part_number - span + 1
                )
                return
            span //= PACKED_PARTS

    def _pack(self, snapshot: Snapshot, start: int) -> None:
        df = snapshot.rows(None, start)
        kind = ADD if start else FULL
        if start and (tombstones := snapshot.removals(None, start)) is not None:
            df = with_tombstones(df, tombstones.drop("removed_in"))
            kind = EDIT
        name = _folder_name(
            snapshot.number,
            kind,
            f"{start}.{len(snapshot.writes_between(start, snapshot.number))}",
        )
        df.hint("rebalance").write.parquet(
            staging_path := self._draft_path(snapshot.table, PACKS)
        )
        with suppress(FileExistsError):
            files.publish(
                self.spark, staging_path, self.path(snapshot.table, PACKS, name)
            )

    def _parts_in(self, *folder: str) -> list[Part]:
        path = self.path(*folder)
        matches = filter(
            None, map(_PART_PATTERN.fullmatch, files.list_names(self.spark, path))
        )
        return sorted(
            Part(int(match[1]), match[2], match[3], f"{path}/{match[0]}")
            for match in matches
        )

    def _draft_path(self, *folder: str) -> str:
        return self.path(*folder, f"_draft-{uuid4().hex}")

    def _supersede(self, staged_writes: Sequence[StagedWrite]) -> dict[str, DataFrame]:
        for table in self.watched.keys() & {staged.table for staged in staged_writes}:
            if self.snapshot(table).version != self.watched[table]:
                raise RuntimeError(
                    f"another job wrote to {table} meanwhile; nothing was replaced"
                )
        return {
            staged.table: self._stored(self.publish(staged, FULL))
            for staged in staged_writes
        }

    def _stored(self, committed: StagedWrite) -> DataFrame:
        return (
            self.spark.read.schema(committed.schema)
            .parquet(committed.path)
            .selectExpr(*committed.schema.names)
        )


def _folder_name(part_number: int, kind: str, label: str) -> str:
    return f"{part_number:0{DIGITS}d}-{kind}-{label}"
