"""Versioned Parquet tables with snapshot isolation and time travel.

Each write is a regular Spark write to a new folder, committed by a journal entry that lists the
folders in the new version. A failed write leaves no journal entry and so creates no version.
Data is never deleted. Only one application may write to a table at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources import files
from larder.sources.journal import Journal

# Upserts write only changed rows; once this many accumulate, the most recent ones are compacted.
MAX_PENDING_UPSERTS = 32

_VERSION_COLUMN = "_written_in"
_MARKER_COLUMN = "_key_only"
_COMMIT_LOCK = threading.RLock()


@dataclass(frozen=True)
class Version:
    """Metadata for a committed write, including the folders in the resulting snapshot."""

    number: int
    operation: str
    written_at: str
    schema: dict[str, Any]
    metrics: dict[str, int]
    notes: dict[str, Any]
    folders: list[str]
    upsert_folders: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)


class Table:
    """A versioned table. Keyword `notes` passed to a write are stored as commit metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/versions")

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        entry = self._journal.latest()
        return Version(**entry) if entry else None

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [Version(**entry) for entry in self._journal.entries()]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return len(self._journal) > 0

    def last_note(self, name: str, default: Any = None) -> Any:
        """Return the latest value of a commit metadata key, or `default` if it was never set."""
        for number in reversed(range(len(self._journal))):
            notes = self._journal.entry(number)["notes"]
            if name in notes:
                return notes[name]
        return default

    def folders(self) -> list[str]:
        """Return the data folder paths of the latest version."""
        version = self._version(None)
        return [
            f"{self.path}/{name}" for name in version.folders + version.upsert_folders
        ]

    def size_in_bytes(self) -> int:
        """Return the total file size of the latest version."""
        return sum(files.total_bytes(self.spark, folder) for folder in self.folders())

    def read(
        self,
        version: int | None = None,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a snapshot of `version` (the latest by default), unaffected by later writes.

        `keep` must be a row-level filter. It is applied before superseded rows are removed, which
        may require a shuffle, so only the matching rows are shuffled.
        """
        snapshot = self._version(version)
        schema = StructType.fromJson(snapshot.schema)
        base = keep(self._scan(snapshot.folders, schema))
        if not snapshot.upsert_folders:
            return base
        changes = self._changes(snapshot, snapshot.upsert_folders)
        unchanged = base.join(changes, snapshot.keys, "left_anti")
        upserted = keep(
            _get_latest_records(changes, snapshot.keys).filter(F.isnull(_MARKER_COLUMN))
        )
        return unchanged.select(*schema.names).union(upserted.select(*schema.names))

    def written(self, version: int | None = None) -> DataFrame:
        """Read only the rows written in `version` (the latest by default), for downstream steps."""
        snapshot = self._version(version)
        changes = self._changes(
            snapshot, (snapshot.upsert_folders or snapshot.folders)[-1:]
        )
        return changes.filter(F.isnull(_MARKER_COLUMN)).drop(
            _VERSION_COLUMN, _MARKER_COLUMN
        )

    def overwrite(
        self, df: DataFrame, operation: str = "WRITE", **notes: Any
    ) -> Version:
        """Replace all rows."""
        folder, metrics = self._write(df)
        return self._commit(
            operation, df.schema, metrics=metrics, notes=notes, folders=[folder]
        )

    def append(self, df: DataFrame, **notes: Any) -> Version:
        """Append rows, matching columns by name and adding any new columns to the schema."""
        _schema_after_append(self.latest(), df.schema)
        folder, metrics = self._write(df)
        with _COMMIT_LOCK:
            previous = self.latest()
            return self._commit(
                "APPEND",
                _schema_after_append(previous, df.schema),
                metrics=metrics,
                notes=notes,
                folders=[*(previous.folders if previous else []), folder],
            )

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        counters: Mapping[str, Column] | None = None,
        **notes: Any,
    ) -> Version:
        """Insert or replace rows by `keys`, which must be non-null and unique in `df`.

        `counters` are aggregates over `df` recorded as version metrics. They may use columns of
        `df` that are not in the table; those columns are not added to the schema. Rows are sorted
        by key to enable data skipping for filters on the first key.
        """
        previous = self.latest()
        if previous is None:
            return self.overwrite(df.sort(*keys), **notes)
        folders = previous.folders
        pending = previous.upsert_folders
        if len(pending) >= MAX_PENDING_UPSERTS:
            folders, pending = self._merge_pending(previous)
        schema = StructType.fromJson(previous.schema)
        versioned = df.withColumn(_VERSION_COLUMN, F.lit(previous.number + 1))
        folder, metrics = self._write(versioned.sortWithinPartitions(*keys), counters)
        return self._commit(
            "MERGE",
            schema,
            metrics=metrics,
            notes=notes,
            folders=folders,
            upsert_folders=[*pending, folder],
            keys=list(keys),
        )

    def replace(self, group_keys: DataFrame, df: DataFrame, **notes: Any) -> Version:
        """Replace all rows for each key in `group_keys`, deleting keys with no rows in `df`."""
        tombstones = group_keys.withColumn(_MARKER_COLUMN, F.lit(True))
        changes = (
            df.unionByName(tombstones, allowMissingColumns=True)
            if self.exists()
            else df
        )
        return self.upsert(changes, group_keys.columns, **notes)

    def _changes(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema).add(_VERSION_COLUMN, "integer")
        return self._scan(folders, schema.add(_MARKER_COLUMN, "boolean"))

    def _merge_pending(self, version: Version) -> tuple[list[str], list[str]]:
        """Compact the most recent folders, stopping at one more than twice their combined size.

        This keeps the compaction cost proportional to the changes rather than to the table size.
        """
        pending = version.upsert_folders
        sizes = [
            sum(files.total_bytes(self.spark, f"{self.path}/{name}") for name in names)
            for names in (version.folders, *zip(pending))
        ]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            return [self._write(self.read().sort(*version.keys))[0]], []
        merged = _get_latest_records(
            self._changes(version, pending[start - 1 :]), version.keys
        )
        return version.folders, [
            *pending[: start - 1],
            self._write(merged.sort(*version.keys))[0],
        ]

    def _version(self, number: int | None) -> Version:
        count = len(self._journal)
        if count == 0:
            raise LookupError(f"No table has been written at {self.path}")
        if number is not None and not 0 <= number < count:
            raise LookupError(
                f"{self.path} has versions 0 to {count - 1}, not {number}"
            )
        return Version(**self._journal.entry(count - 1 if number is None else number))

    def _scan(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{name}" for name in folders]
        )

    def _write(
        self, df: DataFrame, counters: Mapping[str, Column] | None = None
    ) -> tuple[str, dict[str, int]]:
        """Write `df` to a new folder and compute metrics by reading the files back."""
        folder = f"data-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path}/{folder}")
        counters = {"written_rows": F.count("*"), **(counters or {})}
        (values,) = self._scan([folder], df.schema).agg(*counters.values()).collect()
        return folder, dict(zip(counters, values, strict=True))

    def _commit(self, operation: str, schema: StructType, **fields: Any) -> Version:
        with _COMMIT_LOCK:
            now = datetime.now(UTC).isoformat()
            version = Version(
                len(self._journal), operation, now, schema.jsonValue(), **fields
            )
            self._journal.append(asdict(version))
        return version


def _get_latest_records(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest version that wrote that key."""
    latest_versions = changes.groupBy(*keys).agg(
        F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
    )
    return changes.join(latest_versions, latest_versions.columns, "left_semi")


def _schema_after_append(
    previous: Version | None, incoming_schema: StructType
) -> StructType:
    """Merge the schemas with new columns last; raise for a keyed table or a type mismatch."""
    if previous is None:
        return incoming_schema
    if previous.upsert_folders:
        raise ValueError("This table is keyed; add rows to it with upsert")
    schema = StructType.fromJson(previous.schema)
    existing_types = {
        column.name.lower(): column.dataType.simpleString() for column in schema
    }
    for column in incoming_schema:
        expected = existing_types.get(column.name.lower())
        actual = column.dataType.simpleString()
        if expected is None:
            schema.add(column)
        elif expected != actual:
            raise TypeError(
                f"Column {column.name} is stored as {expected} and cannot take {actual}"
            )
    return schema
