"""Result tables with atomic commits.

Spark's overwrite mode deletes the old rows before the new ones are fully written. Here every write goes to a new
folder of data files and takes effect only when a small versioned manifest references it::

    <table>/write=<unique id>/part-*.parquet
    <table>/_manifests/00000001.json

Readers never see a partial write, an interrupted write leaves the table unchanged, and a job can commit its progress
together with its data. Each table supports one writer at a time. Nothing is ever deleted;
:meth:`StoredTable.unused_folders` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.types import StructType

from shelfwatch.functions.columns import is_true
from shelfwatch.sources.files import Folder

# A keyed table's partition is compacted into one folder once it accumulates more than this many upserts.
MAX_UPSERTS = 16

_PART = "part"
_REMOVED = "_removed"
_VERSION = "_version"


@dataclass(frozen=True)
class Manifest:
    """One version of a table: its schema, the folders of each partition, and the writer's commit metadata."""

    version: int = 0
    schema: dict[str, Any] | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class StoredTable:
    """Base class for stored tables. If ``schema`` is given, a table that was never written reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._declared_schema = schema
        self._manifests = Folder(spark, f"{path}/_manifests")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifests.has(_manifest_name(1))

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        return self._manifest().notes

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference: superseded, interrupted or in-progress writes."""
        referenced = {
            folder.split("/")[0]
            for folders in self._manifest().parts.values()
            for folder in folders
        }
        written = [
            name
            for name in Folder(self.spark, self.path).names()
            if name.startswith("write=")
        ]
        return [f"{self.path}/{name}" for name in written if name not in referenced]

    def _manifest(self) -> Manifest:
        # Versions are contiguous, so exponential search finds the latest quickly, even after a long-running stream.
        latest, step = 0, 1
        while step:
            if self._manifests.has(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return (
            Manifest(**json.loads(self._manifests.read_text(_manifest_name(latest))))
            if latest
            else Manifest()
        )

    def _commit(
        self,
        previous: Manifest,
        schema: StructType,
        parts: dict[str, list[str]],
        notes: dict,
    ) -> None:
        manifest = Manifest(previous.version + 1, schema.jsonValue(), parts, notes)
        self._manifests.create_text(
            _manifest_name(manifest.version), json.dumps(asdict(manifest), indent=1)
        )

    def _schema(self, manifest: Manifest) -> StructType:
        if manifest.schema:
            return StructType.fromJson(manifest.schema)
        if self._declared_schema:
            return StructType.fromDDL(self._declared_schema)
        raise FileNotFoundError(f"No table has been written to {self.path}")

    def _write_parts(
        self, rows: DataFrame, partition_cols: Sequence[str]
    ) -> dict[str, list[str]]:
        """Write partitioned rows to a new folder and return the path for each value of the first partition column."""
        folder = _new_folder_name()
        prefix = f"{partition_cols[0]}="
        rows.write.partitionBy(*partition_cols).parquet(f"{self.path}/{folder}")
        names = [
            name
            for name in Folder(self.spark, f"{self.path}/{folder}").names()
            if name.startswith(prefix)
        ]
        return {name.removeprefix(prefix): [f"{folder}/{name}"] for name in names}

    def _read_folders(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        if paths := [f"{self.path}/{folder}" for folder in folders]:
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
                .select(*schema.names)
            )
        return self._empty(schema)

    def _empty(self, schema: StructType) -> DataFrame:
        return (
            self.spark.range(1)
            .select(*[lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )


def _manifest_name(version: int) -> str:
    return f"{version:08d}.json"


def _new_folder_name() -> str:
    return f"write=w{uuid.uuid4().hex}"


class SnapshotTable(StoredTable):
    """A table that is fully overwritten by each write."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        super().__init__(spark, path)
        self._format = file_format

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as read back from storage."""
        previous = self._manifest()
        folder = _new_folder_name()
        rows.write.format(self._format).save(f"{self.path}/{folder}")
        self._commit(previous, rows.schema, {"rows": [folder]}, notes)
        return self._load(rows.schema, folder)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        manifest = self._manifest()
        return self._load(self._schema(manifest), manifest.parts["rows"][0])

    def current_folder(self) -> str:
        """Return the path of the current snapshot, for tools that read the data files directly."""
        return f"{self.path}/{self._manifest().parts['rows'][0]}"

    def _load(self, schema: StructType, folder: str) -> DataFrame:
        return (
            self.spark.read.format(self._format)
            .schema(schema)
            .load(f"{self.path}/{folder}")
        )


class PartitionedTable(StoredTable):
    """A table partitioned by a date, integer or simple string column. Writes overwrite entire partitions.

    ``within`` lists optional subpartition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column: str,
        schema: str | None = None,
        within: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self._columns = [column, *within]

    def missing(self, values: Iterable[date | int]) -> list[date | int]:
        """Return the given partition values that were never written. A partition written empty is not missing."""
        parts = self._manifest().parts
        return [value for value in values if str(value) not in parts]

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(
            self._manifest(),
            rows.schema,
            self._write_parts(self._rebalanced(rows), self._columns),
            notes,
        )

    def replace_partitions(
        self, rows: DataFrame, values: Sequence[date | int], **notes: Any
    ) -> None:
        """Overwrite the partitions in ``values`` with ``rows``, leaving all others unchanged."""
        previous = self._manifest()
        written = self._write_parts(
            self._rebalanced(rows) if len(values) > 1 else rows, self._columns
        )
        self._commit(
            previous,
            rows.schema,
            previous.parts | {str(value): [] for value in values} | written,
            notes,
        )

    def read(self) -> DataFrame:
        """Read the current rows. Filtering on the partition columns enables partition pruning."""
        manifest = self._manifest()
        return self._read_folders(
            self._schema(manifest), chain.from_iterable(manifest.parts.values())
        )

    def _rebalanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that a small partition is written as one file and a large one is split across tasks."""
        return rows.hint("rebalance", *self._columns)


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per non-null key. An upsert writes only the incoming rows.

    A table that grows over time is partitioned by the expression ``part``, typically a date, so reads and compaction
    touch only the relevant partitions. A row that moves to another partition must be deleted from the old one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        part: Column | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._part = part

    def upsert(
        self, rows: DataFrame, remove: Column | None = None, **notes: Any
    ) -> DataFrame:
        """Upsert rows and return them as read back from storage. Keys must be unique within each partition.

        Rows for which ``remove`` is true are tombstones that delete their key from their partition.
        """
        previous = self._manifest()
        schema = self._schema(previous)
        meta = {
            _REMOVED: lit(False) if remove is None else is_true(remove),
            _VERSION: lit(previous.version + 1),
        }
        written = self._write(rows.withColumns(meta), schema)
        parts = previous.parts | {
            name: previous.parts.get(name, []) + folders
            for name, folders in written.items()
        }
        if parts_to_compact := [
            parts.pop(name) for name in written if len(parts[name]) > MAX_UPSERTS + 1
        ]:
            parts |= self._write(self._apply_upserts(schema, parts_to_compact), schema)
        self._commit(previous, schema, parts, notes)
        return self._apply_upserts(schema, list(written.values())).select(*schema.names)

    def read(
        self, partition_filter: Callable[[str], bool] = lambda _: True
    ) -> DataFrame:
        """Read the current rows of partitions whose string value matches ``partition_filter`` (all by default)."""
        manifest = self._manifest()
        schema = self._schema(manifest)
        partition_folders = [
            folders
            for name, folders in manifest.parts.items()
            if partition_filter(name)
        ]
        return self._apply_upserts(schema, partition_folders).select(*schema.names)

    def _write(self, rows: DataFrame, schema: StructType) -> dict[str, list[str]]:
        partition_col = lit("all") if self._part is None else self._part.cast("string")
        output_df = rows.withColumn(_PART, partition_col).to(
            _with_metadata_columns(schema)
        )
        return self._write_parts(
            output_df if self._part is None else output_df.hint("rebalance", _PART),
            [_PART],
        )

    def _apply_upserts(
        self, schema: StructType, partition_folders: Sequence[Sequence[str]]
    ) -> DataFrame:
        """Merge each partition's upserts into its base rows. Folders must be ordered from oldest to newest."""
        storage_schema = _with_metadata_columns(schema)
        key = [_PART, *self.key]
        df = self._read_folders(
            storage_schema,
            [folder for folders in partition_folders for folder in folders[:1]],
        )
        if upsert_folders := [
            folder for folders in partition_folders for folder in folders[1:]
        ]:
            changes_df = self._read_folders(storage_schema, upsert_folders)
            latest_values = [
                max_by(name, _VERSION).alias(name)
                for name in storage_schema.names
                if name not in key
            ]
            df = df.join(changes_df, key, "left_anti").unionByName(
                changes_df.groupBy(*key).agg(*latest_values)
            )
        return df.where(~col(_REMOVED))


def _with_metadata_columns(schema: StructType) -> StructType:
    return (
        StructType([*schema])
        .add(_REMOVED, "boolean")
        .add(_VERSION, "long")
        .add(_PART, "string")
    )
