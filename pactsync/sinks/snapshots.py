"""A versioned Parquet table with atomic commits.

Parquet has no in-place update, and an overwrite deletes the old data before the new data exists.
Each write therefore goes to a new folder, and a numbered JSON manifest then lists the folders in
the next version. Readers only follow manifests, so they never see uncommitted data::

    <table>/data/_write=w<id>/[<partition>=<value>/]part-*.parquet
    <table>/versions/0000000001.json
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pactsync.storage import ManagedFolder, Storage, literal_path
from pactsync.workspace import output_folder

_RESTORED_VERSION_KEY = "restored_version"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. Version 0 is the table before its first commit."""

    version: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: str | None = None
    folders: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


class SnapshotTable:
    """A versioned table at ``path``. Assumes a single writer and never deletes a version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.storage = Storage(spark, path)
        self.path = self.storage.absolute(path)

    @property
    def version(self) -> int:
        """The current version number."""
        latest_manifest = self.storage.last_name(f"{self.path}/versions", "*.json")
        return int(latest_manifest.removesuffix(".json")) if latest_manifest else 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the current version."""
        version = self.version if version is None else version
        return self._load(version) if version else Snapshot()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the current version."""
        snapshot = self.snapshot(version)
        if snapshot.version == 0:
            raise FileNotFoundError(f"Nothing has been published at {self.path}")
        return self.read_folders(snapshot, snapshot.folders)

    def read_last_write(self) -> DataFrame:
        """Read only the folders added by the current version."""
        current = self.snapshot()
        previous_folders = set(self.snapshot(current.version - 1).folders)
        return self.read_folders(
            current, [f for f in current.folders if f not in previous_folders]
        )

    def read_folders(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        """Read the given folders of a snapshot in a single scan that supports partition pruning."""
        if not folders:
            return self.spark.createDataFrame([], snapshot.schema).limit(0)
        reader = self.spark.read.schema(snapshot.schema)
        paths = map(literal_path, folders)
        if snapshot.partition_by is None:
            return reader.parquet(*paths)
        df = reader.option("basePath", f"{self.path}/data").parquet(*paths)
        return df.select(*snapshot.schema.names)

    def read_notes(self, schema: str) -> DataFrame:
        """Read the commit metadata of each version in `lineage`, using the given DDL schema."""
        manifest_paths = [
            literal_path(self._version_file(snapshot.version))
            for snapshot in self.lineage()
        ]
        return (
            self.spark.read.schema(f"notes STRUCT<{schema}>")
            .json(manifest_paths)
            .select("notes.*")
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes as one version, or roll back and re-raise if the block raises.

        Raises ``FileExistsError`` if a concurrent writer commits first.
        """
        transaction = Transaction(self)
        try:
            yield transaction
        except BaseException:
            transaction.discard()
            raise
        try:
            self._commit(transaction.pending)
        except FileExistsError:
            # Only roll back on a conflict: after any other error the commit may have succeeded.
            transaction.discard()
            raise

    def publish(self, df: DataFrame, partition_by: str | None = None) -> SnapshotTable:
        """Overwrite the table with ``df`` as a new version."""
        with self.transaction() as transaction:
            transaction.overwrite(df, partition_by)
        return self

    def adopt(self, parquet_path: str) -> SnapshotTable:
        """Initialize the table from existing Parquet data without copying, if it has no commits."""
        if self.version == 0:
            schema = self.spark.read.parquet(literal_path(parquet_path)).schema
            folder = Storage(self.spark, parquet_path).absolute(parquet_path)
            self._commit(Snapshot(1, schema, folders=[folder]))
        return self

    def restore(self, version: int) -> None:
        """Restore an earlier version by committing a new version that references its files."""
        snapshot = self._load(version)
        self._commit(
            replace(
                snapshot,
                version=self.version + 1,
                notes={_RESTORED_VERSION_KEY: version},
            )
        )

    def lineage(self) -> Iterator[Snapshot]:
        """Yield the current snapshot and its ancestors, newest first, skipping rolled-back ones."""
        version = self.version
        while version:
            snapshot = self._load(version)
            yield snapshot
            version = snapshot.notes.get(_RESTORED_VERSION_KEY, version - 1)

    def _load(self, version: int) -> Snapshot:
        if not self.storage.exists(self._version_file(version)):
            raise FileNotFoundError(f"{self.path} has no version {version}")
        manifest = json.loads(self.storage.read_text(self._version_file(version)))
        return Snapshot(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _commit(self, snapshot: Snapshot) -> None:
        manifest = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        self.storage.create_text(
            self._version_file(snapshot.version), json.dumps(manifest)
        )


class Transaction:
    """Staged writes that are not yet visible to readers. ``notes`` holds the commit metadata."""

    def __init__(self, table: SnapshotTable):
        base = table.snapshot()
        self.notes: dict[str, Any] = {}
        self.pending = Snapshot(
            base.version + 1, base.schema, base.partition_by, base.folders, self.notes
        )
        self._table = table
        self._written: list[ManagedFolder] = []

    def read(self) -> DataFrame:
        """Read the table, including this transaction's uncommitted changes."""
        return self._table.read_folders(self.pending, self.pending.folders)

    def overwrite(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace all rows and the schema. A partitioned table stays partitioned."""
        self._keep(self._write(df, partition_by))

    def append(self, df: DataFrame, partition_by: str | None = None) -> None:
        """Append rows without rewriting existing data."""
        self._keep([*self.pending.folders, *self._write(df, partition_by)])

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others untouched."""
        if self.pending.partition_by is None:
            raise ValueError(f"{self._table.path} is not partitioned")
        new_folders = self._write(df, None)
        replaced_partitions = {folder.rpartition("/")[2] for folder in new_folders}
        retained_folders = [
            f
            for f in self.pending.folders
            if f.rpartition("/")[2] not in replaced_partitions
        ]
        self._keep([*retained_folders, *new_folders])

    def rewrite(self, folders: Sequence[str], df: DataFrame) -> None:
        """Replace the given folders with ``df``, leaving the others untouched."""
        replaced_folders = set(folders)
        retained_folders = [
            folder for folder in self.pending.folders if folder not in replaced_folders
        ]
        self._keep([*retained_folders, *self._write(df, None)])

    def discard(self) -> None:
        """Delete the folders written by this transaction."""
        for folder in self._written:
            folder.discard()

    def _keep(self, folders: Sequence[str]) -> None:
        self.pending = replace(self.pending, folders=folders)

    def _write(self, df: DataFrame, partition_by: str | None) -> list[str]:
        partition_by = partition_by or self.pending.partition_by
        self.pending = replace(
            self.pending, schema=df.schema, partition_by=partition_by
        )
        folder = self._table.storage.reserve(f"{self._table.path}/data/_write=w")
        self._written.append(folder)
        if partition_by is None:
            df.write.parquet(folder.path)
            return [folder.path]
        # Rebalance to spread skewed partitions across tasks and write small ones as a single file.
        df.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            folder.path
        )
        names = self._table.storage.list_names(folder.path)
        return [
            f"{folder.path}/{name}"
            for name in names
            if name.startswith(f"{partition_by}=")
        ]


def open_table(spark: SparkSession, output_dir: str | None, name: str) -> SnapshotTable:
    """Open table ``name`` in ``output_dir``, or a new one in the shared folder if that is None."""
    return SnapshotTable(spark, output_folder(spark, output_dir, name))


def write_snapshot(df: DataFrame, path: str) -> None:
    """Publish ``df`` as the next version of the table at ``path``."""
    SnapshotTable(df.sparkSession, path).publish(df)


def read_snapshot(
    spark: SparkSession, path: str, version: int | None = None
) -> DataFrame:
    """Read a committed version of the table at ``path``, defaulting to the current version."""
    return SnapshotTable(spark, path).read(version)
