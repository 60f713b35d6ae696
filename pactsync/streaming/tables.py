"""State tables with exactly-once micro-batch writes and partition-pruned reads.

Tables used for lookups are hash-partitioned by key. Within a partition, the folders of every
`COMPACT_AFTER_BATCHES` batches are compacted into one, and compacted folders are merged likewise.
Write amplification and folder count therefore grow only logarithmically with the batch count.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key
from pactsync.sinks.snapshots import Snapshot, SnapshotTable
from pactsync.streaming.job import StreamJob

Transform = Callable[[DataFrame], DataFrame]

COMPACT_AFTER_BATCHES = 8

_PARTITION_COLUMN = "part_no"
_BEFORE_FIRST_BATCH = -1


class BatchTable:
    """A state table of ``job`` that appends each batch and commits its batch id with it.

    ``combine`` merges rows from multiple batches into the table's contents, for example by keeping
    the latest row per key; each batch must already be combined on its own. It is applied on read
    and persisted by compaction. Rows that it merges must have the same ``divide_by`` values.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        combine: Transform | None = None,
        divide_by: Sequence[str] = (),
    ):
        self._table = SnapshotTable(job.spark, f"{job.folder}/{name}")
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._divide_by = divide_by
        self._n_parts = self.notes().get("parts", job.state_parts)

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the last committed batch, including its batch id."""
        return self._table.snapshot().notes

    def add(self, df: DataFrame, batch_id: int, **notes: Any) -> None:
        """Append a batch idempotently, skipping it if it has already been committed."""
        stored = self._table.snapshot()
        if stored.version and stored.notes["batch_id"] >= batch_id:
            return
        self._compact(stored)
        with self._table.transaction() as transaction:
            existing_folders = set(transaction.pending.folders)
            transaction.append(
                self._with_part(df), _PARTITION_COLUMN if self._divide_by else None
            )
            write_counts = Counter(stored.notes.get("writes"))
            write_counts.update(
                map(self._part_of, set(transaction.pending.folders) - existing_folders)
            )
            transaction.notes.update(
                notes, batch_id=batch_id, parts=self._n_parts, writes=write_counts
            )

    def read(
        self, where: Column | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, which is empty before the first batch.

        ``where`` filters the stored rows and ``among`` semi-joins them on ``divide_by``, both
        before ``combine`` is applied. Partitions that no key in ``among`` hashes to are pruned.
        """
        stored = self._table.snapshot()
        partitions = self._folders_by_part(stored)
        if partitions and among is not None:
            partition_ids = (
                self._with_part(among).select(_PARTITION_COLUMN).distinct().collect()
            )
            partitions = {
                name: partitions[name]
                for (n,) in partition_ids
                if (name := f"{_PARTITION_COLUMN}={n}") in partitions
            }
        if not partitions:
            return self._table.spark.createDataFrame([], self._schema).limit(0)
        df = self._table.read_folders(
            stored, list(chain.from_iterable(partitions.values()))
        )
        if where is not None:
            df = df.filter(where)
        if among is not None:
            df = lookup_join(
                df, among.select(*self._divide_by).distinct(), self._divide_by, "semi"
            )
        if self._combine and any(len(folders) > 1 for folders in partitions.values()):
            df = self._combine(df)
        return self._visible(df).select(*self._schema.names)

    def read_last_batch(self) -> DataFrame:
        """Read the rows of the most recently appended batch."""
        return self._table.read_last_write().drop(_PARTITION_COLUMN)

    def _visible(self, combined_df: DataFrame) -> DataFrame:
        return combined_df

    def _with_part(self, df: DataFrame) -> DataFrame:
        if not self._divide_by:
            return df
        key_columns = (
            F.col(name).try_cast(self._schema[name].dataType)
            for name in self._divide_by
        )
        return df.withColumn(
            _PARTITION_COLUMN, F.pmod(F.xxhash64(*key_columns), F.lit(self._n_parts))
        )

    def _part_of(self, folder: str) -> str:
        return folder.rpartition("/")[2] if self._divide_by else ""

    def _folders_by_part(self, stored: Snapshot) -> dict[str, list[str]]:
        partitions = defaultdict(list)
        for folder in stored.folders:
            partitions[self._part_of(folder)].append(folder)
        return partitions

    def _compact(self, stored: Snapshot) -> None:
        """Compact the newest folders of each partition that exceeds its target folder count."""
        folders_to_compact = []
        for partition, folders in self._folders_by_part(stored).items():
            target_count = _digit_sum(
                stored.notes["writes"][partition], COMPACT_AFTER_BATCHES
            )
            if len(folders) > target_count:
                folders_to_compact += folders[target_count - 1 :]
        if folders_to_compact:
            df = self._table.read_folders(stored, folders_to_compact)
            combined_df = self._combine(df) if self._combine else df
            with self._table.transaction() as transaction:
                transaction.rewrite(folders_to_compact, self._with_part(combined_df))
                transaction.notes.update(stored.notes)


def _digit_sum(number: int, base: int) -> int:
    return number % base + _digit_sum(number // base, base) if number else 0


def create_static_table(
    job: StreamJob, name: str, df: DataFrame, divide_by: Sequence[str]
) -> BatchTable:
    """Write ``df`` once, when the job first starts, partitioned for per-batch lookups."""
    table = BatchTable(
        job, f"fixed/{name}", df.schema.toNullable().toDDL(), divide_by=divide_by
    )
    table.add(df, _BEFORE_FIRST_BATCH)
    return table


class KeyedTable(BatchTable):
    """A table with one row per key that supports upserts and deletes by later batches."""

    def __init__(
        self,
        job: StreamJob,
        name: str,
        schema: str,
        keys: Sequence[str],
        divide_by: Sequence[str] = (),
    ):
        super().__init__(job, name, schema, self._latest, divide_by)
        self._keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same keys."""
        self.add(
            df.selectExpr("*", "false AS _removed", f"{batch_id}L AS _batch"), batch_id
        )

    def replace(
        self, old: DataFrame, new: DataFrame, batch_id: int, **notes: Any
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the differences."""
        row_struct = F.struct(*old.columns)
        versions_df = old.select(*self._keys, row_struct.alias("old")).unionByName(
            new.select(*self._keys, row_struct.alias("new")), allowMissingColumns=True
        )
        changes_df = (
            versions_df.groupBy(*self._keys)
            .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
            .filter("NOT old <=> new")
            .selectExpr("coalesce(new, old) AS row", "new IS NULL AS _removed")
            .selectExpr("row.*", "_removed", f"{batch_id}L AS _batch")
        )
        self.add(changes_df, batch_id, **notes)

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._keys, ["_batch"])

    def _visible(self, combined_df: DataFrame) -> DataFrame:
        return combined_df.filter("NOT _removed")


def time_range(df: DataFrame, timestamp_column: str) -> tuple[Column, Column]:
    """Return the min and max of a TIMESTAMP_NTZ column as literals, which allow file skipping."""
    bounds = df.selectExpr(
        f"string(min({timestamp_column}))", f"string(max({timestamp_column}))"
    ).first()
    earliest, latest = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    return earliest, latest
