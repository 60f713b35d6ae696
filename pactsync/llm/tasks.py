"""Helpers for running vectorized code on size-bounded Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pactsync.storage import Storage
from pactsync.workspace import new_folder

# Small enough for a chunk's intermediate arrays to fit in the CPU cache.
CHUNK_BYTES = 1 << 18

Columns = Mapping[str, Any]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, once per application."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive has already been distributed with --py-files.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        path = f"{new_folder(spark, 'code')}.zip"
        storage = Storage(spark, path)
        storage.create(path, buffer.getvalue())
        sc.addPyFile(storage.absolute(path))
    _shipped_contexts.add(sc)


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's chunks to produce columns matching ``schema``.

    A chunk holds at most ``chunk_bytes`` of ``text``, plus one row of any length. If there is no
    ``text`` column, Spark's Arrow batches are passed through without splitting.
    """
    ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _cut(batch, chunk_bytes))
        for columns in func(chunks):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame,
    func: Callable[[list[bytes]], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the binary ``text`` column with the columns that ``func`` computes for each text."""
    other_fields = [field for field in df.schema if field.name != "text"]
    names = [field.name for field in other_fields]

    def process_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            yield {
                **{name: chunk[name] for name in names},
                **func(chunk["text"].to_pylist()),
            }

    return map_chunks(
        df,
        process_chunks,
        StructType([*other_fields, *StructType.fromDDL(schema)]),
        chunk_bytes,
    )


def list_column(sizes: np.ndarray, values: Any) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` into consecutive lists of ``sizes``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _cut(batch: pa.RecordBatch, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    if not batch.num_rows:
        return
    if "text" not in batch.schema.names:
        yield batch
        return
    sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 1
    _, starts, counts = np.unique(
        (np.cumsum(sizes) - sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    yield from map(batch.slice, starts, counts)
