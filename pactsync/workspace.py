"""Working folders in the shared storage that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pactsync.storage import ManagedFolder, Storage, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_stages_to_remove: ContextVar[list[ManagedFolder]] = ContextVar("stages_to_remove")
_active_writes: Counter[SparkSession] = Counter()
_settings_lock = threading.Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It may be left unset only in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="pactsync-"))
    return context.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/pactsync/{label}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return ``output_dir/name``, or a unique shared path if ``output_dir`` is None."""
    return f"{output_dir}/{name}" if output_dir else new_folder(spark, name)


def materialize(
    df: DataFrame, partition_by: str | None = None, dictionary: bool = True
) -> DataFrame:
    """Write ``df`` to a Parquet staging folder in shared storage and read it back.

    The staged copy survives executor loss, truncates the lineage, supports column pruning, and
    gives the optimizer accurate size statistics, so later joins broadcast it only if it is small.
    Upstream shuffle files are cleaned up immediately. High-cardinality values, such as hashes, are
    faster to write with ``dictionary`` encoding disabled.
    """
    return _write_stage(df, _stages_to_remove.get([]), partition_by, dictionary)


def materialized(
    build: Callable[..., DataFrame], dictionary: bool = True
) -> Callable[..., DataFrame]:
    """Decorate ``build`` to `materialize` its result and delete intermediate staging folders."""

    @functools.wraps(build)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_stages = _stages_to_remove.get([])
        with temporary_stages():
            return _write_stage(build(*args, **kwargs), outer_stages, None, dictionary)

    return wrapper


def _write_stage(
    df: DataFrame,
    owner: list[ManagedFolder],
    partition_by: str | None,
    dictionary: bool,
) -> DataFrame:
    spark = df.sparkSession
    prefix = f"{shared_folder(spark)}/pactsync/stage-"
    stage = Storage(spark, prefix).reserve(prefix)
    owner.append(stage)
    with _shuffle_cleanup_enabled(spark):
        writer = df.write.option("parquet.enable.dictionary", dictionary)
        writer.parquet(stage.path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(literal_path(stage.path))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is staging data, unless already enabled."""
    with _settings_lock:
        is_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "false"
        owns_setting = is_disabled or spark in _active_writes
        if owns_setting:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        with _settings_lock:
            _active_writes[spark] -= owns_setting
            if not _active_writes[spark]:
                del _active_writes[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, not owns_setting)


def materialize_with_totals(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *metric_columns)), observation.get


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete this block's staging folders on exit. Its results must be written before then.

    Outside such a block staging folders are kept, because a returned DataFrame may still read them.
    """
    stages: list[ManagedFolder] = []
    token = _stages_to_remove.set(stages)
    try:
        yield
    finally:
        _stages_to_remove.reset(token)
        for stage in stages:
            stage.discard()
