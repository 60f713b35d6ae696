"""Base class for starting, stopping and resuming streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pactsync.workspace import new_folder, temporary_stages

# Number of partitions a new job uses for state tables that are looked up by key.
STATE_PARTITIONS_SETTING = "spark.pactsync.state.parts"
DEFAULT_STATE_PARTITIONS = 16


class StreamJob(ABC):
    """A streaming job that maintains tables, stored with its checkpoint under ``folder``.

    To resume a stopped job, recreate it with the same ``folder``. If ``folder`` is omitted, the job
    starts from scratch in the shared workspace.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_folder(spark, type(self).__name__)
        self.state_parts = int(
            spark.conf.get(STATE_PARTITIONS_SETTING, str(DEFAULT_STATE_PARTITIONS))
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch. Spark replays the same batch after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.prepare(stream).writeStream.foreachBatch(self._commit_and_tidy)
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all pending input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _commit_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_stages():
            self.commit(batch, batch_id)
