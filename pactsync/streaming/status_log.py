"""A status change log that is corrected when late report rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import ARRIVAL_ORDER, KEY_COLUMNS, KEY_DDL, START_DATE, STATUS
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key, update_matched
from pactsync.plans.history import drop_consecutive_duplicates, to_observations
from pactsync.plans.reports import clean_report
from pactsync.sources.tables import CONTRACTS, ROWS, read_table, stream_table
from pactsync.streaming.job import StreamJob
from pactsync.streaming.tables import (
    BatchTable,
    KeyedTable,
    create_static_table,
    time_range,
)
from pactsync.workspace import materialize


def status_changes(observations: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the observed status changes of each contract row, starting from its stored status."""
    stored_statuses = contracts.selectExpr(
        "id", *KEY_COLUMNS, f"{STATUS} AS stored_status"
    )
    return (
        lookup_join(
            drop_consecutive_duplicates(observations, [STATUS]),
            stored_statuses,
            KEY_COLUMNS,
            "inner",
        )
        .selectExpr(
            "id",
            "received_at AS changed_at",
            f"IF(previous IS NULL, stored_status, previous.{STATUS}) AS old_status",
            f"{STATUS} AS new_status",
        )
        .filter("NOT old_status <=> new_status")
    )


class StatusLog(StreamJob):
    """Maintain a log with one row per status change of each contract row.

    A batch only affects its own keys, from its earliest timestamp onward. Only that range of the
    log is recomputed, starting from the status logged as of that timestamp. A batch with no late
    data therefore skips the files of all earlier observations.
    """

    def __init__(self, contracts: DataFrame, folder: str | None = None):
        super().__init__(contracts.sparkSession, folder)
        self._contracts = create_static_table(
            self, CONTRACTS, contracts.select("id", *KEY_COLUMNS, STATUS), KEY_COLUMNS
        )
        self._observations = BatchTable(
            self,
            "observations",
            f"{KEY_DDL}, received_at TIMESTAMP_NTZ, {STATUS} STRING",
            combine=to_observations,
            divide_by=KEY_COLUMNS,
        )
        self._log = KeyedTable(
            self,
            "status_changes",
            "id BIGINT, changed_at TIMESTAMP_NTZ, old_status STRING, new_status STRING",
            keys=["id", "changed_at"],
            divide_by=["id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_report(stream, ARRIVAL_ORDER).drop(START_DATE)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._observations.add(to_observations(batch_df), batch_id)
        new_observations = self._observations.read_last_batch()
        batch_start, _ = time_range(new_observations, "received_at")

        contracts = materialize(self._contracts.read(among=new_observations))
        logged_changes = self._log.read(among=contracts)
        prior_changes = logged_changes.filter(
            F.col("changed_at") < batch_start
        ).withColumnRenamed("new_status", STATUS)
        prior_statuses = get_latest_per_key(prior_changes, ["id"], ["changed_at"])
        recent_observations = self._observations.read(
            F.col("received_at") >= batch_start, among=new_observations
        )
        self._log.replace(
            old=logged_changes.filter(F.col("changed_at") >= batch_start),
            new=status_changes(
                recent_observations,
                update_matched(contracts, prior_statuses, ["id"], [STATUS]),
            ),
            batch_id=batch_id,
        )

    def result(self) -> DataFrame:
        return self._log.read()


def stream_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the report rows into a contract status change log and return the log."""
    job = StatusLog(read_table(spark, data_dir, CONTRACTS), output_dir)
    return job.catch_up(stream_table(spark, data_dir, ROWS))
