"""Incrementally update contract values as report rows or report files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pactsync.columns import (
    ARRIVAL_ORDER,
    FILE_ORDER,
    KEY_COLUMNS,
    KEY_DDL,
    RESULT_COLUMNS,
    VALUE_COLUMNS,
    VALUES_DDL,
)
from pactsync.operators.merge import get_latest_per_key, update_matched
from pactsync.operators.schema import ensure_columns
from pactsync.plans.loading import REJECTED_FILES, reduce_files
from pactsync.plans.reports import clean_report
from pactsync.sources.report_files import decode_files
from pactsync.sources.tables import CONTRACTS, FILES, ROWS, read_table, stream_table
from pactsync.streaming.job import StreamJob
from pactsync.streaming.tables import BatchTable, create_static_table


class ContractRefresh(StreamJob):
    """Refresh a snapshot of ``contracts`` from a stream of report rows.

    The snapshot is written once. Each batch commits only its latest update per key, along with its
    arrival order, so it reads no existing state. The latest updates are merged into the snapshot
    on read, which also prevents a late-arriving row from overwriting a newer one.
    """

    def __init__(self, contracts: DataFrame, folder: str | None = None):
        super().__init__(contracts.sparkSession, folder)
        snapshot = ensure_columns(contracts, StructType.fromDDL(VALUES_DDL))
        self._contracts = create_static_table(self, CONTRACTS, snapshot, divide_by=())
        self._updates = BatchTable(
            self, "updates", f"{KEY_DDL}, {VALUES_DDL}", self._last_rows
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clean_report(stream, ARRIVAL_ORDER)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._updates.add(self._last_rows(batch), batch_id)

    def result(self) -> DataFrame:
        return update_matched(
            self._contracts.read(), self._updates.read(), KEY_COLUMNS, VALUE_COLUMNS
        )

    @staticmethod
    def _last_rows(rows: DataFrame) -> DataFrame:
        return get_latest_per_key(rows, KEY_COLUMNS, ARRIVAL_ORDER)


def stream_refresh_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply streamed report rows to a snapshot of the contract table and return the result."""
    job = ContractRefresh(read_table(spark, data_dir, CONTRACTS), output_dir)
    return job.catch_up(stream_table(spark, data_dir, ROWS)).select(*RESULT_COLUMNS)


class FileIngest(StreamJob):
    """Maintain the latest values per key from streamed files; record rejections in ``refused``."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.refused = BatchTable(
            self,
            REJECTED_FILES,
            "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, "
            "verdict STRING, missing_columns STRING",
        )
        self._latest = BatchTable(
            self,
            "latest_values",
            f"{KEY_DDL}, {VALUES_DDL}, file_id BIGINT, record_no BIGINT",
            combine=self._last_records,
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        updates, rejected_files = reduce_files(decode_files(batch))
        self.refused.add(rejected_files, batch_id)
        self._latest.add(updates.rows.drop("refusal"), batch_id)

    def result(self) -> DataFrame:
        return self._latest.read()

    @staticmethod
    def _last_records(records: DataFrame) -> DataFrame:
        return get_latest_per_key(records, KEY_COLUMNS, FILE_ORDER)


def stream_ingest_report_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the downloaded files into a table of each contract's latest reported values."""
    return FileIngest(spark, output_dir).catch_up(stream_table(spark, data_dir, FILES))
