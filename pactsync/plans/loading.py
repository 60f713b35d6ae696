"""Load downloaded report files into the contract table or into the archive.

Malformed files are skipped without affecting the other files. Each one is recorded with its
rejection reason in the ``refused_files`` table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    FILE_ORDER,
    KEY_COLUMNS,
    RESULT_COLUMNS,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
)
from pactsync.functions.dates import truncate_to_month
from pactsync.plans.refresh import RunCounts, apply_updates, open_contracts
from pactsync.plans.reports import VALID_ROW_PREDICATE, parse_report
from pactsync.plans.updates import Updates, reduce_report
from pactsync.sinks.snapshots import SnapshotTable, open_table
from pactsync.sources.report_files import (
    ACCEPTED,
    decode_files,
    inspect_files,
    split_files,
    with_layouts,
)
from pactsync.sources.tables import FILES, LAYOUTS, read_table, read_tables
from pactsync.workspace import materialize, temporary_stages

log = logging.getLogger(__name__)

REJECTED_FILES = "refused_files"
REJECTION_COLUMNS = (
    "file_id",
    "file_name",
    "received_at",
    "verdict",
    "missing_columns",
)

_LEDGER_VERSION_KEY = "ledger_version"


def parse_files(decoded_files: DataFrame) -> DataFrame:
    """Parse the accepted files into records and emit one ``refusal`` row per rejected file.

    Returning both in one DataFrame means each file's contents are read only once.
    """
    rejection = F.when(F.col("verdict") != ACCEPTED, F.struct(*REJECTION_COLUMNS))
    inspected_files = inspect_files(decoded_files).withColumn("refusal", rejection)
    records = split_files(inspected_files, ["received_at", "file_id", "refusal"])
    return parse_report(records, [*FILE_ORDER, "refusal"])


def reduce_files(decoded_files: DataFrame) -> tuple[Updates, DataFrame]:
    """Return the latest update per key, by file arrival order, and the rejected files."""
    updates = reduce_report(
        parse_files(decoded_files), FILE_ORDER, keep_apart=["refusal"]
    )
    return updates, _select_rejected_files(updates.reduced)


def _select_rejected_files(parsed: DataFrame) -> DataFrame:
    return parsed.filter("refusal IS NOT NULL").select("refusal.*")


def record_rejected_files(rejected_files: DataFrame, table: SnapshotTable) -> None:
    """Append the rejected files to ``table``, skipping those already recorded."""
    with table.transaction() as transaction:
        if table.version:
            rejected_files = rejected_files.join(
                transaction.read(), ["file_id", "verdict"], "left_anti"
            )
        transaction.append(rejected_files)
    log.info("Refused files and their reasons are listed in %s", table.path)


def apply_files(
    table: SnapshotTable,
    decoded_files: DataFrame,
    refusals: SnapshotTable,
    set_columns: Sequence[str] = VALUE_COLUMNS,
) -> RunCounts:
    """Refresh ``table`` from all decoded files in one merge, and record the rejected files."""
    updates, rejected_files = reduce_files(decoded_files)
    record_rejected_files(rejected_files, refusals)
    return apply_updates(table, updates, set_columns)


@temporary_stages()
def refresh_contracts_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate, clean and apply all downloaded files, and return the published contract table."""
    files = decode_files(read_table(spark, data_dir, FILES))
    table = open_contracts(spark, data_dir, output_dir)
    apply_files(table, files, open_table(spark, output_dir, REJECTED_FILES))
    return table.read()


@temporary_stages()
def refresh_with_column_mapping(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh from files of several report versions, mapping their headers via the layout table.

    Each matched row also stores the ``file_id`` of its source file.
    """
    files = decode_files(with_layouts(*read_tables(spark, data_dir, FILES, LAYOUTS)))
    table = open_contracts(spark, data_dir, output_dir)
    apply_files(
        table,
        files,
        open_table(spark, output_dir, REJECTED_FILES),
        [*VALUE_COLUMNS, "file_id"],
    )
    return table.read().select(*RESULT_COLUMNS, "file_id")


@temporary_stages()
def archive_files(
    files: DataFrame, archive: SnapshotTable, refusals: SnapshotTable
) -> None:
    """Append the files' valid records to the archive in one commit, partitioned by month.

    A ledger tracks the id of every processed file, including rejected and empty ones, so a rerun
    reads only the ids. Each archive version references its ledger version, so entries from a load
    that failed before committing are never read.
    """
    ledger = SnapshotTable(archive.spark, f"{archive.path}/ledger")
    ledger_version = next(
        filter(None, (s.notes.get(_LEDGER_VERSION_KEY) for s in archive.lineage())),
        None,
    )
    new_ids = files.select("file_id")
    if ledger_version:
        new_ids = materialize(
            new_ids.join(ledger.read(ledger_version), "file_id", "left_anti")
        )
        if new_ids.isEmpty():
            return
        files = files.join(new_ids, "file_id", "left_semi")
        if ledger.version != ledger_version:
            ledger.restore(ledger_version)

    with archive.transaction() as archive_txn:
        parsed = materialize(parse_files(decode_files(files)))
        record_rejected_files(_select_rejected_files(parsed), refusals)
        with ledger.transaction() as ledger_txn:
            (ledger_txn.append if ledger_version else ledger_txn.overwrite)(new_ids)
        valid_records = parsed.filter(VALID_ROW_PREDICATE).withColumn(
            "month_start", truncate_to_month("received_at")
        )
        archive_txn.append(valid_records.drop("refusal"), partition_by="month_start")
        archive_txn.notes[_LEDGER_VERSION_KEY] = ledger_txn.pending.version


def summarize_archive(records: DataFrame) -> DataFrame:
    """Compute summary statistics of the archived records for each arrival month."""
    return records.groupBy("month_start").agg(
        F.countDistinct("file_id").alias("file_count"),
        F.expr("count(*) AS record_count"),
        F.countDistinct(*KEY_COLUMNS).alias("key_count"),
        F.expr(f"count_if({STATUS} IS NULL) AS without_status"),
        F.min(START_DATE).alias("earliest_start"),
        F.max(START_DATE).alias("latest_start"),
    )


@temporary_stages()
def archive_clean_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Archive all downloaded files and summarise the archive by month.

    Runs ``loads`` incremental loads. The second adds only the files that landed during the first.
    """
    archive = open_table(spark, output_dir, "report_archive")
    rejections_table = open_table(spark, output_dir, REJECTED_FILES)
    for _ in range(loads):
        archive_files(read_table(spark, data_dir, FILES), archive, rejections_table)
    return summarize_archive(archive.read())
