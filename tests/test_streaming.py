"""Test that streaming matches batch results regardless of batching, arrival order or crashes."""

import datetime as dt
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pactsync.crosscheck import load_reference_queries
from pactsync.sinks.snapshots import SnapshotTable
from pactsync.sources.tables import CONTRACTS, FILES, ROWS, read_table, stream_table
from pactsync.streaming import tables
from pactsync.streaming.current_values import ContractRefresh, FileIngest
from pactsync.streaming.early_updates import EarlyUpdates, merge_streams
from pactsync.streaming.intake import DailyIntake, LineRouter
from pactsync.streaming.silences import InactivityAlerts
from pactsync.streaming.status_log import StatusLog
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    HEADER,
    NEW_YEAR,
    arrow_table,
    assert_matches_sql,
    to_multiset,
    make_contract,
    make_delivery,
    make_df,
    make_report_file,
    write_tables,
)

# Reference query for the job's stored result -> (job class, streamed source tables)
JOBS = {
    "refresh_contracts": (ContractRefresh, [ROWS]),
    "stream_ingest_report_files": (FileIngest, [FILES]),
    "stream_clean_rows_once": (LineRouter, [ROWS]),
    "stream_daily_intake": (DailyIntake, [ROWS]),
    "stream_status_changes": (StatusLog, [ROWS]),
    "stream_hold_early_updates": (EarlyUpdates, [ROWS, CONTRACTS]),
    "stream_silent_contracts": (InactivityAlerts, [ROWS]),
}
JOBS_REQUIRING_CONTRACTS = (ContractRefresh, DailyIntake, StatusLog)


def append_stream_file(data_dir, table_name, rows):
    """Add one Parquet file to a streaming source table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def split_into_three_batches(rows, rng):
    """Split rows into three batches by timestamp, assigning about a third to a random batch."""
    rows = sorted(
        rows, key=lambda row: str(row.get("received_at") or row.get("criado_em"))
    )
    batches = [[], [], []]
    for position, row in enumerate(rows):
        on_time_batch = position * 3 // len(rows)
        batches[rng.choice([on_time_batch, on_time_batch, rng.randrange(3)])].append(
            row
        )
    return batches


@pytest.mark.parametrize("name", JOBS)
def test_late_rows_crashes_and_compaction_do_not_change_the_result(
    spark, tmp_path, monkeypatch, name
):
    job_class, source_tables = JOBS[name]
    table_rows = make_edge_case_tables(seed=3)
    data_dir = write_tables(tmp_path / "whole", **table_rows)
    batches = {
        table: split_into_three_batches(table_rows[table], random.Random(name))
        for table in source_tables
    }
    contracts_or_spark = (
        read_table(spark, data_dir, CONTRACTS)
        if job_class in JOBS_REQUIRING_CONTRACTS
        else spark
    )
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 2)
    original_add = tables.BatchTable.add

    def add_and_crash(table, *args, **kwargs):
        metadata_before = table.notes()
        original_add(table, *args, **kwargs)
        if table.notes() != metadata_before:
            raise RuntimeError("stopped between a commit and the checkpoint")

    def read_stream():
        streams = [
            stream_table(spark, f"{tmp_path}/landing", table) for table in source_tables
        ]
        return merge_streams(*streams) if job_class is EarlyUpdates else streams[0]

    for batch_index in range(3):
        for table in source_tables:
            append_stream_file(tmp_path / "landing", table, batches[table][batch_index])
        job = job_class(contracts_or_spark, f"{tmp_path}/job")
        if batch_index == 2:
            # Inject one crash after each table commit in the last batch.
            monkeypatch.setattr(tables.BatchTable, "add", add_and_crash)
            for _ in (tmp_path / "job").glob("*/versions"):
                with pytest.raises(StreamingQueryException, match="stopped"):
                    job_class(contracts_or_spark, job.folder).catch_up(read_stream())
        result = job.catch_up(read_stream())
    assert_matches_sql(result, load_reference_queries()[name], data_dir)


def line(code, status="S"):
    return (code, "2024", "1/5/2024", status)


@pytest.mark.parametrize(
    "name", [name for name, (_, streamed) in JOBS.items() if ROWS in streamed]
)
def test_single_key_batch_reads_at_most_one_partition_per_table(
    spark, tmp_path, monkeypatch, name
):
    job_class = JOBS[name][0]
    codes = [f"C{number}" for number in range(500)]
    created_at = NEW_YEAR + dt.timedelta(days=5)
    contracts = make_df(
        spark,
        CONTRACTS,
        (make_contract(*c, criado_em=created_at) for c in enumerate(codes)),
    )
    job = job_class(
        contracts if job_class in JOBS_REQUIRING_CONTRACTS else spark, str(tmp_path)
    )

    def commit_batch(batch_id, lines, new_contracts):
        rows = make_df(spark, ROWS, lines)
        batch = (
            merge_streams(rows, new_contracts)
            if job_class is EarlyUpdates
            else job.prepare(rows)
        )
        job.commit(batch, batch_id)

    commit_batch(
        0,
        [row for n, code in enumerate(codes) for row in make_delivery(n, line(code))],
        contracts,
    )
    partitions_read = defaultdict(set)
    original_read_folders = SnapshotTable.read_folders

    def read_folders_spy(table, snapshot, folders):
        partitions_read[table.path].update(
            folder.rpartition("/")[2] for folder in folders
        )
        return original_read_folders(table, snapshot, folders)

    monkeypatch.setattr(SnapshotTable, "read_folders", read_folders_spy)
    commit_batch(1, make_delivery(900, line("C7", "NEW"), day=1), contracts.limit(0))
    assert partitions_read or job_class is ContractRefresh
    for partitions in partitions_read.values():
        assert len(partitions) <= 1 and all(
            partition.startswith("part_no=") for partition in partitions
        )


def test_compaction_limits_folder_count_without_rewriting_old_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "COMPACT_AFTER_BATCHES", 3)
    table = tables.BatchTable(LineRouter(spark, str(tmp_path)), "numbers", "id BIGINT")
    folders_by_batch = []
    for batch_id in range(14):
        table.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        folders_by_batch.append(
            SnapshotTable(spark, f"{tmp_path}/numbers").snapshot().folders
        )
    assert to_multiset(table.read()) == to_multiset(spark.range(14))
    assert max(map(len, folders_by_batch)) == 5
    assert folders_by_batch[9][0] == folders_by_batch[-1][0]


def test_late_rows_revise_and_retract_logged_status_changes(spark, tmp_path):
    job = StatusLog(make_df(spark, CONTRACTS, [make_contract(1, "A")]))

    def ingest_and_get_changes(rows):
        append_stream_file(tmp_path, ROWS, rows)
        changes = job.catch_up(stream_table(spark, str(tmp_path), ROWS))
        return to_multiset(
            changes.selectExpr("day(changed_at)", "old_status", "new_status")
        )

    assert ingest_and_get_changes(
        make_delivery(1, line("A", "NEW"), day=9)
    ) == to_multiset([(10, "OLD", "NEW")])
    assert ingest_and_get_changes(
        make_delivery(2, line("A", "NEW"), day=4)
    ) == to_multiset([(5, "OLD", "NEW")])
    assert ingest_and_get_changes(
        make_delivery(3, line("A", "OLD"), day=4)
    ) == to_multiset([(10, "OLD", "NEW")])


def test_invalid_row_advances_event_time_and_late_row_clears_inactivity_alert(
    spark, tmp_path
):
    job = InactivityAlerts(spark)

    def ingest_and_get_inactive_codes(rows):
        append_stream_file(tmp_path, ROWS, rows)
        alerts = job.catch_up(stream_table(spark, str(tmp_path), ROWS))
        return [row["cod_contrato"] for row in alerts.collect()]

    assert (
        ingest_and_get_inactive_codes(
            make_delivery(1, line("A")) + make_delivery(2, line("B"), day=45)
        )
        == []
    )
    assert ingest_and_get_inactive_codes(make_delivery(3, line(None), day=45.001)) == [
        "A"
    ]
    assert ingest_and_get_inactive_codes(make_delivery(4, line("A"), day=20)) == []


def test_quarantine_preserves_raw_fields(spark, tmp_path):
    rejected = (" A ", "never", "1/5/2024", "N/A", "obra", "firma", "1,00")
    append_stream_file(tmp_path, ROWS, make_delivery(1, line("A"), rejected) * 2)
    job = LineRouter(spark)
    job.catch_up(stream_table(spark, str(tmp_path), ROWS))
    assert job.clean.read().count() == 1
    assert [row[-7:] for row in job.quarantine.read().collect()] == [rejected]


def test_running_stream_ingests_new_files_and_records_rejections(spark, tmp_path):
    (tmp_path / f"{FILES}.parquet").mkdir()
    job = FileIngest(spark)
    query = job.start(
        stream_table(spark, str(tmp_path), FILES), interval="100 milliseconds"
    )
    try:
        assert job.result().isEmpty()
        files = [
            make_report_file(1, "other;names"),
            make_report_file(2, f"{HEADER}\nA;2024;1/5/2024"),
        ]
        make_df(spark, FILES, files).write.parquet(
            f"{tmp_path}/{FILES}.parquet", "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(job.result().select("cod_contrato", "file_id")) == to_multiset(
        [("A", 2)]
    )
    assert to_multiset(job.refused.read().select("file_id", "verdict")) == to_multiset(
        [(1, "missing_columns")]
    )
