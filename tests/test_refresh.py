"""Tests for the refresh and its variants, using small reports with hand-computed results."""

import datetime as dt
import json
import logging
import uuid
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from pactsync import cli
from pactsync.columns import RESULT_COLUMNS
from pactsync.plans import history, loading, policies, recovery, refresh, yearly
from pactsync.plans.refresh import RunCounts, apply_updates
from pactsync.plans.updates import reduce_download, reduce_rows
from pactsync.sinks import catalog
from pactsync.sinks.snapshots import SnapshotTable, read_snapshot
from pactsync.workspace import shared_folder
from tests.support import (
    HEADER,
    OLD_DATE,
    to_multiset,
    make_contract,
    make_delivery,
    make_df,
    make_report_file,
    write_tables,
)

REPORT = """\
 COD_COTC ;Ano_Cotc;DT_INIC_VIG;COD_SITU_COTC_ATU;DESCRIÇÃO
A1;2024;03/04/2024 10:20:30;EM EXECUÇÃO;day first
 A2 ;2024.0;29/02/2024 00:00:00; ATIVO ;"semi;colon, ""quote"" and
line break"
A1;2023;31/12/2023 23:59:59;CONCLUÍDO;same code, other year
A3;2024;31/02/2024 00:00:00;ATIVO;impossible date
A4;2024.5;01/01/2024 00:00:00;ATIVO;bad year
   ;2024;01/01/2024 00:00:00;ATIVO;blank key
;2024;01/01/2024 00:00:00;ATIVO;missing key
A5;2024;05/06/2024 00:00:00;N/A;null token
A6;2024;02/02/2024 00:00:00;PRIMEIRO;repeated key, loses
A6;2024;01/01/2024 00:00:00;SEGUNDO;repeated key, wins
Z9;2024;01/01/2024 00:00:00;ATIVO;not in the table
007;2024;07/07/2024 00:00:00;ATIVO;leading zeros
A7;2024;;ATIVO;missing date
A8;2024;08/08/2024 00:00:00
"""
EXPECTED_REFRESHED_ROWS = [
    (1, "A1", 2024, dt.date(2024, 4, 3), "EM EXECUÇÃO"),
    (2, "A1", 2023, dt.date(2023, 12, 31), "CONCLUÍDO"),
    (3, "A1", 2022, OLD_DATE, "OLD"),
    (4, "A2", 2024, dt.date(2024, 2, 29), "ATIVO"),
    (5, "A2", 2024, dt.date(2024, 2, 29), "ATIVO"),
    (6, "A3", 2024, OLD_DATE, "OLD"),
    (7, "A4", 2024, OLD_DATE, "OLD"),
    (8, "A5", 2024, dt.date(2024, 6, 5), None),
    (9, "A6", 2024, dt.date(2024, 1, 1), "SEGUNDO"),
    (10, "007", 2024, dt.date(2024, 7, 7), "ATIVO"),
    (11, None, 2024, OLD_DATE, "OLD"),
    (12, "A8", 2024, dt.date(2024, 8, 8), None),
]
FIRST_OF_MAY = dt.date(2024, 5, 1)


def line(code, status="NEW"):
    return (code, "2024", "1/5/2024", status)


@pytest.fixture
def report(tmp_path):
    path = tmp_path / "SCN009P.csv"
    path.write_text(REPORT, "latin-1")
    return path


@pytest.fixture
def table(spark, tmp_path):
    contracts = make_df(
        spark,
        "tb_contratos",
        (make_contract(*row[:3]) for row in EXPECTED_REFRESHED_ROWS),
    )
    return SnapshotTable(spark, str(tmp_path / "table")).publish(
        contracts.select(*RESULT_COLUMNS)
    )


def test_refresh_applies_report_and_is_idempotent(spark, report, table, caplog):
    caplog.set_level(logging.INFO, "pactsync")
    for expected_changed in (8, 0):
        counts = apply_updates(table, reduce_download(spark, str(report)))
        assert counts == RunCounts(
            rows_read=14, rows_clean=9, rows_updated=8, rows_changed=expected_changed
        )
        assert to_multiset(table.read()) == to_multiset(EXPECTED_REFRESHED_ROWS)
    assert "rows_read=14, rows_clean=9, rows_updated=8" in caplog.text


def test_report_without_status_column_nulls_matched_statuses(spark, table):
    rows = make_df(spark, "report_rows", make_delivery(1, line("A1"))).drop(
        "cod_situ_cotc_atu"
    )
    apply_updates(table, reduce_rows(rows))
    assert to_multiset(
        table.read().filter("id < 3").select("inicio_vigencia", "cod_situ")
    ) == to_multiset([(FIRST_OF_MAY, None), (OLD_DATE, "OLD")])


def test_header_only_report_still_adds_missing_columns(spark, report, table):
    report.write_text(HEADER)
    table.publish(table.read().drop("inicio_vigencia", "cod_situ"))
    assert apply_updates(table, reduce_download(spark, str(report))) == RunCounts(
        0, 0, 0, 0
    )
    assert to_multiset(table.read()) == to_multiset(
        (*row[:3], None, None) for row in EXPECTED_REFRESHED_ROWS
    )


def test_failed_audit_leaves_rows_and_schema_unchanged(spark, report, table):
    def failing_audit(staged_df):
        raise RuntimeError(
            f"{staged_df.filter('cod_situ IS NOT NULL').count()} statuses"
        )

    before = to_multiset(
        table.publish(table.read().drop("inicio_vigencia", "cod_situ")).read()
    )
    updates = reduce_download(spark, str(report))
    with pytest.raises(RuntimeError, match="6 statuses"):
        apply_updates(table, updates, audit=failing_audit)
    assert to_multiset(table.read()) == before
    assert apply_updates(table, updates).rows_updated == 8


def test_cli_refreshes_restores_and_lists_history(
    spark, report, table, monkeypatch, capsys
):
    monkeypatch.setenv("PATH_DOWNLOAD", str(report.parent))
    cli.run(spark, ["refresh", "--table", table.path])
    assert to_multiset(table.read()) == to_multiset(EXPECTED_REFRESHED_ROWS)

    cli.run(spark, ["restore", "1", "--table", table.path])
    assert to_multiset(table.read()) == to_multiset(table.read(1))

    cli.run(spark, ["history", "--table", table.path])
    versions = [json.loads(entry) for entry in capsys.readouterr().out.splitlines()]
    assert [entry.get("rows_updated") for entry in versions] == [None, 8, None]
    assert versions[1]["report"] == str(report)


def test_cli_accepts_custom_column_names(spark, report, table):
    report.write_text("Nr.Termo,EXERCÍCIO,dt_inic_vig\nA1,2024,1/5/2024\n", "utf-8")
    options = [
        "--code-column",
        "Nr.Termo",
        "--year-column",
        "exercício",
        "--delimiter",
        ",",
    ]
    options += ["--encoding", "UTF-8", "--only", "inicio_vigencia"]
    cli.run(spark, ["refresh", str(report), "--table", table.path, *options])
    assert to_multiset(table.read().filter("id = 1")) == to_multiset(
        [(1, "A1", 2024, FIRST_OF_MAY, "OLD")]
    )


def test_cli_failure_logs_error_and_leaves_table_unchanged(
    spark, report, table, caplog
):
    with pytest.raises(FileNotFoundError):
        cli.run(spark, ["refresh", f"{report}.absent", "--table", table.path])
    report.write_text(f"{REPORT}A1;2024;1/1/2024;S;text;surplus\n", "latin-1")
    with pytest.raises(SparkRuntimeException):
        cli.run(spark, ["refresh", str(report), "--table", table.path])
    assert (caplog.text.count("refresh failed"), table.version) == (2, 1)


def test_cli_adopts_table_and_runs_jobs(spark, small_dir, tmp_path):
    adopt_args = [
        "adopt",
        f"{small_dir}/tb_contratos.parquet",
        "--table",
        str(tmp_path / "contracts"),
    ]
    cli.run(spark, adopt_args)
    with pytest.raises(FileExistsError):
        cli.run(spark, adopt_args)
    counts_path = str(tmp_path / "counts")
    cli.run(spark, ["job", "refresh_run_counts", small_dir, "--table", counts_path])
    rows = spark.read.parquet(f"{small_dir}/report_rows.parquet")
    assert read_snapshot(spark, counts_path).first()["rows_read"] == rows.count()


def test_only_deliveries_above_20_percent_reject_rate_are_quarantined(spark, tmp_path):
    accepted = make_delivery(1, *[line("A")] * 4, line(None))
    quarantined = make_delivery(
        2, line("A", "HELD"), *[line("B", "HELD")] * 2, line(None), day=1
    )
    data_dir = write_tables(
        tmp_path,
        report_rows=[*accepted, accepted[-1], *quarantined, *quarantined[:3]],
        tb_contratos=[make_contract(1, "A"), make_contract(2, "B")],
    )
    result = policies.refresh_with_reject_gate(spark, data_dir, f"{tmp_path}/out")
    assert to_multiset(result.select("cod_situ", "report_id")) == to_multiset(
        [("NEW", 1), ("OLD", None)]
    )
    assert to_multiset(
        read_snapshot(spark, f"{tmp_path}/out/held_deliveries")
    ) == to_multiset([(2, 4, 1)])


def test_late_arriving_export_does_not_overwrite_newer_values(spark, tmp_path):
    for run, (status, month) in enumerate([("NEWER", 6), ("OLDER", 2)]):
        data_dir = write_tables(
            tmp_path / status,
            report_rows=make_delivery(
                run, line("A", status), line(status, status), day=200 + run
            ),
            report_deliveries=[
                {"report_id": run, "exported_at": dt.datetime(2025, month, 1)}
            ],
            tb_contratos=[make_contract(1, "A"), make_contract(2, "OLDER")],
        )
        result = policies.refresh_in_export_order(spark, data_dir, f"{tmp_path}/out")
    assert to_multiset(result.select("id", "cod_situ", "as_of")) == to_multiset(
        [(1, "NEWER", dt.datetime(2025, 6, 1)), (2, "OLDER", dt.datetime(2025, 2, 1))]
    )


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        policies.upsert_contracts(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert not first.filter("merge_action = 'inserted'").isEmpty()
    assert second.filter("merge_action = 'inserted'").isEmpty()
    assert to_multiset(second.drop("merge_action")) == to_multiset(
        first.drop("merge_action")
    )
    versions = [
        read_snapshot(spark, f"{tmp_path}/tb_contratos", version)
        for version in (1, 2, 3)
    ]
    assert versions[0].columns == versions[2].columns
    assert to_multiset(versions[1]) == to_multiset(versions[2])


def test_unchanged_year_partitions_are_not_rewritten(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        report_rows=make_delivery(1, line("A"), ("A", "2023", "1/1/1990", "OLD")),
        tb_contratos=[
            make_contract(1, "A"),
            make_contract(2, "A", 2023),
            make_contract(3, "A", None),
        ],
    )
    for expected in ([(2024,)], []):
        years = yearly.refresh_changed_years_only(spark, data_dir, f"{tmp_path}/out")
        assert to_multiset(
            years.filter("rewritten").select("ano_contrato")
        ) == to_multiset(expected)
    table = SnapshotTable(spark, f"{tmp_path}/out/tb_contratos_by_year")
    assert len(set(table.read(1).inputFiles()) & set(table.read().inputFiles())) == 2


@pytest.mark.parametrize("name", ["named_contracts", None])
def test_catalog_table_refresh_is_idempotent(spark, odd_dir, tmp_path, name):
    first = refresh.refresh_contracts_first_run(spark, odd_dir, str(tmp_path), name)
    before = (first.dtypes, to_multiset(first), to_multiset(spark.sql("SHOW TABLES")))
    second = refresh.refresh_contracts_first_run(spark, odd_dir, str(tmp_path), name)
    assert (
        second.dtypes,
        to_multiset(second),
        to_multiset(spark.sql("SHOW TABLES")),
    ) == before
    assert name is None or to_multiset(spark.table(name)) == to_multiset(second)


def test_catalog_table_refresh_is_atomic(spark, table, tmp_path, monkeypatch):
    name = f"contracts_{uuid.uuid4().hex}"
    folder = f"{tmp_path}/named[1]"
    catalog.create_table(
        table.read().filter("id = 1").drop("inicio_vigencia"), name, folder
    )
    observed_rows, original_sql = set(), spark.sql

    def sql_spy(statement):
        result = original_sql(statement)
        spark.catalog.refreshTable(name)
        observed_rows.update(to_multiset(spark.table(name)))
        return result

    monkeypatch.setattr(spark, "sql", sql_spy)
    updates = reduce_rows(make_df(spark, "report_rows", make_delivery(1, line("A1"))))
    refresh.refresh_named_table(name, updates, folder)
    assert observed_rows == {
        (1, "A1", 2024, "OLD"),
        (1, "A1", 2024, "NEW", FIRST_OF_MAY),
    }


def test_replacing_external_table_accepts_new_rows_but_rejects_new_columns(
    spark, tmp_path
):
    name = f"numbers_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(name, path=f"{tmp_path}/first")
    with pytest.raises(ValueError, match="at once"):
        catalog.replace_table(
            spark.range(4).selectExpr("id", "1 AS more"), name, str(tmp_path)
        )
    assert to_multiset(spark.table(name)) == to_multiset(spark.range(3))
    catalog.replace_table(spark.range(5), name, str(tmp_path))
    assert to_multiset(spark.table(name)) == to_multiset(spark.range(5))


def test_failed_run_logs_report_path_and_counts(spark, report, tmp_path, caplog):
    caplog.set_level(logging.INFO, "pactsync")
    with pytest.raises(FileNotFoundError):
        cli.run(spark, ["refresh", str(report), "--table", f"{tmp_path}/absent"])
    for expected in (
        f"Reading the report {report}",
        "rows_read=14, rows_clean=9",
        "Traceback",
    ):
        assert expected in caplog.text


@pytest.mark.parametrize(
    "job",
    [
        refresh.refresh_contracts,
        loading.refresh_contracts_from_files,
        history.contract_history,
    ],
)
def test_publishing_job_cleans_up_staging_directories(spark, odd_dir, job):
    shared_dir = Path(shared_folder(spark))
    before = set(shared_dir.glob("pactsync/stage-*"))
    assert not job(spark, odd_dir).isEmpty()
    assert set(shared_dir.glob("pactsync/stage-*")) == before


def test_rejected_file_is_recorded_and_does_not_block_other_files(spark, tmp_path):
    files = [
        make_report_file(1, f"{HEADER}\nA;2024;1/5/2024;FIRST\n"),
        make_report_file(2, f'{HEADER}\nA;2024;1/5/2024;REFUSED\nB;"cut off'),
        make_report_file(3, f"{HEADER}\nB;2024;1/5/2024;LAST\n"),
    ]
    contracts = [make_contract(1, "A"), make_contract(2, "B")]
    data_dir = write_tables(tmp_path, report_files=files, tb_contratos=contracts)
    result = loading.refresh_contracts_from_files(spark, data_dir, f"{tmp_path}/out")
    assert to_multiset(result.select("id", "cod_situ")) == to_multiset(
        [(1, "FIRST"), (2, "LAST")]
    )
    rejected_files = read_snapshot(spark, f"{tmp_path}/out/refused_files")
    assert to_multiset(rejected_files.select("file_id", "verdict")) == to_multiset(
        [(2, "open_quote")]
    )


def test_each_file_is_archived_exactly_once(spark, tmp_path):
    text = f"{HEADER}\nA;2024;1/5/2024\nA;2024;1/5/2024\nA;never;1/5/2024\n"
    files = [
        make_report_file(*file)
        for file in [(1, text), (2, None), (3, text), (40, text)]
    ]
    archive, rejected_files = (
        SnapshotTable(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    for file_count in (2, 4, 4):
        loading.archive_files(
            make_df(spark, "report_files", files[:file_count]), archive, rejected_files
        )
    assert to_multiset(
        archive.read().selectExpr("file_id", "record_no", "month(month_start)")
    ) == to_multiset(
        [(1, 1, 1), (1, 2, 1), (3, 1, 1), (3, 2, 1), (40, 1, 2), (40, 2, 2)]
    )
    assert to_multiset(
        rejected_files.read().select("file_id", "verdict")
    ) == to_multiset([(2, "no_header")])


def test_archive_skips_loaded_files_and_retries_failed_load(
    spark, tmp_path, monkeypatch
):
    texts = [
        f"{HEADER}\nA;2024;1/5/2024",
        HEADER,
        "refused",
        f"{HEADER}\nB;2024;1/5/2024",
    ]
    files = make_df(
        spark, "report_files", (make_report_file(*file) for file in enumerate(texts))
    )
    archive, rejected_files = (
        SnapshotTable(spark, f"{tmp_path}/{name}") for name in "ab"
    )
    loading.archive_files(files.filter("file_id < 3"), archive, rejected_files)
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(archive, "_commit", lambda _: 1 / 0)
        loading.archive_files(files, archive, rejected_files)
    loading.archive_files(files, archive, rejected_files)
    loading.archive_files(files.drop("content"), archive, rejected_files)
    assert to_multiset(archive.read().select("file_id")) == to_multiset([(0,), (3,)])


def test_backfill_resumes_without_skipping_or_repeating_a_month(spark, table):
    rows = make_delivery(1, line("A1", "JANUARY"), line("A2")) + make_delivery(
        2, line(None), day=40
    )
    rows += make_delivery(3, line("A1", "MAY"), line("A2"), day=130)
    rows = make_df(spark, "report_rows", rows)
    ledger = [
        (dt.date(2025, 1, 1), 2, 2, 3, 3),
        (dt.date(2025, 2, 1), 1, 0, 0, 0),
        (dt.date(2025, 5, 1), 2, 2, 3, 1),
    ]
    for stop_after, completed_months in [(1, 1), (None, 3), (None, 3)]:
        recovery.backfill(SnapshotTable(spark, table.path), rows, stop_after)
        assert to_multiset(recovery.read_ledger(table)) == to_multiset(
            ledger[:completed_months]
        )
    backfilled = to_multiset(table.read())

    table.restore(2)
    assert to_multiset(recovery.read_ledger(table)) == to_multiset(ledger[:1])
    recovery.backfill(table, rows)
    assert (to_multiset(table.read()), to_multiset(recovery.read_ledger(table))) == (
        backfilled,
        to_multiset(ledger),
    )

    table.restore(1)
    apply_updates(table, reduce_rows(rows))
    assert to_multiset(table.read()) == backfilled
