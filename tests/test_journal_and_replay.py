"""Tests that the journal records failed runs and that replays are idempotent and safe to retry."""

import datetime as dt
from contextlib import nullcontext

import pytest

from pactsync import cli
from pactsync.plans.replay import EXTRA_DATE_FORMATS, ReplayableRefresh
from pactsync.sinks.snapshots import SnapshotTable, read_snapshot
from pactsync.sources.tables import CONTRACTS, ROWS
from tests.support import HEADER, to_multiset, make_contract, make_delivery, make_df


@pytest.fixture
def table(spark, tmp_path):
    contracts_df = make_df(
        spark,
        CONTRACTS,
        [make_contract(1, "A"), make_contract(2, "A"), make_contract(3, "B")],
    )
    return SnapshotTable(spark, f"{tmp_path}/contracts").publish(contracts_df)


def test_journal_records_each_run_with_failed_stage_and_counts(spark, table, tmp_path):
    (tmp_path / "narrow.csv").write_text("COD_COTC;ANO_COTC\nA;2024\n")
    (tmp_path / "good.csv").write_text(f"{HEADER}\nA;2024;1/5/2024\nA;never\n")
    runs = [
        ("absent.csv", table.path, FileNotFoundError),
        ("narrow.csv", table.path, ValueError),
        ("good.csv", f"{tmp_path}/no-table", FileNotFoundError),
        ("good.csv", table.path, None),
    ]
    for file_name, table_path, expected_error in runs:
        options = ["--table", table_path, "--journal", f"{tmp_path}/journal"]
        with pytest.raises(expected_error) if expected_error else nullcontext():
            cli.run(spark, ["refresh", f"{tmp_path}/{file_name}", *options])
    entries = read_snapshot(spark, f"{tmp_path}/journal").collect()
    assert to_multiset(
        (*entry[:-1], bool(entry.error_text)) for entry in entries
    ) == to_multiset(
        [
            (1, "absent.csv", "locate", None, None, None, True),
            (2, "narrow.csv", "read", 1, None, None, True),
            (3, "good.csv", "update", 2, 1, None, True),
            (4, "good.csv", None, 2, 1, 2, False),
        ]
    )


def test_replay_preserves_newer_values_and_recovers_from_failure(
    spark, table, tmp_path, monkeypatch
):
    may_dates = [dt.date(2024, 5, day) for day in range(1, 5)]
    lines = [
        ("A", "2024", "20240501", "LOSES"),
        ("A", "2024", " 2/5/24 8:00", "REPLAYED"),
        ("B", "2024", "3/5/24", "OLDER"),
        ("B", "2024", "4/5/2024", "NEWER"),
        ("Z", "2024", "1/5/24"),
        ("A", "never", "1/5/24"),
        ("A", "2024", "001/5/24"),
    ]
    state_tables = (
        SnapshotTable(spark, f"{tmp_path}/{name}") for name in ("quarantine", "winners")
    )
    job = ReplayableRefresh(table, *state_tables)
    job.refresh(make_df(spark, ROWS, make_delivery(1, *lines) * 2))
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(table, "_commit", lambda _: 1 / 0)
        job.replay(EXTRA_DATE_FORMATS)

    assert to_multiset(job.replay(EXTRA_DATE_FORMATS).drop("report_id")) == to_multiset(
        [
            (1, may_dates[0], "superseded", 0),
            (2, may_dates[1], "applied", 2),
            (3, may_dates[2], "superseded", 0),
            (5, may_dates[0], "unmatched", 0),
            (6, may_dates[0], "rejected", 0),
            (7, None, "rejected", 0),
        ]
    )
    assert to_multiset(
        table.read().select("inicio_vigencia", "cod_situ")
    ) == to_multiset(
        [
            (may_dates[1], "REPLAYED"),
            (may_dates[1], "REPLAYED"),
            (may_dates[3], "NEWER"),
        ]
    )
    version = table.version
    assert to_multiset(job.replay(EXTRA_DATE_FORMATS).select("line_no")) == to_multiset(
        [(6,), (7,)]
    )
    assert table.version == version
