"""Tests for data repair and reconciliation jobs, using cases small enough to verify by hand."""

import datetime as dt
from decimal import Decimal

from pactsync.plans import reconciliation, repairs
from pactsync.sinks.snapshots import read_snapshot
from pactsync.sources.tables import CONTRACTS, DELIVERIES, ROWS
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    to_multiset,
    make_contract,
    make_delivery,
    make_df,
    write_tables,
)


def line(code, status="NEW", date="1/5/2024", amount=None):
    return (code, "2024", date, status, None, None, amount)


def test_missing_status_does_not_overwrite_known_status(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        report_rows=make_delivery(
            1, line("A"), line("A", "N/A", "2/5/2024"), line("B", None)
        ),
        tb_contratos=[make_contract(1, "A"), make_contract(2, "B")],
    )
    result = repairs.refresh_keeping_known_statuses(spark, data_dir)
    assert to_multiset(
        result.selectExpr("id", "day(inicio_vigencia)", "cod_situ")
    ) == to_multiset([(1, 2, "NEW"), (2, 1, "OLD")])


def test_month_first_repair_requires_multiple_month_first_dates_per_delivery(
    spark, tmp_path
):
    # (delivery ID, contract code) -> (raw date, expected stored date)
    dates = {
        (1, "A"): ("5/13/2024", "2024-05-13"),
        (1, "B"): ("6/14/2024", "2024-06-14"),
        (1, "C"): ("1/5/2024", "2024-01-05"),
        (1, "D"): ("2024-05-01", "2024-05-01"),
        (1, "E"): ("25/04/2024", "2024-04-25"),
        (2, "F"): ("04/13/2024", "1990-01-01"),
        (2, "G"): ("03/04/2024", "2024-04-03"),
    }
    first_delivery, second_delivery = (
        make_delivery(
            n,
            *(
                line(key[1], date=date)
                for key, (date, _) in dates.items()
                if key[0] == n
            ),
        )
        for n in (1, 2)
    )
    data_dir = write_tables(
        tmp_path,
        report_rows=first_delivery + second_delivery * 2,
        tb_contratos=[make_contract(*row) for row in enumerate("ABCDEFG")],
    )
    result = repairs.refresh_with_month_first_repair(spark, data_dir, f"{tmp_path}/out")
    assert to_multiset(
        result.selectExpr("cod_contrato", "string(inicio_vigencia)")
    ) == to_multiset(
        (code, expected_date) for (_, code), (_, expected_date) in dates.items()
    )
    flagged_deliveries = read_snapshot(spark, f"{tmp_path}/out/month_first_deliveries")
    assert to_multiset(flagged_deliveries.select("report_id")) == to_multiset([(1,)])


def test_code_is_corrected_only_when_match_is_unambiguous(spark, tmp_path):
    lines = [
        line("007", "EXACT"),
        line("7.0", "LATER"),
        line("8.0"),
        line("08", "EXACT"),
    ]
    data_dir = write_tables(
        tmp_path,
        report_rows=make_delivery(1, *lines, line("ct-9")),
        tb_contratos=[
            make_contract(*row) for row in enumerate(["007", "8", "08", "CT-9 "])
        ],
    )
    result = repairs.refresh_with_loose_matches(spark, data_dir)
    assert to_multiset(result.select("cod_contrato", "cod_situ")) == to_multiset(
        [("007", "LATER"), ("8", "OLD"), ("08", "EXACT"), ("CT-9 ", "NEW")]
    )


def test_refresh_with_recovered_files_matches_sequential_updates(spark, tmp_path):
    tables = make_edge_case_tables(seed=2)
    latest_by_key = {}
    for file in sorted(
        tables["report_files"], key=lambda f: (f["received_at"], f["file_id"])
    ):
        latest_by_key |= {
            record[-4:-2]: record[-2:] for record in brute_force.recover_file(file)
        }
    expected = []
    for row in tables[CONTRACTS]:
        key = (row["cod_contrato"], row["ano_contrato"])
        values = latest_by_key.get(key, (row["inicio_vigencia"], row["cod_situ"]))
        expected.append((row["id"], *key, *values))

    data_dir = write_tables(tmp_path, **tables)
    assert to_multiset(
        repairs.refresh_with_recovered_files(spark, data_dir)
    ) == to_multiset(expected)


def test_amount_increase_of_exactly_25_percent_is_within_limit(spark):
    amounts = {"A": "1.000,00", "B": "1.250,00", "C": "1.250,01", "D": "N/A"}
    rows = make_delivery(
        1, *(line(code, amount=amount) for code, amount in amounts.items())
    )
    contracts = [make_contract(*row, valor=Decimal(1000)) for row in enumerate(amounts)]
    differences = reconciliation.find_amount_differences(
        make_df(spark, ROWS, rows), make_df(spark, CONTRACTS, contracts)
    )
    assert to_multiset(differences.select("difference", "above_limit")) == to_multiset(
        [(Decimal(250), False), (Decimal("250.01"), True)]
    )


def test_gaps_are_detected_from_first_unit_export_to_latest_overall_export(spark):
    exports = [(1, 1), (1, 1), (1, 4), (2, 5), (2, 6), (None, 2)]
    deliveries = [
        {
            "report_id": report_id,
            "id_unidade": unit,
            "exported_at": dt.datetime(2025, month, 28),
        }
        for report_id, (unit, month) in enumerate(exports)
    ]
    assert to_multiset(
        reconciliation.find_delivery_gaps(make_df(spark, DELIVERIES, deliveries))
    ) == to_multiset(
        [(1, dt.date(2025, 2, 1), 2, True), (1, dt.date(2025, 5, 1), 2, False)]
    )
