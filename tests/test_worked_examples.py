"""Tests for each job against hand-calculated expected results, including edge cases."""

import datetime as dt
from decimal import Decimal

import pytest

from pactsync.plans import (
    deliveries,
    feed,
    history,
    lineage,
    mapping,
    matching,
    summaries,
)
from tests.support import (
    NEW_YEAR,
    OLD_DATE,
    to_multiset,
    make_contract,
    make_delivery,
    make_report_file,
    write_tables,
)

MAY_1, MAY_2, MAY_9 = (dt.date(2024, 5, day) for day in (1, 2, 9))


def line(code, status="S", date="1/5/2024", year="2024"):
    return (code, year, date, status)


def day(offset):
    return NEW_YEAR + dt.timedelta(days=offset)


def make_export(report_id, export_day, unit=1):
    return {
        "report_id": report_id,
        "id_unidade": unit,
        "exported_at": export_day and day(export_day),
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, rows=(), contracts=(), **tables):
        input_dir = write_tables(
            tmp_path, report_rows=rows, tb_contratos=contracts, **tables
        )
        return to_multiset(job(spark, input_dir))

    return run_job


def test_delivery_run_counts(run):
    first_delivery = make_delivery(1, line("A"), line("A"), line("B", date="never"))
    actual = run(
        deliveries.delivery_run_counts,
        [*first_delivery, first_delivery[0], *make_delivery(2, line("Z"))],
        [make_contract(1, "A"), make_contract(2, "A"), make_contract(3, "B")],
        report_deliveries=[make_export(1, 1), make_export(3, 1)],
    )
    assert actual == to_multiset(
        [(1, True, 4, 3, 1, 2), (2, False, 1, 1, 0, 0), (3, True, 0, 0, 0, 0)]
    )


def test_conflicting_report_keys(run):
    equivalent_lines = [line("A"), line(" A", "S ", "2024-05-01")]
    rows = make_delivery(
        1, *equivalent_lines, line("B", None), line("B", " "), line("C", "s"), line("C")
    )
    actual = run(
        deliveries.conflicting_report_keys,
        [*rows, rows[-1], *make_delivery(2, line("A", "T"))],
    )
    assert actual == to_multiset(
        [(1, "B", 2024, 2, 2, 4, MAY_1, ""), (1, "C", 2024, 2, 2, 6, MAY_1, "S")]
    )


def test_date_format_mix(run):
    dates = [
        "N/A",
        "1.5.2024",
        " 01.05.2024 ",
        "1.5.2024 9:00",
        "2024-5-1T9:00",
        "1-5-2024",
    ]
    rows = make_delivery(1, *(line("A", date=d) for d in dates))
    rows += make_delivery(2, line("A", date="31/2/2024"))
    assert run(deliveries.date_format_mix, rows) == to_multiset(
        [
            (1, "missing", False, 1, False),
            (1, "dot", False, 2, True),
            (1, "dot", True, 1, False),
            (1, "iso", True, 1, False),
            (1, "dash", False, 1, False),
            (2, "invalid", False, 1, False),
        ]
    )


def test_detect_month_first_deliveries(run):
    dates = ["13/5/2024", "5/13/2024", "1/5/2024", "5/5/2024", "2024-13-5"]
    rows = make_delivery(1, *(line("A", date=date) for date in dates))
    rows += make_delivery(2, line(None, date="5.13.2024")) * 2
    actual = run(deliveries.detect_month_first_deliveries, rows)
    assert actual == to_multiset([(1, 1, 1, 1, False), (2, 0, 2, 0, True)])


def test_resent_deliveries(run):
    lines = [line("A", None), line("B")]
    rows = (
        make_delivery(1, *lines, day=2) * 2
        + make_delivery(2, *lines)
        + make_delivery(3, *lines)
    )
    rows += make_delivery(4, *reversed(lines)) + make_delivery(
        5, line("A", ""), line("B")
    )
    assert run(deliveries.resent_deliveries, rows) == to_multiset(
        [(1, 2, 2), (3, 2, 2)]
    )


def test_late_delivery_overwrites(run):
    # All deliveries have the same arrival time, so report_id determines their order.
    rows = [
        row
        for n in range(1, 6)
        for row in make_delivery(n, line("A"), line("A"), line(f"own{n}"))
    ]
    exports = [
        make_export(1, 5),
        make_export(2, 9),
        make_export(3, 9),
        make_export(4, 2),
        make_export(5, None),
    ]
    actual = run(deliveries.late_delivery_overwrites, rows, report_deliveries=exports)
    assert actual == to_multiset([(4, day(2), 1, day(9))])


def test_delivery_differences(run):
    rows = make_delivery(1, line("A", None), line("B")) + make_delivery(4, line("B"))
    rows += make_delivery(2, line("A", " "), line("B", "LOSES"), line("B"))
    exports = [
        make_export(1, 1),
        make_export(2, 1),
        make_export(3, 2),
        make_export(4, 3),
        make_export(5, 4, unit=None),
    ]
    assert run(
        deliveries.delivery_differences, rows, report_deliveries=exports
    ) == to_multiset(
        [
            (2, "A", 2024, 1, "changed", MAY_1, MAY_1, None, ""),
            (3, "A", 2024, 2, "removed", MAY_1, None, "", None),
            (3, "B", 2024, 2, "removed", MAY_1, None, "S", None),
            (4, "B", 2024, 3, "added", None, MAY_1, None, "S"),
        ]
    )


def test_contract_history(run):
    # (arrival day, status) pairs. Several arrive within one hour, and two share a timestamp.
    events = [(0, "X"), (1, "X"), (1.01, None), (1.02, " "), (2, "LOSES"), (2, " ")]
    events += [(3, "X"), (4, "X")]
    rows = [
        row
        for n, (offset, s) in enumerate(events)
        for row in make_delivery(n, line("A", s), day=offset)
    ]
    assert run(history.contract_history, rows) == to_multiset(
        [
            ("A", 2024, 1, MAY_1, "X", day(0), day(1.01)),
            ("A", 2024, 2, MAY_1, None, day(1.01), day(1.02)),
            ("A", 2024, 3, MAY_1, "", day(1.02), day(3)),
            ("A", 2024, 4, MAY_1, "X", day(3), None),
        ]
    )


def test_status_transitions(run):
    events = [(0, "X"), (1, None), (2, "X"), (3, "Y"), (3.5, "X"), (4, " "), (5.5, "Y")]
    rows = [
        row
        for n, (offset, s) in enumerate(events)
        for row in make_delivery(n, line("A", s), day=offset)
    ]
    actual = run(history.status_transitions, rows)
    assert actual == to_multiset([("X", "Y", 2, 1, 2.5), ("Y", "X", 1, 1, 0.5)])


def test_start_date_revisions(run):
    dates = ["1/5/2024", "2024-05-01 8:00", "2/5/2024", "9/5/2024", "1/5/2024"]
    lines = [(line("A", date=date), line("B")) for date in dates]
    rows = [
        row for n, pair in enumerate(lines) for row in make_delivery(n, *pair, day=n)
    ]
    assert run(history.start_date_revisions, rows) == to_multiset(
        [("A", 2024, 3, MAY_1, MAY_1, 8)]
    )


def test_month_end_status_counts(run):
    rows = make_delivery(1, line("A", "LOSES"), line("A", None)) + make_delivery(
        2, line(None), day=31
    )
    rows += make_delivery(3, line("B", " "), day=100)
    contracts = [
        make_contract(1, "A"),
        make_contract(2, "A", cod_situ="OWN"),
        make_contract(3, "B"),
    ]
    expected = [
        (1, None, 2),
        (1, "OLD", 1),
        (2, None, 2),
        (2, "OLD", 1),
        (4, None, 2),
        (4, "", 1),
    ]
    assert run(history.month_end_status_counts, rows, contracts) == to_multiset(
        (dt.date(2025, month, 1), *rest) for month, *rest in expected
    )


def test_unmatched_report_keys(run):
    rows = make_delivery(1, line("7"), line("007")) * 2 + make_delivery(
        2, line("7", None, "2/5/2024"), day=1
    )
    actual = run(
        matching.unmatched_report_keys,
        rows,
        [make_contract(1, "007"), make_contract(2, "7 ")],
    )
    assert actual == to_multiset([("7", 2024, 3, 2, day(0), day(1), MAY_2, None)])


def test_contracts_not_refreshed(run):
    expected = [
        (1, None, 2024, "null_key"),
        (2, " A", None, "null_key"),
        (3, " A", 2024, "unmatchable_code"),
        (4, "", 2024, "unmatchable_code"),
        (5, "B", 2024, "no_valid_date"),
        (6, "B", 2023, "not_reported"),
    ]
    rows = make_delivery(
        1, line("A"), line("A", date=None), line("B", date="31/2/2024"), line(" ")
    )
    contracts = [make_contract(0, "A"), *(make_contract(*row[:3]) for row in expected)]
    assert run(matching.contracts_not_refreshed, rows, contracts) == to_multiset(
        expected
    )


def test_duplicate_target_keys(run):
    target_rows = [
        ("A", None),
        ("A", None),
        ("A", ""),
        ("a", "S"),
        *[("", "S"), (None, "S")] * 2,
    ]
    contracts = [
        make_contract(n, code, cod_situ=status)
        for n, (code, status) in enumerate(target_rows)
    ]
    actual = run(
        matching.duplicate_target_keys,
        make_delivery(1, line("A"), line(" ")),
        contracts,
    )
    assert actual == to_multiset(
        [("A", 2024, 3, 0, 2, True), ("", 2024, 2, 4, 1, False)]
    )


def test_loose_key_matches(run):
    rows = make_delivery(1, line("7.0"), line("é"), line("0"), line("07"))
    contracts = [make_contract(*row) for row in enumerate(["07", " 7", "É", "00"])]
    actual = run(
        matching.loose_key_matches, rows, [*contracts, make_contract(9, "7", 2023)]
    )
    assert actual == to_multiset([("7.0", 2024, 0, "07", 2), ("7.0", 2024, 1, " 7", 2)])


def test_mistyped_code_candidates(run):
    similar_codes = ["AB", "ABC ", "aBC", "aBC"]
    contracts = [make_contract(*row) for row in enumerate([*similar_codes, "BAC", "A"])]
    contracts.append(make_contract(9, "AB", 2023))
    actual = run(
        matching.mistyped_code_candidates,
        make_delivery(1, line("ABC"), line("A")),
        contracts,
    )
    assert actual == to_multiset(
        ("ABC", 2024, *row, 4) for row in enumerate(similar_codes)
    )


def test_wrong_year_candidates(run):
    contracts = [
        make_contract(n, "A", year) for n, year in enumerate([2026, 2022, 2022, None])
    ]
    rows = make_delivery(
        1, line("A"), line("A", year="2026"), line("A", year="9999"), line("B")
    )
    actual = run(
        matching.wrong_year_candidates, rows, [*contracts, make_contract(9, "B", None)]
    )
    assert actual == to_multiset([("A", 2024, 2, 2022, 1), ("A", 9999, 2, 2026, 0)])


def test_contracts_by_year_and_status(run):
    contracts = [make_contract(n, "A", valor=Decimal("1.25")) for n in (1, 2)]
    contracts.append(make_contract(3, "B", None, inicio_vigencia=None))
    refreshed_stats = (2, Decimal("2.50"), MAY_1, MAY_1)
    unchanged_stats = (1, None, None, None)
    actual = run(
        summaries.contracts_by_year_and_status,
        make_delivery(1, line("A", None)),
        contracts,
    )
    assert actual == to_multiset(
        [
            ("year_status", 2024, None, *refreshed_stats),
            ("year_status", None, "OLD", *unchanged_stats),
            ("year", 2024, None, *refreshed_stats),
            ("year", None, None, *unchanged_stats),
            ("status", None, None, *refreshed_stats),
            ("status", None, "OLD", *unchanged_stats),
            ("all", None, None, 3, *refreshed_stats[1:]),
        ]
    )


def test_monthly_contract_starts(run):
    contracts = [
        make_contract(1, "A", valor=Decimal(3)),
        make_contract(2, "B", inicio_vigencia=MAY_9),
    ]
    contracts += [make_contract(3, "C"), make_contract(4, "D", inicio_vigencia=None)]
    actual = run(
        summaries.monthly_contract_starts, make_delivery(1, line("A")), contracts
    )
    assert actual == to_multiset([(OLD_DATE, 1, None, 1), (MAY_1, 2, Decimal(3), 3)])


def test_implausible_start_dates(run):
    contracts = [
        make_contract(1, "A"),
        make_contract(2, "B", 2023, inicio_vigencia=MAY_1, data_assinatura=MAY_1),
        make_contract(3, "C", None, inicio_vigencia=MAY_1, data_assinatura=MAY_2),
        make_contract(4, "D", 2022, inicio_vigencia=MAY_1),
    ]
    rows = make_delivery(1, line("A", date="31/12/9999"))
    assert run(summaries.implausible_start_dates, rows, contracts) == to_multiset(
        [
            (1, dt.date.max, True, False, True),
            (3, MAY_1, False, True, False),
            (4, MAY_1, False, False, True),
        ]
    )


def test_check_status_as_integer(run):
    statuses = ["+6", "6.0", "", "-2147483648", "2147483648", None]
    contracts = [
        make_contract(n, "B", cod_situ=status) for n, status in enumerate(statuses)
    ]
    rows = make_delivery(1, line("A", " 06"))
    assert run(
        summaries.check_status_as_integer, rows, [*contracts, make_contract(9, "A")]
    ) == to_multiset(
        [
            ("06", 1, 6, True, False),
            ("+6", 1, 6, True, False),
            ("-2147483648", 1, -(2**31), False, False),
            *((status, 1, None, False, False) for status in ("6.0", "", "2147483648")),
        ]
    )


def test_renewal_chain_starts(run):
    # Contract 1 renews a missing contract, 5 renews itself, and 6 links to that cycle.
    parent_ids = {1: 99, 2: 1, 3: 2, 4: 2, 5: 5, 6: 5}
    contracts = [
        make_contract(n, f"C{n}", id_anterior=parent_id)
        for n, parent_id in parent_ids.items()
    ]
    expected = [(n, 1, depth, MAY_1) for n, depth in [(1, 0), (2, 1), (3, 2), (4, 2)]]
    actual = run(lineage.renewal_chain_starts, make_delivery(1, line("C1")), contracts)
    assert actual == to_multiset(
        [*expected, (5, None, None, None), (6, None, None, None)]
    )


def test_duplicate_contract_groups(run):
    target_rows = [
        ("A", None),
        (" A", "P"),
        ("B", "P "),
        ("a", " "),
        (" ", " "),
        (" ", None),
    ]
    contracts = [
        make_contract(n, code, num_processo=case_number)
        for n, (code, case_number) in enumerate(target_rows)
    ]
    actual = run(
        lineage.duplicate_contract_groups, make_delivery(1, line("A")), contracts
    )
    assert actual == to_multiset(
        [*((n, 0, 3, 1) for n in range(3)), *((n, n, 1, 0) for n in range(3, 6))]
    )


def test_changes_between_versions(run):
    rows = make_delivery(1, line("A", None), line("B"), line("early"))
    rows += make_delivery(
        2, line("A", " "), line("B"), line("early", "T"), line("late"), day=181
    )
    assert run(
        feed.changes_between_versions,
        rows,
        [make_contract(1, "A"), make_contract(2, "B")],
    ) == to_multiset(
        [
            (1, "A", 2024, "changed", MAY_1, MAY_1, None, ""),
            (None, "early", 2024, "changed", MAY_1, MAY_1, "S", "T"),
            (None, "late", 2024, "inserted", None, MAY_1, None, "S"),
        ]
    )


def test_suggest_column_mapping(run):
    csv_contents = ['Nr;Ano;Dia;Fase;\n A;2024.0;1/5/2024;OLD;x\n"2024";N/A;;old\n']
    csv_contents += ["nr;nr\nA;?", "nr\nA;surplus"]
    files = [make_report_file(*file) for file in enumerate(csv_contents)]
    contracts = [make_contract(1, "A"), make_contract(2, "2024")]
    assert run(
        mapping.suggest_column_mapping, (), contracts, report_files=files
    ) == to_multiset(
        [
            ("nr", 4, 3, 1, 0, 0, "code"),
            ("ano", 1, 0, 1, 0, 0, "year"),
            ("dia", 1, 0, 0, 1, 0, "date"),
            ("fase", 2, 0, 0, 0, 1, None),
        ]
    )
