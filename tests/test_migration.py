"""Tests comparing a type-inferring loader with the refresh. The malformed files are synthetic."""

import datetime as dt

import pytest

from pactsync.plans import migration
from pactsync.sources.guessing import read_with_type_inference
from pactsync.sources.report_files import decode_files, inspect_files
from pactsync.sources.tables import CONTRACTS, FILES
from tests.support import (
    HEADER,
    OLD_DATE,
    to_multiset,
    make_contract,
    make_df,
    query_steps,
    make_report_file,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

APRIL_3 = dt.date(2024, 4, 3)
MARCH_4 = dt.date(2024, 3, 4)
APRIL_13 = dt.date(2024, 4, 13)


def make_files_df(spark, bodies, header=HEADER):
    return make_df(
        spark,
        FILES,
        (make_report_file(n, f"{header}\n{b}") for n, b in enumerate(bodies)),
    )


def infer_column_values(spark, template, columns, field_name):
    """Return each column's values after type inference, using ``template`` to build its file."""
    files_df = make_files_df(
        spark, ("\n".join(map(template.format, values)) for values in columns)
    )
    records = (
        read_with_type_inference(inspect_files(decode_files(files_df)))
        .orderBy("record_no")
        .collect()
    )
    return {
        values: tuple(
            row["guessed"][field_name] for row in records if row["file_id"] == file_id
        )
        for file_id, values in enumerate(columns)
    }


def test_code_type_is_inferred_from_all_codes_in_file(spark):
    expected = {
        ("007", " 12\t"): ("7", "12"),
        ("007", "N/A"): ("7.0", "nan"),
        ("1000035469", "1.50"): ("1000035469.0", "1.5"),
        ("007", "A1 ", ""): ("007", "A1", "nan"),
        ("007", "8\xa0"): ("007", "8"),
    }
    assert (
        infer_column_values(spark, "{};2024;3/4/2024;S", list(expected), "cod_contrato")
        == expected
    )


def test_date_format_is_inferred_from_first_date_in_file(spark):
    expected = {
        ("", "03/04/2024", "3/4/2024", "3/4/2024 0:00"): (None, APRIL_3, APRIL_3, None),
        ("3-4-2024", "2024-4-3", "3-4-2024 ", "31-12-9999"): (
            APRIL_3,
            None,
            None,
            None,
        ),
        ("04/13/2024", "03/04/2024", "13/04/2024"): (APRIL_13, MARCH_4, None),
        ("2024-04-03", "2024-04-13"): (MARCH_4, None),
        ("2024-04-13", "2024-04-03"): (APRIL_13, APRIL_3),
        ("soon", "2024-04-03", "03/04/24", "04/13/2024"): (
            None,
            APRIL_3,
            APRIL_3,
            APRIL_13,
        ),
    }
    assert (
        infer_column_values(spark, "A;2024;{};S", list(expected), "inicio_vigencia")
        == expected
    )


def test_reports_each_difference_with_its_cause(spark):
    unchanged = (OLD_DATE, "OLD")
    # Contract code -> (file body, values the original loader writes, cause of the difference).
    cases = {
        "A": ("A;2024;3/4/2024;S\nx;2024.5", unchanged, "file_fails_on_odd_year"),
        "B": ("B;2024;3/4/2024;S\nx;;;;", unchanged, "file_fails_on_wide_record"),
        "C": ("C;2024;3/4/2024;S;", unchanged, "columns_shifted"),
        "D": ("row 1;D;2024;3/4/2024;S", (APRIL_3, "S"), "columns_shifted"),
        "007": ("007;2024;3/4/2024;S", unchanged, "code_read_as_number"),
        "8": ("008;2024;3/4/2024;S", (APRIL_3, "S"), "code_read_as_number"),
        "nan": (";2024;3/4/2024;S", (APRIL_3, "S"), "missing_code_read_as_text"),
        "E": ("E;2024\xa0;3/4/2024;S", unchanged, "padded_year_lost"),
        "F": ("x;2024;1.1.2024\nF;2024;3/4/2024;S", unchanged, "date_lost"),
        "G": ("G;2024;03/04/24;S", (APRIL_3, "S"), "doubtful_date_accepted"),
        "H": ("H;2024;2024-04-03;S", (MARCH_4, "S"), "day_and_month_exchanged"),
        "I": ("I;2024;3/4/2024;", (APRIL_3, "nan"), "missing_status_stored_as_text"),
        "J": ("J;2024;3/4/2024;06", (APRIL_3, "6"), "status_read_as_number"),
    }
    no_diff_body = "same;2024;3/4/2024;S\nsame;2024;3/4/2024; S"
    files_df = make_files_df(
        spark, [*(body for body, _, _ in cases.values()), no_diff_body]
    )
    duplicate_column_file = make_report_file(
        99, f"{HEADER};COD_COTC\nK;2024;3/4/2024;S;other"
    )
    cases["K"] = (None, (APRIL_3, "S"), "malformed_file_loaded")
    contracts_df = make_df(
        spark, CONTRACTS, (make_contract(*row) for row in enumerate([*cases, "same"]))
    )

    diff_df = migration.compare_loaders(
        files_df.union(make_df(spark, FILES, [duplicate_column_file])), contracts_df
    )
    columns = ["cod_contrato", "original_date", "original_status", "cause", "certain"]
    assert to_multiset(diff_df.select(*columns)) == to_multiset(
        (code, *values, cause, True) for code, (_, values, cause) in cases.items()
    )


def test_flags_rows_affected_by_unknown_formats_as_uncertain(spark):
    long_code = "1234567890123456789012"
    bodies = [
        "zone;2024;2024-04-13T10:00:00-03:00;S\nafter zone;2024;3/4/2024;S",
        "plain;2024;3/4/2024;S\nspaced;2024;3/ 4/2024;S\nsettled;2024;3/ 4/2024;S",
        f"{long_code};2024;3/4/2024;S",
        "decimals;2024;3/4/2024;0.12345678901234567",
        "settled;2024;3/4/2024;S",
    ]
    uncertain_codes = ["zone", "after zone", "spaced", long_code, "decimals"]
    contracts = (
        make_contract(*row) for row in enumerate([*uncertain_codes, "plain", "settled"])
    )
    diff_df = migration.compare_loaders(
        make_files_df(spark, bodies), make_df(spark, CONTRACTS, contracts)
    )
    assert to_multiset(
        diff_df.select("cod_contrato", "cause", "certain")
    ) == to_multiset((code, "unknown_spelling", False) for code in uncertain_codes)


@pytest.mark.parametrize(
    "page_rows, expected", [(3, [("FIRST", "LAST", False)]), (2, [])]
)
def test_conflicting_updates_are_uncertain_only_within_same_page(
    spark, monkeypatch, page_rows, expected
):
    monkeypatch.setattr(migration, "PAGE_ROWS", page_rows)
    body = "A;2024;3/4/2024;FIRST\nA;never;3/4/2024;S\nB;2024;3/4/2024;S\nA;2024;3/4/2024;LAST"
    contracts_df = make_df(spark, CONTRACTS, [make_contract(1, "A")])
    diff_df = migration.compare_loaders(make_files_df(spark, [body]), contracts_df)
    assert to_multiset(
        diff_df.select("original_status", "rebuilt_status", "certain")
    ) == to_multiset(expected)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_rebuilt_values_match_refresh_output(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = """-- records: latin_files standard_files file_lines file_records
        SELECT id, inicio_vigencia, cod_situ FROM refreshed
    """
    diff_df = migration.compare_with_original_job(spark, data_dir).filter(
        "cause IS NOT NULL"
    )
    rebuilt_rows = to_multiset(diff_df.select("id", "rebuilt_date", "rebuilt_status"))
    refreshed_rows = to_multiset(query_steps(sql, data_dir))
    assert rebuilt_rows <= refreshed_rows
    assert bool(rebuilt_rows) == bool(refreshed_rows)
