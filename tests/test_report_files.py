"""Tests for validating and parsing files stored as bytes. The malformed files are synthetic."""

import datetime as dt
import random

from pactsync.plans.files import list_headers, recover_records
from pactsync.sources.report_files import (
    decode_files,
    inspect_files,
    read_records,
    with_layouts,
)
from tests import brute_force
from tests.odd_tables import make_edge_case_tables
from tests.support import HEADER, to_multiset, executed_plan, make_df, make_report_file


def make_files_df(spark, contents):
    return make_df(
        spark, "report_files", (make_report_file(*file) for file in enumerate(contents))
    )


def test_inspection_reports_first_validation_error(spark):
    required_columns = "cod_cotc,ano_cotc,dt_inic_vig"
    cases = {
        None: ("no_header", required_columns, False),
        " \t\r\n\n": ("no_header", required_columns, False),
        HEADER.replace(";", ","): ("missing_columns", required_columns, False),
        'cod_cotc;cod_cotc;cod_situ_cotc_atu\n"': (
            "missing_columns",
            "ano_cotc,dt_inic_vig",
            True,
        ),
        f"\xef\xbb\xbf{HEADER}": ("missing_columns", "cod_cotc", True),
        f'{HEADER}; cod_situ_cotc_atu\n"': ("ambiguous_columns", "", True),
        f'{HEADER}\n1;2;3;4;5\n"a""': ("open_quote", "", True),
        f"{HEADER}\n1;2;3;4;; ": ("long_record", "", True),
        f'{HEADER};x;x\n1\n1;2;3;4;5;6;;"";': ("ok", "", True),
        '\n" Dt_Inic_Vig";ano_cotc\xa0;cod_cotc': ("ok", "", False),
    }
    inspected = inspect_files(decode_files(make_files_df(spark, cases)))
    result = inspected.orderBy("file_id").select(
        "verdict", "missing_columns", "has_status"
    )
    assert [tuple(row) for row in result.collect()] == list(cases.values())


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    text = f'{HEADER}\r\n\r\n"a;\r\n""b"""c"d; 007 ;x"y;N/A\r"";;"""";\n \nshort'
    assert to_multiset(
        read_records(decode_files(make_files_df(spark, [text])), [])
    ) == to_multiset(
        [
            (1, 'a;\r\n"b"c"d', " 007 ", 'x"y', "N/A"),
            (2, None, None, '"', None),
            (3, "short", None, None, None),
        ]
    )


def test_parser_matches_brute_force_on_random_input(spark):
    rng = random.Random(0)
    tokens = [
        '"',
        '"',
        '""',
        ";",
        ";",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "a",
        "é",
        "\\",
        "\0",
        "\x85",
    ]
    texts = [
        rng.choice([f"{HEADER}\n"] * 5 + [HEADER, ""])
        + "".join(rng.choices(tokens, k=length))
        for length in range(30)
        for _ in range(100)
    ]
    expected = [brute_force.read_file(text) for text in texts]
    files = make_files_df(spark, texts)

    verdicts = inspect_files(decode_files(files)).select("file_id", "verdict")
    assert dict(verdicts.collect()) == {
        n: verdict for n, (verdict, _) in enumerate(expected)
    }
    assert to_multiset(read_records(decode_files(files), ["file_id"])) == to_multiset(
        (file_id, record_no, *record)
        for file_id, (_, records) in enumerate(expected)
        for record_no, record in enumerate(records, start=1)
    )
    assert to_multiset(
        list_headers(files).select("file_id", "column_no", "raw_name")
    ) == to_multiset(
        (file_id, column_no, name)
        for file_id, text in enumerate(texts)
        for header in brute_force.read_delimited(text)[0][:1]
        for column_no, name in enumerate(header, start=1)
    )


def test_large_files_and_fields_are_parsed_without_truncation_or_shuffle(spark):
    status = 'a"\n;' * 100_000
    escaped_status = status.replace('"', '""')
    text = f'{HEADER}\nA;1;d;"{escaped_status}"\n' + '"B";2;d;s\n' * 50_000
    records = read_records(decode_files(make_files_df(spark, [text])), [])
    assert records.count() == 50_001
    assert records.filter("record_no = 1").first()["cod_situ_cotc_atu"] == status
    assert "Exchange" not in executed_plan(records.filter("record_no = 2"))


def test_layouts_override_standard_column_names(spark):
    layout = {
        "code_column": " Nr.Termo",
        "year_column": "EXERCÍCIO",
        "date_column": "o dia",
    }
    layouts = make_df(spark, "report_layouts", [{"layout_id": 2, **layout}])
    custom_csv = "exercício;NR.TERMO;O Dia;cod_situ_cotc_atu\n2024;A;d;s"
    standard_csv = f"{HEADER}\nB;2023;d;s"
    contents = [
        (custom_csv, 2),
        (standard_csv, 2),
        (standard_csv, 7),
        (standard_csv, None),
        (custom_csv, None),
    ]
    files = [
        make_report_file(n, text, layout_id=layout_id)
        for n, (text, layout_id) in enumerate(contents)
    ]
    decoded = decode_files(with_layouts(make_df(spark, "report_files", files), layouts))
    assert to_multiset(read_records(decoded, ["file_id"])) == to_multiset(
        [
            (0, 1, "A", "2024", "d", None),
            (2, 1, "B", "2023", "d", "s"),
            (3, 1, "B", "2023", "d", "s"),
        ]
    )


def test_recovery_detects_encoding_and_delimiter(spark):
    text = f'{HEADER}\nA;2024;3/4/2024;"EXECUÇÃO"\n'
    contents = [
        text.encode("latin-1"),
        text.replace(";", ",").encode("utf-8-sig"),
        (text.replace(";", "\t") + " \t \t \t \t \n").encode("utf-8"),
        text.replace(";", "|").encode("latin-1"),
        text.replace(";", ":").encode("latin-1"),
        None,
    ]
    formats = [("ISO-8859-1", "semicolon"), ("UTF-8", "comma"), ("UTF-8", "tab")]
    formats.append(("ISO-8859-1", "pipe"))
    assert to_multiset(recover_records(make_files_df(spark, contents))) == to_multiset(
        (file_id, 1, *file_format, "A", 2024, dt.date(2024, 4, 3), "EXECUÇÃO")
        for file_id, file_format in enumerate(formats)
    )


def test_recovery_matches_brute_force(spark, small_dir):
    sample = spark.read.parquet(f"{small_dir}/report_files.parquet")
    for files in (
        sample,
        make_df(spark, "report_files", make_edge_case_tables(seed=2)["report_files"]),
    ):
        expected = to_multiset(
            row for file in files.collect() for row in brute_force.recover_file(file)
        )
        assert expected
        assert to_multiset(recover_records(files)) == expected
