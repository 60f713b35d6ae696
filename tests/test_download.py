"""Tests for reading delimited reports from storage. The malformed reports are synthetic."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pactsync.plans.updates import reduce_download
from pactsync.sources import chunks
from pactsync.sources.download import RECORD_ORDER, locate_report, read_report
from tests import brute_force
from tests.support import HEADER, configured, executed_plan

WHOLE_AND_SPLIT_READS = pytest.mark.usefixtures("whole_or_split")


@pytest.fixture(params=[2**30, 0], ids=["whole", "split"])
def whole_or_split(request, monkeypatch):
    """Force every file to be either read whole or split across tasks."""
    monkeypatch.setattr(chunks, "WHOLE_FILE_BYTES", request.param)


@pytest.fixture(params=["whole", "split", "by lines"])
def multiline(request, monkeypatch):
    """Like `whole_or_split`, plus a third case with multiline parsing disabled."""
    monkeypatch.setattr(
        chunks, "WHOLE_FILE_BYTES", 0 if request.param == "split" else 2**30
    )
    return request.param != "by lines"


def save(path, text, encoding="latin-1"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode(encoding))
    return str(path)


def collect_in_order(report_df):
    return [
        list(row)
        for row in report_df.orderBy(*RECORD_ORDER).drop(*RECORD_ORDER).collect()
    ]


def test_locates_default_report_in_configured_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setenv("PATH_DOWNLOAD", str(tmp_path))
    with pytest.raises(FileNotFoundError, match="SCN009P.csv"):
        locate_report(spark)
    default_path = save(tmp_path / "SCN009P.csv", HEADER)
    assert locate_report(spark) == default_path
    with pytest.raises(FileNotFoundError, match="other.csv"):
        locate_report(spark, str(tmp_path / "other.csv"))


def test_download_directory_defaults_to_archives(spark, monkeypatch):
    monkeypatch.delenv("PATH_DOWNLOAD", raising=False)
    with pytest.raises(FileNotFoundError, match="archives/SCN009P.csv"):
        locate_report(spark)


@WHOLE_AND_SPLIT_READS
def test_reads_fields_as_strings_and_preserves_column_names(spark, tmp_path):
    text = '\n Cod ;a.b;DESCRIÇÃO\r\n007;"x;""y""\r\nz";ação\r\n\r\n12\r\n;N/A;c;\r\n'
    report_df = read_report(spark, save(tmp_path / "a b.csv", text))
    assert report_df.columns == [" Cod ", "a.b", "DESCRIÇÃO", *RECORD_ORDER]
    assert collect_in_order(report_df) == [
        ["007", 'x;"y"\r\nz', "ação"],
        ["12", None, None],
        [None, "N/A", "c"],
    ]


@pytest.mark.parametrize("block_lines", [1, 5])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_splits_large_file_inside_quoted_multiline_fields(
    spark, tmp_path, monkeypatch, line_end, block_lines
):
    monkeypatch.setattr(chunks, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(chunks, "LINES_PER_BLOCK", block_lines)
    rng = random.Random(line_end)
    fragments = [
        "\n",
        "\n",
        "\r\n",
        "\r",
        '""',
        ";",
        "text",
        "\n\n",
        ';""',
        "no quote here\n" * 30,
    ]

    def generate_field():
        quoted = '"' + "".join(rng.choices(fragments, k=rng.randrange(5))) + '"'
        return rng.choice([quoted, quoted + 'x"', 'tubo 6"', "", "ç"])

    lines = [
        "a;b;c",
        *(";".join(generate_field() for _ in range(3)) for _ in range(80)),
        "a;b;c",
    ]
    text = line_end * 300 + line_end.join(lines)
    records, _ = brute_force.read_delimited(text)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 250}):
        report_df = read_report(spark, save(tmp_path / "large.csv", text))
        assert collect_in_order(report_df) == [
            [value or None for value in record] for record in records[1:]
        ]
        assert report_df.select("_chunk").distinct().count() > 10


def test_shuffles_large_file_text_only_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chunks, "WHOLE_FILE_BYTES", 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(
            read_report(spark, save(tmp_path / "large.csv", 'a;b\n1;"2\n3"\n'))
        )
    # Expected shuffles: lines into blocks, summaries by file and back, and records spanning blocks.
    assert plan.count("FileScan text") == 1 and plan.count("- Exchange") <= 4


@WHOLE_AND_SPLIT_READS
@pytest.mark.parametrize(
    "start, name", [("\r\n" * 70_000, "b"), ("", "b" * 70_000)], ids=["late", "long"]
)
def test_reads_header_with_leading_blank_lines_or_long_name(
    spark, tmp_path, start, name
):
    report_df = read_report(
        spark, save(tmp_path / "report.csv", f"{start}a;{name}\n1;2\n")
    )
    assert (report_df.columns[:2], collect_in_order(report_df)) == (
        ["a", name],
        [["1", "2"]],
    )


def test_reads_header_spanning_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chunks, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(chunks, "LINES_PER_BLOCK", 2)
    report_df = read_report(
        spark, save(tmp_path / "report.csv", '\na;"b\n\n\nc"\n1;2\n')
    )
    assert (report_df.columns[:2], collect_in_order(report_df)) == (
        ["a", "b\n\n\nc"],
        [["1", "2"]],
    )


def test_path_is_not_treated_as_glob(spark, tmp_path, multiline):
    save(tmp_path / "rep1.csv", "a\nother\n")
    path = save(tmp_path / "rep[1].csv", "a\nnamed\n")
    report_df = read_report(spark, path, encoding="latin-1", multiline=multiline)
    assert collect_in_order(report_df) == [["named"]]


def test_bom_is_read_as_text_in_latin_1(spark, tmp_path, multiline):
    path = save(
        tmp_path / "report.csv", f"{HEADER}\nA;2024;1/2/2024;EXECUÇÃO\n", "utf-8-sig"
    )
    assert len(collect_in_order(read_report(spark, path, multiline=multiline))) == 1
    with pytest.raises(ValueError, match="absent: cod_cotc$"):
        reduce_download(spark, path, multiline=multiline)


@pytest.mark.parametrize("encoding", ["UTF-16LE", "no-such-encoding"])
def test_rejects_unsupported_encodings_in_every_read_mode(
    spark, tmp_path, multiline, encoding
):
    path = save(tmp_path / "report.csv", "a;b\n1;2\n", "utf-16-le")
    with pytest.raises(ValueError, match=f"not {encoding}"):
        read_report(spark, path, encoding=encoding, multiline=multiline)


def test_extra_fields_raise_in_single_line_mode(spark, tmp_path):
    path = save(tmp_path / "report.csv", f"{HEADER}\nA;2024;1/2/2024;EM;EXECUCAO\n")
    with pytest.raises(SparkRuntimeException, match="more fields than the header"):
        reduce_download(spark, path, multiline=False)


def test_orders_part_files_by_name(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(chunks, "WHOLE_FILE_BYTES", 10)
    save(tmp_path / "part-2.csv", "A;b\n4;\n")
    save(tmp_path / "part-0.csv", "")
    save(tmp_path / "part-1" / "large.csv", 'a;b\n1;"two\nlines"\n2;\n3;\n')
    save(tmp_path / "_SUCCESS", "not a piece")
    report_df = read_report(spark, str(tmp_path))
    assert [record[0] for record in collect_in_order(report_df)] == ["1", "2", "3", "4"]


def test_single_line_mode_preserves_record_order_across_splits(spark, tmp_path):
    records = [[str(number), f'ç;"{number}"'] for number in range(300)]
    for name, part in (("1.csv", records[:100]), ("2.csv", records[100:])):
        save(
            tmp_path / name,
            "a;b\r\n" + "".join(f'{n};"ç;""{n}"""\r\n' for n, _ in part),
        )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        report_df = read_report(spark, str(tmp_path), multiline=False)
        assert collect_in_order(report_df) == records
        assert "Exchange" not in executed_plan(report_df)

    save(tmp_path / "3.csv", "b;a\n1;2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_report(spark, str(tmp_path), multiline=False).collect()


def test_reads_small_part_files_without_shuffle(spark, tmp_path):
    for part_no in range(4):
        save(tmp_path / f"part-{part_no}.csv", "a;b\n1;2\n")
    report_df = read_report(spark, str(tmp_path))
    assert "Exchange" not in executed_plan(report_df)
    assert report_df.select(F.spark_partition_id()).distinct().count() > 1


@WHOLE_AND_SPLIT_READS
def test_supports_custom_delimiter_and_encoding(spark, tmp_path):
    path = save(tmp_path / "report.csv", "a|b\n€;|ç\n", "utf-8-sig")
    report_df = read_report(spark, path, "|", "UTF-8")
    assert (report_df.columns[:2], collect_in_order(report_df)) == (
        ["a", "b"],
        [["€;", "ç"]],
    )


@WHOLE_AND_SPLIT_READS
@pytest.mark.parametrize(
    "second_piece, complaint",
    [
        ("a;b\n1;2;;3\n", "more fields than the header"),
        ('a;b\n1;"2\n3;4\n', "ends inside a quoted field"),
        ("b;a\n1;2\n", "another header"),
    ],
)
def test_malformed_part_file_raises(spark, tmp_path, second_piece, complaint):
    save(tmp_path / "1.csv", "a;b\n1;2\n")
    save(tmp_path / "2.csv", second_piece)
    with pytest.raises(SparkRuntimeException, match=f"2.csv .*{complaint}"):
        read_report(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("COD_COTC;OTHER\n", "absent: ano_cotc, dt_inic_vig$"),
        (HEADER.replace(";", ","), "absent: cod_cotc, ano_cotc, dt_inic_vig$"),
        ("", "absent: cod_cotc, ano_cotc, dt_inic_vig$"),
        (f"{HEADER};cod_cotc\n", "more than once: cod_cotc$"),
        (f"{HEADER};COD_SITU_COTC_ATU\n", "more than once: cod_situ_cotc_atu$"),
    ],
)
def test_header_error_lists_all_missing_or_duplicate_columns(
    spark, tmp_path, text, complaint
):
    with pytest.raises(ValueError, match=complaint):
        reduce_download(spark, save(tmp_path / "report.csv", text))


def test_unused_columns_may_be_duplicated_or_unnamed(spark, tmp_path):
    path = save(
        tmp_path / "report.csv", f"{HEADER};note;NOTE;\nA;2024;1/1/2024;S;x;y;\n"
    )
    assert reduce_download(spark, path).rows_clean == 1
