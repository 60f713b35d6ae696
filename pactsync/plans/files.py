"""Inspect the headers, validation results and records of downloaded report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import CONTRACT_CODE, KEY_COLUMNS, REPORT_FIELDS, VALUE_COLUMNS
from pactsync.functions.dates import to_epoch_hour
from pactsync.functions.text import normalize_name
from pactsync.operators.cleaning import compute_once
from pactsync.operators.joins import lookup_join
from pactsync.operators.sequences import with_neighbours
from pactsync.plans.reports import (
    clean_report,
    contracts_per_key,
    parse_report,
    nullify_invalid_keys,
)
from pactsync.sources.report_files import (
    ACCEPTED,
    decode_files,
    detect_formats,
    header_fields,
    header_names,
    inspect_files,
    read_records,
    split_files,
)
from pactsync.sources.tables import CONTRACTS, FILES, read_table, read_tables


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from well-formed files as strings, using the standard field names."""
    files = decode_files(read_table(spark, data_dir, FILES))
    return read_records(files, ["file_id"], REPORT_FIELDS)


def validate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result, including the reason for any rejection."""
    inspected = inspect_files(decode_files(read_table(spark, data_dir, FILES)))
    return inspected.select("file_id", "verdict", "missing_columns", "has_status")


def list_headers(files: DataFrame) -> DataFrame:
    """Return one row per header field with its raw name, normalized name and collision flag."""
    header = header_fields(F.col("text"), F.col("delimiter"))
    return (
        compute_once(decode_files(files), {"header": header})
        .select(
            "file_id", "header", F.transform("header", normalize_name).alias("names")
        )
        .selectExpr("file_id", "names", "posexplode(header) AS (position, raw_name)")
        .selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "raw_name",
            "names[position] AS column_name",
            "size(names) - size(array_remove(names, names[position])) > 1 AS collides",
        )
    )


def normalize_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the header fields of every file that has a header."""
    return list_headers(read_table(spark, data_dir, FILES))


def find_header_changes(files: DataFrame) -> DataFrame:
    """Return the columns added or removed in each file since the same unit's previous file."""
    column_names = F.array_remove(header_names(F.col("text"), F.col("delimiter")), "")
    headers = (
        compute_once(
            decode_files(files.filter("id_unidade IS NOT NULL")),
            {"names": column_names},
        )
        .filter("names IS NOT NULL")
        .select("id_unidade", "received_at", "file_id", "names")
    )
    adjacent_headers = with_neighbours(
        headers,
        keys=["id_unidade"],
        order=["received_at", "file_id"],
        span=to_epoch_hour("received_at"),
        columns=["file_id", "names"],
    )
    symmetric_diff = "concat(array_except(names, previous.names), array_except(previous.names, names))"
    return adjacent_headers.selectExpr(
        "*", f"explode({symmetric_diff}) AS column_name"
    ).selectExpr(
        "file_id",
        "column_name",
        "previous.file_id AS previous_file_id",
        "IF(array_contains(names, column_name), 'added', 'removed') AS change_type",
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each unit's file headers so that its layout can be updated."""
    return find_header_changes(read_table(spark, data_dir, FILES))


def recover_records(files: DataFrame) -> DataFrame:
    """Return valid records from all files that parse with their detected encoding and delimiter."""
    format_columns = ["file_encoding", "file_delimiter"]
    records = read_records(detect_formats(files), ["file_id", *format_columns])
    metadata_columns = ["file_id", "record_no", *format_columns]
    return clean_report(records, metadata_columns).select(
        *metadata_columns, *KEY_COLUMNS, *VALUE_COLUMNS
    )


def recover_misformatted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all files, including those encoded as UTF-8 or delimited by commas, tabs or pipes."""
    return recover_records(read_table(spark, data_dir, FILES))


def count_file_runs(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute each file's counts as a standalone run. Counts are null for rejected files."""
    records = split_files(inspect_files(decode_files(files)), ["file_id", "verdict"])
    key_counts = (
        nullify_invalid_keys(parse_report(records, ["file_id", "verdict", "record_no"]))
        .groupBy(
            "file_id", (F.col("verdict") == ACCEPTED).alias("accepted"), *KEY_COLUMNS
        )
        .agg(F.expr("count(record_no) AS records"))
    )
    return (
        lookup_join(key_counts, contracts_per_key(contracts), KEY_COLUMNS)
        .groupBy("file_id", "accepted")
        .agg(
            F.expr("IF(accepted, sum(records), NULL) AS rows_read"),
            F.expr(
                f"IF(accepted, sum(IF({CONTRACT_CODE} IS NULL, 0, records)), NULL) AS rows_clean"
            ),
            F.expr("IF(accepted, sum(coalesce(contracts, 0)), NULL) AS rows_updated"),
        )
    )


def file_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded file's outcome and its read, clean and updated row counts."""
    return count_file_runs(*read_tables(spark, data_dir, FILES, CONTRACTS))
