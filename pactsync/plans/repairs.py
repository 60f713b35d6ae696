"""Refresh variants that repair data quality issues the audits flag and the plain refresh misses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    CONTRACT_CODE,
    KEY_COLUMNS,
    RESULT_COLUMNS,
    STANDARD_LAYOUT,
    START_DATE,
    STATUS,
    CONTRACT_YEAR,
)
from pactsync.functions.dates import parse_date, parse_month_first_date
from pactsync.operators.bitsets import count_numbers
from pactsync.operators.cleaning import compute_once
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key
from pactsync.plans.loading import REJECTED_FILES, apply_files
from pactsync.plans.matching import normalize_code
from pactsync.plans.refresh import apply_updates, open_contracts
from pactsync.plans.reports import (
    validate_report_schema,
    last_known_status,
    parse_report,
)
from pactsync.plans.updates import Updates, reduce_report, reduce_rows
from pactsync.sinks.snapshots import open_table
from pactsync.sources.report_files import detect_formats
from pactsync.sources.tables import FILES, ROWS, read_table
from pactsync.workspace import temporary_stages

# A single date that only parses as month-first could be a typo.
MIN_MONTH_FIRST_LINES = 2


def reduce_with_known_statuses(rows: DataFrame) -> Updates:
    """Return the latest date and the latest non-null status among each key's valid rows."""
    updates = reduce_report(
        parse_report(rows, ARRIVAL_ORDER), known=last_known_status()
    )
    return replace(updates, reduced=updates.reduced.withColumn(STATUS, F.col("known")))


@temporary_stages()
def refresh_keeping_known_statuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh contracts without letting a null status overwrite a reported or stored one."""
    updates = reduce_with_known_statuses(read_table(spark, data_dir, ROWS))
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, updates, erase=False)
    return table.read().select(*RESULT_COLUMNS)


def find_month_first_deliveries(rows: DataFrame) -> DataFrame:
    """Find deliveries whose dates appear to be in month-first format.

    Lines that only parse as month-first must reach ``MIN_MONTH_FIRST_LINES`` and outnumber those
    that only parse as day-first.
    """
    raw_date = F.col(STANDARD_LAYOUT.date)
    parsed_dates = {
        "day_first": parse_date(raw_date),
        "month_first": parse_month_first_date(raw_date),
    }
    flagged = compute_once(
        validate_report_schema(rows),
        {name: F.isnotnull(date) for name, date in parsed_dates.items()},
    )
    unambiguous = flagged.filter("day_first != month_first")
    return (
        count_numbers(unambiguous, ["report_id", "month_first"], "line_no")
        .groupBy("report_id")
        .agg(
            F.expr("sum(IF(month_first, 0, distinct_count)) AS day_first_only"),
            F.expr("sum(IF(month_first, distinct_count, 0)) AS month_first_only"),
        )
        .filter(
            f"month_first_only >= {MIN_MONTH_FIRST_LINES} AND month_first_only > day_first_only"
        )
    )


def reduce_month_first(rows: DataFrame, flagged_deliveries: DataFrame) -> Updates:
    """Reduce rows to updates, parsing the dates of ``flagged_deliveries`` as month-first.

    Dates that do not parse as month-first fall back to day-first.
    """
    parsed = parse_report(rows, [*ARRIVAL_ORDER, STANDARD_LAYOUT.date])
    joined = lookup_join(
        parsed,
        flagged_deliveries.selectExpr("report_id", "true AS suspect"),
        ["report_id"],
    )
    month_first_date = parse_month_first_date(F.col(STANDARD_LAYOUT.date))
    start_date = F.coalesce(F.when(F.col("suspect"), month_first_date), START_DATE)
    return reduce_report(
        joined.withColumn(START_DATE, start_date).drop(STANDARD_LAYOUT.date, "suspect")
    )


@temporary_stages()
def refresh_with_month_first_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh contracts, detecting month-first deliveries so their dates are not swapped or lost.

    The detected deliveries are written to the ``month_first_deliveries`` table.
    """
    rows = read_table(spark, data_dir, ROWS)
    month_first_table = open_table(spark, output_dir, "month_first_deliveries")
    month_first_table.publish(find_month_first_deliveries(rows))
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, reduce_month_first(rows, month_first_table.read()))
    return table.read().select(*RESULT_COLUMNS)


def canonicalize_codes(updates: Updates, contracts: DataFrame) -> Updates:
    """Replace each update's code with the stored code if exactly one matches within its year.

    Codes are compared after `normalize_code`. The resulting updates are deduplicated by key,
    keeping the latest in arrival order.
    """
    join_keys = ["loose_code", CONTRACT_YEAR]
    code_lookup = (
        contracts.withColumn("loose_code", normalize_code(CONTRACT_CODE))
        .groupBy(*join_keys)
        .agg(
            F.when(
                F.min(CONTRACT_CODE) == F.max(CONTRACT_CODE), F.min(CONTRACT_CODE)
            ).alias("stored_code")
        )
    )
    joined = lookup_join(
        updates.rows.withColumn("loose_code", normalize_code(CONTRACT_CODE)),
        code_lookup,
        join_keys,
    )
    canonicalized = joined.withColumn(
        CONTRACT_CODE, F.coalesce("stored_code", CONTRACT_CODE)
    )
    latest = get_latest_per_key(
        canonicalized.select(*updates.rows.columns), KEY_COLUMNS, ARRIVAL_ORDER
    )
    return replace(updates, reduced=latest)


@temporary_stages()
def refresh_with_loose_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh contracts, matching codes that differ in padding, case, zeros or a ``.0`` suffix."""
    updates = reduce_rows(read_table(spark, data_dir, ROWS))
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, canonicalize_codes(updates, table.read()))
    return table.read().select(*RESULT_COLUMNS)


@temporary_stages()
def refresh_with_recovered_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh contracts from all files, including UTF-8 and comma-, tab- or pipe-delimited ones."""
    files = detect_formats(read_table(spark, data_dir, FILES))
    table = open_contracts(spark, data_dir, output_dir)
    apply_files(table, files, open_table(spark, output_dir, REJECTED_FILES))
    return table.read().select(*RESULT_COLUMNS)
