"""Compare results with a legacy single-machine loader before migrating from it.

The legacy loader (``original``) infers types as described in `pactsync.sources.guessing`. It also
sends its updates to the database in pages, so the result is nondeterministic when one page has
conflicting lines for a key. ``rebuilt`` refers to this library's refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import (
    CONTRACT_CODE,
    FILE_ORDER,
    KEY_COLUMNS,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
    CONTRACT_YEAR,
)
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key
from pactsync.plans.reports import VALID_ROW_PREDICATE, parse_report
from pactsync.sources.guessing import read_with_type_inference
from pactsync.sources.report_files import ACCEPTED, decode_files, inspect_files
from pactsync.sources.tables import CONTRACTS, FILES, read_tables
from pactsync.workspace import materialize

# The number of records per UPDATE statement in the original loader.
PAGE_ROWS = 500

# The first applicable reason why the two loaders treat a record differently.
_CAUSE_SQL = f"""
    CASE
        WHEN failure IS NOT NULL THEN 'file_fails_on_' || failure
        WHEN shift > 0 THEN 'columns_shifted'
        WHEN verdict != '{ACCEPTED}' THEN 'malformed_file_loaded'
        WHEN {CONTRACT_CODE} IS NULL THEN 'missing_code_read_as_text'
        WHEN guessed.{CONTRACT_CODE} != {CONTRACT_CODE} THEN 'code_read_as_number'
        WHEN guessed.{CONTRACT_YEAR} IS NULL THEN 'padded_year_lost'
        WHEN guessed.{START_DATE} IS NULL THEN 'date_lost'
        WHEN {START_DATE} IS NULL THEN 'doubtful_date_accepted'
        WHEN guessed.{START_DATE} != {START_DATE} THEN 'day_and_month_exchanged'
        WHEN {STATUS} IS NULL THEN 'missing_status_stored_as_text'
        ELSE 'status_read_as_number'
    END"""


def compare_loaders(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return contract rows that differ between the loaders after all files, with the ``cause``.

    ``certain`` is false when the original loader's values are only one of its possible outcomes.
    This includes every row last updated by a record in a format whose parsing is unknown; such rows
    are returned even if the likely values agree. A null file id means that the corresponding
    loader does not update the row.
    """
    records = read_with_type_inference(inspect_files(decode_files(files)))
    diagnostic_columns = ["verdict", "guessed", "shift", "failure", "unknown"]
    parsed = parse_report(records, [*FILE_ORDER, *diagnostic_columns])
    parsed = materialize(parsed.withColumn("cause", F.expr(_CAUSE_SQL)))
    comparison = lookup_join(
        lookup_join(contracts, _latest_refresh_values(parsed), KEY_COLUMNS),
        _last_page_bounds(parsed),
        KEY_COLUMNS,
    )
    is_uncertain_sql = (
        "doubted IS NOT NULL AND doubted = greatest(doubted, original_record)"
    )
    comparison = lookup_join(
        comparison, _latest_uncertain_records(parsed), KEY_COLUMNS
    ).withColumn("in_doubt", F.expr(is_uncertain_sql))

    stored_values = F.struct(*VALUE_COLUMNS)
    # Of the two loaders' winning records, the later one is where their handling diverged.
    cause_sql = """
        CASE
            WHEN in_doubt THEN 'unknown_spelling'
            WHEN low != high THEN 'rival_lines_in_one_page'
            ELSE greatest(rebuilt_record, original_record).cause
        END"""
    return (
        comparison.withColumns(
            {
                name: F.coalesce(name, stored_values)
                for name in ("rebuilt", "low", "high")
            }
        )
        .withColumn("original", F.expr("IF(high = rebuilt, low, high)"))
        .filter("original != rebuilt OR in_doubt")
        .selectExpr(
            "id",
            *KEY_COLUMNS,
            f"original.{START_DATE} AS original_date",
            f"rebuilt.{START_DATE} AS rebuilt_date",
            f"original.{STATUS} AS original_status",
            f"rebuilt.{STATUS} AS rebuilt_status",
            "original_record.file_id AS original_file_id",
            "rebuilt_record.file_id AS rebuilt_file_id",
            f"{cause_sql} AS cause",
            "low = high AND NOT in_doubt AS certain",
        )
    )


def compare_with_original_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts where a type-inferring loader and the refresh would store different values."""
    return compare_loaders(*read_tables(spark, data_dir, FILES, CONTRACTS))


def _latest_refresh_values(parsed: DataFrame) -> DataFrame:
    """Return the values that the refresh writes for each key, with their source record."""
    valid_records = parsed.filter(F.col("verdict") == ACCEPTED).filter(
        VALID_ROW_PREDICATE
    )
    candidates = valid_records.select(
        *KEY_COLUMNS,
        F.struct(*FILE_ORDER, "cause").alias("rebuilt_record"),
        F.struct(*VALUE_COLUMNS).alias("rebuilt"),
    )
    return get_latest_per_key(candidates, KEY_COLUMNS, ["rebuilt_record"])


def _latest_uncertain_records(parsed: DataFrame) -> DataFrame:
    """Return the latest record with an unknown parse result for each reported or inferred key."""
    stack_keys_sql = f"stack(2, {CONTRACT_CODE}, {CONTRACT_YEAR}, guessed.{CONTRACT_CODE}, guessed.{CONTRACT_YEAR}) AS ({CONTRACT_CODE}, {CONTRACT_YEAR})"
    return (
        parsed.filter("unknown AND failure IS NULL")
        .selectExpr(stack_keys_sql, *FILE_ORDER, "cause")
        .groupBy(*KEY_COLUMNS)
        .agg(F.max(F.struct(*FILE_ORDER, "cause")).alias("doubted"))
    )


def _last_page_bounds(parsed: DataFrame) -> DataFrame:
    """Return each key's ``low`` and ``high`` values in the original loader's last page for that key."""
    original_updates = (
        parsed.filter("failure IS NULL")
        .select(*FILE_ORDER, "cause", "guessed.*")
        .filter(VALID_ROW_PREDICATE)
    )
    row_index = (
        F.row_number().over(Window.partitionBy("file_id").orderBy("record_no")) - 1
    )
    page_bounds = (
        original_updates.withColumn("page", F.floor(row_index / PAGE_ROWS))
        .groupBy("file_id", "page", *KEY_COLUMNS)
        .agg(
            F.max(F.struct(*FILE_ORDER, "cause")).alias("original_record"),
            F.min(F.struct(*VALUE_COLUMNS)).alias("low"),
            F.max(F.struct(*VALUE_COLUMNS)).alias("high"),
        )
    )
    return get_latest_per_key(
        page_bounds.drop("file_id", "page"), KEY_COLUMNS, ["original_record"]
    )
