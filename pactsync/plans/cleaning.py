"""Report cleaning outputs: valid rows, rejected rows and raw value profiles."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    CONTRACT_CODE,
    KEY_COLUMNS,
    LINE_KEY,
    REPORT_FIELDS,
    STANDARD_LAYOUT,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
    CONTRACT_YEAR,
)
from pactsync.functions.dates import parse_date
from pactsync.functions.numbers import parse_integer
from pactsync.functions.text import is_missing, parse_text
from pactsync.plans.reports import (
    VALID_ROW_PREDICATE,
    validate_report_schema,
    clean_report,
    latest_updates,
    parse_report,
)
from pactsync.sinks.snapshots import open_table
from pactsync.sources.tables import ROWS, read_table


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's trimmed code and status, with missing values as null."""
    return validate_report_schema(read_table(spark, data_dir, ROWS)).select(
        *LINE_KEY,
        parse_text(F.col(STANDARD_LAYOUT.code)).alias(CONTRACT_CODE),
        parse_text(F.col(STANDARD_LAYOUT.status)).alias(STATUS),
    )


def clean_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid report rows as typed updates, each with its source line."""
    return clean_report(read_table(spark, data_dir, ROWS), LINE_KEY).select(
        *VALUE_COLUMNS, *KEY_COLUMNS, *LINE_KEY
    )


def latest_update_per_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values a refresh would write for each reported key, with their source line."""
    return latest_updates(read_table(spark, data_dir, ROWS)).select(
        *KEY_COLUMNS, *VALUE_COLUMNS, *LINE_KEY
    )


def count_spellings(
    rows: DataFrame, field: str, parser: Callable[[Column], Column], parsed_column: str
) -> DataFrame:
    """Count and parse a field's distinct raw values, aggregating first to parse each only once."""
    counts = (
        validate_report_schema(rows).groupBy(field).agg(F.expr("count(*) AS row_count"))
    )
    return counts.select(field, parser(F.col(field)).alias(parsed_column), "row_count")


def parse_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw start date with its parsed value and row count."""
    rows = read_table(spark, data_dir, ROWS)
    return count_spellings(rows, STANDARD_LAYOUT.date, parse_date, START_DATE)


def parse_contract_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw contract year with its parsed value and row count."""
    rows = read_table(spark, data_dir, ROWS)
    return count_spellings(rows, STANDARD_LAYOUT.year, parse_integer, CONTRACT_YEAR)


def build_rejection_reasons() -> dict[str, Column]:
    """Build a rejection reason column per required field. Needs both raw and parsed columns."""

    def build_reason(field: str, failure_predicate: str, reason: str) -> Column:
        return F.when(is_missing(F.col(field)), "missing").when(
            F.expr(failure_predicate), reason
        )

    return {
        "code_problem": build_reason(
            STANDARD_LAYOUT.code, f"{CONTRACT_CODE} = ''", "blank"
        ),
        "year_problem": build_reason(
            STANDARD_LAYOUT.year, f"{CONTRACT_YEAR} IS NULL", "invalid"
        ),
        "date_problem": build_reason(
            STANDARD_LAYOUT.date, f"{START_DATE} IS NULL", "invalid"
        ),
    }


def find_rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a rejection reason per required field."""
    parsed = parse_report(rows, keep=[*LINE_KEY, *STANDARD_LAYOUT.mapping])
    return (
        parsed.filter(f"NOT {VALID_ROW_PREDICATE}")
        .withColumns(build_rejection_reasons())
        .drop(*KEY_COLUMNS, *VALUE_COLUMNS)
    )


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the rejected report rows to the ``quarantine`` table and return it."""
    rejected = find_rejected_rows(read_table(spark, data_dir, ROWS))
    return open_table(spark, output_dir, "quarantine").publish(rejected).read()


def profile_fields(rows: DataFrame, fields: Sequence[str] = REPORT_FIELDS) -> DataFrame:
    """Profile each field's row counts by category, distinct value count and maximum length.

    The categories are null, missing-value token, blank, whitespace-padded and plain.
    """
    category_predicates = {
        "null_rows": "value IS NULL",
        "token_rows": "value IS NOT NULL AND parsed IS NULL",
        "blank_rows": "parsed = ''",
        "padded_rows": "parsed != '' AND parsed != value",
        "plain_rows": "parsed = value",
    }
    value_stats = (
        rows.unpivot([], list(fields), "field_name", "value")
        .withColumn("parsed", parse_text(F.col("value")))
        .groupBy("field_name", "parsed")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in category_predicates.items()
            ),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    # Add a placeholder row per field so that every field appears even when the input is empty.
    placeholders = rows.sparkSession.range(1).select(
        F.explode(F.lit(list(fields))).alias("field_name")
    )
    return (
        value_stats.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in category_predicates
            ),
            F.expr("count_if(padded_rows + plain_rows > 0) AS distinct_values"),
            F.expr("max(max_length) AS max_length"),
        )
    )


def report_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the seven text fields of the report rows."""
    return profile_fields(read_table(spark, data_dir, ROWS))
