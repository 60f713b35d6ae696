"""Summaries and sanity checks for the refreshed contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import START_DATE, STATUS, CONTRACT_YEAR
from pactsync.functions.dates import truncate_to_month
from pactsync.functions.numbers import parse_plain_int
from pactsync.operators.joins import lookup_join
from pactsync.plans.reports import refreshed
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables
from pactsync.workspace import materialize

# Sentinel values that clerks enter when the actual date is unknown.
PLACEHOLDER_DATES = ("1900-01-01", "9999-12-31")


def summarize_by_year_and_status(contracts: DataFrame) -> DataFrame:
    """Aggregate counts, amounts and start dates by year and status, with subtotals and a total."""
    group_level_sql = "element_at(array('year_status', 'year', 'status', 'all'), int(grouping_id()) + 1)"
    # Pre-aggregate, since the cube expands each input row into four.
    preaggregated = contracts.groupBy(CONTRACT_YEAR, STATUS).agg(
        F.expr("count(*) AS contracts"),
        F.expr("sum(valor) AS total_valor"),
        F.min(START_DATE).alias("earliest_start"),
        F.max(START_DATE).alias("latest_start"),
    )
    return (
        preaggregated.cube(CONTRACT_YEAR, STATUS)
        .agg(
            F.expr(f"{group_level_sql} AS group_level"),
            F.expr("sum(contracts) AS contracts"),
            F.expr("CAST(sum(total_valor) AS DECIMAL(25, 2)) AS total_valor"),
            F.expr("min(earliest_start) AS earliest_start"),
            F.expr("max(latest_start) AS latest_start"),
        )
        .select("group_level", *preaggregated.columns)
    )


def contracts_by_year_and_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the refreshed contracts by year and status, with subtotals."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return summarize_by_year_and_status(refreshed(rows, contracts))


def count_monthly_starts(contracts: DataFrame) -> DataFrame:
    """Aggregate contract counts and amounts by start month, with a cumulative count."""
    # The unpartitioned window is safe: it has one row per calendar month, so fewer than 120,000.
    cumulative_window = Window.orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        contracts.filter(F.isnotnull(START_DATE))
        .groupBy(truncate_to_month(START_DATE).alias("month_start"))
        .agg(F.expr("count(*) AS contracts"), F.expr("sum(valor) AS total_valor"))
        .withColumn("contracts_so_far", F.sum("contracts").over(cumulative_window))
    )


def monthly_contract_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the refreshed contracts by start month, with a running total."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return count_monthly_starts(refreshed(rows, contracts, [START_DATE]))


def find_implausible_starts(contracts: DataFrame) -> DataFrame:
    """Find start dates that are placeholders, precede the signing date or are out of range.

    A start date is in range if it falls in the contract year or the following year.
    """
    placeholders = ", ".join(f"DATE'{day}'" for day in PLACEHOLDER_DATES)
    return (
        contracts.filter(F.isnotnull(START_DATE))
        .selectExpr(
            "id",
            START_DATE,
            f"{START_DATE} IN ({placeholders}) AS placeholder",
            f"({START_DATE} < data_assinatura) IS TRUE AS before_signing",
            f"({CONTRACT_YEAR} NOT IN (year({START_DATE}), year({START_DATE}) - 1)) IS TRUE AS outside_year",
        )
        .filter("placeholder OR before_signing OR outside_year")
    )


def implausible_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refreshed start dates that are valid calendar dates but fail plausibility checks."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return find_implausible_starts(refreshed(rows, contracts, [START_DATE]))


def assess_integer_status(contracts: DataFrame) -> DataFrame:
    """Return each status with its integer value, a collision flag and whether all convert."""
    statuses = materialize(
        contracts.filter(F.isnotnull(STATUS))
        .groupBy(STATUS)
        .agg(F.expr("count(*) AS contracts"))
        .withColumn("status_number", parse_plain_int(F.col(STATUS)))
    )
    collision_flags = statuses.groupBy("status_number").agg(
        F.expr("count(*) > 1 AS shares_number")
    )
    all_convertible = statuses.selectExpr("count(status_number) = count(*)").scalar()
    return (
        lookup_join(statuses, collision_flags, ["status_number"])
        .fillna({"shares_number": False})
        .select(
            *statuses.columns,
            "shares_number",
            all_convertible.alias("column_convertible"),
        )
    )


def check_status_as_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the refreshed status column converts to integer, and which values do not."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return assess_integer_status(refreshed(rows, contracts, [STATUS]))
