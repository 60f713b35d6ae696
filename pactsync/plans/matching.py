"""Diagnose join key mismatches between reports and contracts, and suggest candidate matches."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import CONTRACT_CODE, KEY_COLUMNS, VALUE_COLUMNS, CONTRACT_YEAR
from pactsync.functions.text import trim_whitespace, null_if_empty
from pactsync.operators.cleaning import compute_once
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import unmatched
from pactsync.operators.sequences import with_running_aggregates
from pactsync.operators.similarity import one_edit_join
from pactsync.plans.reports import (
    VALID_ROW_PREDICATE,
    contracts_per_key,
    latest_updates,
    parse_report,
    reported_keys,
)
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables
from pactsync.workspace import materialize

CANDIDATE_COLUMNS = ("report_code", CONTRACT_YEAR, "id", CONTRACT_CODE, "candidates")


def find_unmatched_keys(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return report keys that match no contract, with counts, arrival times and latest values."""
    aggregates = {
        "row_count": F.count("*"),
        "deliveries": F.countDistinct("report_id"),
        "first_received_at": F.min("received_at"),
        "last_received_at": F.max("received_at"),
    }
    return unmatched(
        latest_updates(report_rows, **aggregates), contracts, KEY_COLUMNS
    ).select(*KEY_COLUMNS, *aggregates, *VALUE_COLUMNS)


def unmatched_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report keys that a refresh ignores because they are not in the contract table."""
    return find_unmatched_keys(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def find_unrefreshed(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return contract rows that match no valid report row, with the first applicable reason."""
    key_validity = (
        parse_report(report_rows)
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr(f"bool_or({VALID_ROW_PREDICATE}) AS usable"))
    )
    reason = (
        F.when(F.isnull(CONTRACT_CODE) | F.isnull(CONTRACT_YEAR), "null_key")
        .when(
            (F.col(CONTRACT_CODE) == "")
            | (F.col(CONTRACT_CODE) != trim_whitespace(CONTRACT_CODE)),
            "unmatchable_code",
        )
        .when(F.isnotnull("usable"), "no_valid_date")
        .otherwise("not_reported")
    )
    return (
        lookup_join(contracts, key_validity, KEY_COLUMNS)
        .filter("usable IS NOT TRUE")
        .select("id", *KEY_COLUMNS, reason.alias("reason"))
    )


def contracts_not_refreshed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contracts that no report updates, with the reason."""
    return find_unrefreshed(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def find_duplicate_keys(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return duplicate contract keys with row and distinct value counts and a ``reported`` flag."""
    duplicate_keys = (
        contracts.dropna(subset=list(KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS contracts"),
            F.expr("min(id) AS first_id"),
            F.countDistinct(F.struct(*VALUE_COLUMNS)).alias("variants"),
        )
        .filter("contracts > 1")
    )
    reported = reported_keys(report_rows).withColumn("reported", F.lit(True))
    return duplicate_keys.join(reported, list(KEY_COLUMNS), "left").fillna(
        {"reported": False}
    )


def duplicate_target_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys for which one report line would overwrite several contract rows."""
    return find_duplicate_keys(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def _unmatched_report_keys(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    return unmatched(
        reported_keys(report_rows), contracts, KEY_COLUMNS
    ).withColumnRenamed(CONTRACT_CODE, "report_code")


def normalize_code(code_column: str) -> Column:
    """Trim and ASCII-uppercase a code, then strip a trailing ``.0`` and leading zeros; null if empty."""
    upper = F.translate(
        trim_whitespace(code_column), string.ascii_lowercase, string.ascii_uppercase
    )
    return null_if_empty(F.ltrim(F.regexp_replace(upper, r"\.0\z", ""), F.lit("0")))


def find_normalized_matches(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join unmatched report keys to contracts on year and normalized code."""
    join_keys = ["loose_code", CONTRACT_YEAR]
    contract_keys = compute_once(
        contracts.select("id", *KEY_COLUMNS),
        {"loose_code": normalize_code(CONTRACT_CODE)},
    )
    counts = contract_keys.groupBy(*join_keys).agg(F.expr("count(*) AS candidates"))
    unmatched_keys = compute_once(
        _unmatched_report_keys(report_rows, contracts),
        {"loose_code": normalize_code("report_code")},
    )
    return lookup_join(
        contract_keys, unmatched_keys.join(counts, join_keys), join_keys, "inner"
    ).select(*CANDIDATE_COLUMNS)


def loose_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches missed only due to whitespace, case, leading zeros or a spreadsheet's ``.0``."""
    return find_normalized_matches(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def find_mistyped_codes(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Join unmatched report keys to contracts of the same year whose code is at edit distance 1."""
    contract_counts = contracts_per_key(contracts)
    fuzzy_matches = one_edit_join(
        _unmatched_report_keys(report_rows, contracts),
        contract_counts,
        [CONTRACT_YEAR],
        "report_code",
        CONTRACT_CODE,
    )
    # The window is bounded by the distinct codes one edit away, however many contract rows share them.
    candidate_count = F.sum("contracts").over(
        Window.partitionBy("report_code", CONTRACT_YEAR)
    )
    matches_with_counts = fuzzy_matches.withColumn("candidates", candidate_count)
    return lookup_join(contracts, matches_with_counts, KEY_COLUMNS, "inner").select(
        *CANDIDATE_COLUMNS
    )


def mistyped_code_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest contracts for unmatched report keys whose code differs by a single typo."""
    return find_mistyped_codes(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def find_nearest_years(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Find the nearest stored year for each unmatched key whose code exists under other years.

    The reported and stored years of each code are unioned, and the stored years are forward- and
    backward-filled in year order. This avoids comparing every pair of years.
    """
    contract_keys = materialize(
        contracts.dropna(subset=list(KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr("min(id) AS id"))
    )
    year_counts = contract_keys.groupBy(CONTRACT_CODE).agg(
        F.expr("count(*) AS stored_years")
    )
    unmatched_keys = lookup_join(
        unmatched(reported_keys(report_rows), contract_keys, KEY_COLUMNS),
        year_counts,
        [CONTRACT_CODE],
        "inner",
    )
    candidate_years = lookup_join(
        contract_keys,
        unmatched_keys.select(CONTRACT_CODE).distinct(),
        [CONTRACT_CODE],
        "left_semi",
    ).selectExpr(
        *KEY_COLUMNS,
        f"struct({CONTRACT_YEAR} AS year, id) AS below",
        f"struct({CONTRACT_YEAR} AS year, id) AS above",
    )
    all_years = unmatched_keys.unionByName(candidate_years, allowMissingColumns=True)
    # Bitwise NOT reverses the sort order of the years and, unlike negation, cannot overflow.
    all_years = all_years.withColumn("reversed", F.bitwise_not(CONTRACT_YEAR))
    all_years = with_running_aggregates(
        all_years,
        [CONTRACT_CODE],
        [CONTRACT_YEAR],
        F.shiftright(CONTRACT_YEAR, 10),
        below=F.max,
    )
    all_years = with_running_aggregates(
        all_years,
        [CONTRACT_CODE],
        ["reversed"],
        F.shiftright("reversed", 10),
        above=F.min,
    )
    year_sql = f"CAST({CONTRACT_YEAR} AS DECIMAL(20))"
    nearest_sql = f"IF(below IS NULL OR above.year - {year_sql} < {year_sql} - below.year, above, below)"
    return all_years.filter("stored_years IS NOT NULL").selectExpr(
        CONTRACT_CODE,
        f"{CONTRACT_YEAR} AS report_year",
        "stored_years",
        f"{nearest_sql}.year AS nearest_year",
        f"{nearest_sql}.id AS id",
    )


def wrong_year_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the nearest stored year for unmatched keys whose code exists under other years."""
    return find_nearest_years(*read_tables(spark, data_dir, ROWS, CONTRACTS))
