"""Identify related contract rows: renewal chains and groups of duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import CONTRACT_CODE, KEY_COLUMNS, START_DATE, CONTRACT_YEAR
from pactsync.functions.text import trim_whitespace, null_if_empty
from pactsync.operators.graph import connected_components, find_roots
from pactsync.operators.joins import lookup_join
from pactsync.plans.reports import refreshed, reported_keys
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables
from pactsync.workspace import materialize


def trace_renewals(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return each contract's root contract, renewal depth and root start date.

    All three are null for a contract whose renewal chain leads to a cycle.
    """
    chains = find_roots(contracts.selectExpr("id", "id_anterior AS parent"))
    start_dates = refreshed(rows, contracts, [START_DATE]).selectExpr(
        "id AS root", f"{START_DATE} AS root_start"
    )
    return lookup_join(chains, start_dates, ["root"]).selectExpr(
        "id", "root AS root_id", "depth AS renewals", "root_start"
    )


def renewal_chain_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each contract's renewal chain back to the root contract's refreshed start date."""
    return trace_renewals(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def group_duplicates(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Group rows linked by a trimmed key or case number, and count those a refresh matches."""
    components = connected_components(_duplicate_links(contracts))
    reported = reported_keys(rows).withColumn("reported", F.lit(True))
    members = materialize(
        lookup_join(contracts, reported, KEY_COLUMNS)
        .join(components, "id", "left")
        .selectExpr("id", "coalesce(component, id) AS group_id", "reported")
    )
    group_counts = members.groupBy("group_id").agg(
        F.expr("count(*) AS group_size"), F.expr("count(reported) AS matched_rows")
    )
    return lookup_join(members, group_counts, ["group_id"], "inner").select(
        "id", *group_counts.columns
    )


def _duplicate_links(contracts: DataFrame) -> DataFrame:
    """Link each row to the lowest ID sharing its key or case number, giving n edges instead of n^2."""
    match_keys = F.array(
        F.concat(
            F.lit("key "),
            F.col(CONTRACT_YEAR),
            F.lit(" "),
            null_if_empty(trim_whitespace(CONTRACT_CODE)),
        ),
        F.concat(F.lit("case "), null_if_empty(trim_whitespace("num_processo"))),
    )
    keyed_ids = contracts.select(
        F.col("id").alias("a"), F.explode(match_keys).alias("mark")
    ).dropna()
    min_ids = keyed_ids.groupBy("mark").agg(
        F.expr("min(a) AS b"), F.expr("count(*) > 1 AS is_shared")
    )
    return lookup_join(
        keyed_ids, min_ids.filter("is_shared"), ["mark"], "inner"
    ).select("a", "b")


def duplicate_contract_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate contract rows to identify partially refreshed contracts."""
    return group_duplicates(*read_tables(spark, data_dir, ROWS, CONTRACTS))
