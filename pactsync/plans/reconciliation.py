"""Reconcile the contract table with reported amounts, the delivery register and the legacy table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import ARRIVAL_ORDER, KEY_COLUMNS, VALUE_COLUMNS
from pactsync.functions.dates import truncate_to_month
from pactsync.functions.numbers import parse_amount
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key, unmatched
from pactsync.plans.reports import clean_report, latest_updates, reported_keys
from pactsync.sources.tables import (
    CONTRACTS,
    DELIVERIES,
    LEGACY_CONTRACTS,
    ROWS,
    read_table,
    read_tables,
)

# The usual limit on how much amendments may increase the amount of a public works contract.
MAX_INCREASE_PERCENT = 25


def find_amount_differences(
    report_rows: DataFrame,
    contracts: DataFrame,
    max_percent: int = MAX_INCREASE_PERCENT,
) -> DataFrame:
    """Return contract rows whose stored amount differs from their latest valid report line.

    ``above_limit`` flags a positive amount that has increased by more than ``max_percent``.
    """
    amounts = clean_report(report_rows, [*ARRIVAL_ORDER, "val_cotc"]).drop(
        *VALUE_COLUMNS
    )
    latest_amounts = get_latest_per_key(amounts, KEY_COLUMNS, ARRIVAL_ORDER).select(
        *KEY_COLUMNS, "report_id", parse_amount("val_cotc").alias("reported_amount")
    )
    return (
        lookup_join(contracts, latest_amounts, KEY_COLUMNS, "inner")
        .withColumn("difference", F.expr("reported_amount - valor"))
        .filter("difference != 0")
        .selectExpr(
            "id",
            "valor AS stored_amount",
            "reported_amount",
            "difference",
            f"valor > 0 AND difference * 100 > valor * {max_percent} AS above_limit",
            "report_id",
        )
    )


def amount_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose reported and stored amounts differ; a refresh never updates amounts."""
    return find_amount_differences(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def find_cross_unit_updates(
    report_rows: DataFrame, deliveries: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return contract rows whose latest update came from a unit other than their managing unit."""
    reporting_units = deliveries.selectExpr("report_id", "id_unidade AS reporting_unit")
    updates = lookup_join(
        latest_updates(report_rows), reporting_units, ["report_id"], "inner"
    )
    existing_rows = contracts.select(
        "id", *KEY_COLUMNS, "id_unidade", F.struct(*VALUE_COLUMNS).alias("stored")
    )
    return (
        lookup_join(existing_rows, updates, KEY_COLUMNS, "inner")
        .filter("id_unidade != reporting_unit")
        .withColumn("changes_values", F.struct(*VALUE_COLUMNS) != F.col("stored"))
        .select(
            "id",
            *KEY_COLUMNS,
            "id_unidade",
            "reporting_unit",
            "report_id",
            "changes_values",
        )
    )


def foreign_unit_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts overwritten by another unit's report, e.g. due to a mistyped or shared code."""
    return find_cross_unit_updates(
        *read_tables(spark, data_dir, ROWS, DELIVERIES, CONTRACTS)
    )


def find_delivery_gaps(deliveries: DataFrame) -> DataFrame:
    """Find gaps in each unit's monthly exports, from its first export to the latest of any unit.

    ``resumed`` is false if the unit has not exported since the gap began.
    """
    with_month = deliveries.withColumn("month", truncate_to_month("exported_at"))
    end_month_exclusive = with_month.select(F.add_months(F.max("month"), 1)).scalar()
    # Each unit has at most one row per month, so the window partitions stay small.
    next_month = F.lead("month").over(Window.partitionBy("id_unidade").orderBy("month"))
    return (
        with_month.select("id_unidade", "month")
        .dropna()
        .distinct()
        .withColumn("next_month", next_month)
        .withColumn("gap_end", F.coalesce("next_month", end_month_exclusive))
        .selectExpr(
            "id_unidade",
            "add_months(month, 1) AS first_missed",
            "int(months_between(gap_end, month)) - 1 AS months_missed",
            "next_month IS NOT NULL AS resumed",
        )
        .filter("months_missed > 0")
    )


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly reports that units failed to send, so they can be requested."""
    return find_delivery_gaps(read_table(spark, data_dir, DELIVERIES))


def find_unmigrated(
    report_rows: DataFrame, legacy_contracts: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Return legacy-only keys with their row count, total amount and a ``reported`` flag."""
    legacy_keys = (
        legacy_contracts.dropna(subset=list(KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("legacy_rows"), F.sum("valor").alias("total_valor"))
    )
    reported = reported_keys(report_rows).withColumn("reported", F.lit(True))
    unmigrated_keys = unmatched(legacy_keys, contracts, KEY_COLUMNS)
    return unmigrated_keys.join(reported, list(KEY_COLUMNS), "left").fillna(
        {"reported": False}
    )


def unmigrated_legacy_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts that dropping the legacy table would lose, flagging those still reported."""
    return find_unmigrated(
        *read_tables(spark, data_dir, ROWS, LEGACY_CONTRACTS, CONTRACTS)
    )
