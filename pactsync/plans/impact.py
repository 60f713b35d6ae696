"""Analyze the impact of a refresh without modifying the contract table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import (
    KEY_COLUMNS,
    LINE_KEY,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
    CONTRACT_YEAR,
)
from pactsync.operators.joins import lookup_join
from pactsync.plans.reports import clean_report, last_known_status, latest_updates
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables
from pactsync.workspace import materialize

CHANGE_COLUMNS = ("id", "old_date", "new_date", "old_status", "new_status")
SAMPLE_SIZE = 20


def find_changes(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return contract rows whose date or status would change, with the update's source line."""
    current = contracts.selectExpr(
        "id", *KEY_COLUMNS, f"{START_DATE} AS old_date", f"{STATUS} AS old_status"
    )
    updates = latest_updates(rows).withColumnsRenamed(
        {START_DATE: "new_date", STATUS: "new_status"}
    )
    return (
        lookup_join(current, updates, KEY_COLUMNS, "inner")
        .filter("NOT (old_date <=> new_date AND old_status <=> new_status)")
        .select(*CHANGE_COLUMNS, *LINE_KEY, *KEY_COLUMNS)
    )


def preview_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh, returning the old and new values of each contract row it would change."""
    return find_changes(*read_tables(spark, data_dir, ROWS, CONTRACTS)).drop(
        *KEY_COLUMNS
    )


def sample_changes(
    changes: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` changes per contract year, deterministically for a given seed.

    The rows with the smallest ID hashes are selected. Spark applies that limit in each task before
    the shuffle, so even the largest year shuffles only ``size`` rows per task.
    """
    changes = materialize(changes.select(CONTRACT_YEAR, *CHANGE_COLUMNS))
    sample_window = Window.partitionBy(CONTRACT_YEAR).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    ranked = changes.withColumn("draw_no", F.row_number().over(sample_window))
    totals = changes.groupBy(CONTRACT_YEAR).agg(F.expr("count(*) AS changed_rows"))
    return (
        ranked.filter(F.col("draw_no") <= size)
        .join(totals, CONTRACT_YEAR)
        .select(CONTRACT_YEAR, "draw_no", "changed_rows", *CHANGE_COLUMNS)
    )


def sample_updates_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of pending changes, stratified by year, for manual review."""
    return sample_changes(
        find_changes(*read_tables(spark, data_dir, ROWS, CONTRACTS)), seed=seed
    )


def find_erased_statuses(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return contracts whose latest update has a null status, with their last known status."""
    null_status_updates = latest_updates(rows, reported=last_known_status()).filter(
        F.isnull(STATUS)
    )
    stored_statuses = contracts.selectExpr("id", *KEY_COLUMNS, f"{STATUS} AS stored")
    return (
        lookup_join(stored_statuses, null_status_updates, KEY_COLUMNS, "inner")
        .selectExpr(
            "id",
            "coalesce(reported, stored) AS last_known_status",
            "IF(reported IS NULL, 'table', 'report') AS known_from",
            "report_id",
        )
        .filter("last_known_status IS NOT NULL")
    )


def erased_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return known statuses that a refresh overwrites with null, so that they can be restored."""
    return find_erased_statuses(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def find_late_registrations(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return contracts created after their latest report arrived, with the update they missed."""
    return (
        lookup_join(
            contracts.select("id", *KEY_COLUMNS, "criado_em"),
            latest_updates(rows),
            KEY_COLUMNS,
            "inner",
        )
        .filter("criado_em > received_at")
        .selectExpr(
            "id",
            *KEY_COLUMNS,
            *VALUE_COLUMNS,
            "criado_em",
            "received_at AS last_received_at",
        )
    )


def catch_up_late_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return updates that were skipped because the contract did not exist yet."""
    return find_late_registrations(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def measure_coverage(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute each managing unit's fraction of contracts reported and oldest last-seen timestamp."""
    last_seen = (
        clean_report(rows, ["received_at"])
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr("max(received_at) AS seen_at"))
    )
    return (
        lookup_join(contracts, last_seen, KEY_COLUMNS)
        .groupBy("id_unidade")
        .agg(
            F.expr("count(*) AS contracts"),
            F.expr("count(seen_at) AS matched_rows"),
            F.expr("count(seen_at) / count(*) AS coverage"),
            F.expr(
                f"count_if({START_DATE} IS NULL AND seen_at IS NOT NULL) AS newly_dated"
            ),
            F.expr(
                f"count_if({START_DATE} IS NULL AND seen_at IS NULL) AS still_undated"
            ),
            F.expr("min(seen_at) AS stalest_report"),
        )
    )


def refresh_coverage_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report coverage and data freshness for each unit's contracts."""
    return measure_coverage(*read_tables(spark, data_dir, ROWS, CONTRACTS))
