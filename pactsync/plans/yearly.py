"""Refresh a contract table partitioned by year, skipping unchanged (typically older) years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import START_DATE, STATUS, CONTRACT_YEAR
from pactsync.operators.merge import CHANGED, MATCHED
from pactsync.plans.refresh import merge_updates
from pactsync.plans.updates import Updates, reduce_rows
from pactsync.sinks.snapshots import SnapshotTable, open_table
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables
from pactsync.workspace import temporary_stages


def apply_to_changed_years(table: SnapshotTable, updates: Updates) -> DataFrame:
    """Apply updates to a table partitioned by year, overwriting only the changed partitions.

    A first pass scans only the key columns and the two value columns. Its result, ``rows_changed``
    per changed year, is returned and has at most one row per partition.
    """
    with table.transaction() as transaction:
        target = transaction.read()
        changed_rows = merge_updates(target, updates).filter(CHANGED)
        change_counts = (
            changed_rows.groupBy(CONTRACT_YEAR)
            .agg(F.expr("count(*) AS rows_changed"))
            .toArrow()
        )
        in_changed_year = F.col(CONTRACT_YEAR).isin(
            change_counts[CONTRACT_YEAR].to_pylist()
        )
        merged = merge_updates(target.filter(in_changed_year), updates)
        transaction.overwrite_partitions(merged.drop(MATCHED, CHANGED))
    return table.spark.createDataFrame(change_counts)


@temporary_stages()
def refresh_changed_years_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the year-partitioned contract table and return statistics for each year."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    updates = reduce_rows(rows)
    table = open_table(spark, output_dir, f"{CONTRACTS}_by_year")
    if table.version == 0:
        table.publish(contracts, partition_by=CONTRACT_YEAR)
    change_counts = apply_to_changed_years(table, updates)
    rewritten_years = (
        table.read_last_write()
        .selectExpr(CONTRACT_YEAR, "true AS rewritten")
        .distinct()
    )
    published = table.read()
    yearly_stats = published.groupBy(CONTRACT_YEAR).agg(
        F.expr("count(*) AS table_rows"),
        F.count(START_DATE).alias("rows_with_date"),
        F.count(STATUS).alias("rows_with_status"),
    )
    return (
        yearly_stats.join(change_counts, CONTRACT_YEAR, "left")
        .join(rewritten_years, CONTRACT_YEAR, "left")
        .fillna({"rows_changed": 0, "rewritten": False})
        .select(CONTRACT_YEAR, "rows_changed", "rewritten", *yearly_stats.columns[1:])
    )
