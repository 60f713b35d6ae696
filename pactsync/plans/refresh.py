"""Refresh the start date and status of existing contracts from a report.

The latest valid row per key overwrites the values of every matching contract row, even with
nulls. No rows are deleted, and the new table version is published atomically.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    AS_OF,
    CONTRACT_CODE,
    KEY_COLUMNS,
    RESULT_COLUMNS,
    START_DATE,
    VALUE_COLUMNS,
)
from pactsync.operators.merge import CHANGED, MATCHED, merge_with_flags
from pactsync.operators.schema import ensure_columns
from pactsync.plans.reports import contracts_per_key, parse_report, nullify_invalid_keys
from pactsync.plans.updates import Updates, reduce_rows
from pactsync.sinks import catalog
from pactsync.sinks.snapshots import SnapshotTable, open_table
from pactsync.sources.tables import (
    CONTRACTS,
    LEGACY_CONTRACTS,
    ROWS,
    read_table,
    read_tables,
    table_path,
)
from pactsync.workspace import output_folder, temporary_stages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Row counts for one refresh. A matched contract row counts as updated even if unchanged."""

    rows_read: int
    rows_clean: int
    rows_updated: int
    rows_changed: int


def apply_updates(
    table: SnapshotTable,
    updates: Updates,
    set_columns: Sequence[str] = VALUE_COLUMNS,
    *,
    erase: bool = True,
    audit: Callable[[DataFrame], None] | None = None,
    notes: dict[str, str] | None = None,
) -> RunCounts:
    """Publish the next version of ``table``, with ``set_columns`` taken from the updates.

    Missing columns are added to the table. If ``erase`` is false, nulls do not overwrite stored
    values. ``audit`` is called with the written rows before the commit and may raise to abort the
    run. The counts, the report's path and ``notes`` are committed with the version.
    """
    with table.transaction() as transaction:
        merged = merge_updates(table.read(), updates, set_columns, erase)
        counts = write_with_counts(merged, updates, transaction.overwrite)
        if audit:
            audit(transaction.read())
        transaction.notes.update(notes or {}, **asdict(counts))
        if updates.report:
            transaction.notes["report"] = updates.report
    log.info("Refreshed %s: %s", table.path, counts)
    return counts


def refresh_named_table(name: str, updates: Updates, table_dir: str) -> RunCounts:
    """Refresh a catalog table like `apply_updates`, writing the new files under ``table_dir``."""
    merged = merge_updates(updates.rows.sparkSession.table(name), updates)
    counts = write_with_counts(
        merged, updates, lambda df: catalog.replace_table(df, name, table_dir)
    )
    log.info("Refreshed %s: %s", name, counts)
    return counts


def merge_updates(
    target: DataFrame,
    updates: Updates,
    set_columns: Sequence[str] = VALUE_COLUMNS,
    erase: bool = True,
) -> DataFrame:
    """Merge the updates into ``target`` and add the `MATCHED` and `CHANGED` flags, without writing."""
    evolved_target = ensure_columns(
        target, [updates.rows.schema[name] for name in set_columns]
    )
    version_column = AS_OF if AS_OF in set_columns else None
    return merge_with_flags(
        evolved_target, updates.rows, KEY_COLUMNS, set_columns, version_column, erase
    )


def write_with_counts(
    merged: DataFrame, updates: Updates, write: Callable[[DataFrame], None]
) -> RunCounts:
    """Pass the merged rows to ``write`` without their flags, counting the flags during the write."""
    observation = Observation()
    observed = merged.observe(
        observation,
        F.count_if(MATCHED).alias("rows_updated"),
        F.count_if(CHANGED).alias("rows_changed"),
    )
    write(observed.drop(MATCHED, CHANGED))
    return RunCounts(updates.rows_read, updates.rows_clean, **observation.get)


def open_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SnapshotTable:
    """Open the versioned contract table, using the data in ``data_dir`` in place as its first version."""
    return open_table(spark, output_dir, CONTRACTS).adopt(
        table_path(data_dir, CONTRACTS)
    )


@temporary_stages()
def refresh_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all report rows to the contract table and return the newly published version."""
    updates = reduce_rows(read_table(spark, data_dir, ROWS))
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, updates)
    return table.read()


@temporary_stages()
def refresh_start_dates_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the start dates and leave every stored status unchanged."""
    updates = reduce_rows(read_table(spark, data_dir, ROWS))
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, updates, set_columns=[START_DATE])
    return table.read().select(*RESULT_COLUMNS)


@temporary_stages()
def refresh_contracts_first_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Store the legacy contracts as a catalog table, then add and populate its two missing columns.

    The default ``name`` is derived from the table's directory, so a rerun finds the same table.
    """
    report_rows, legacy_contracts = read_tables(spark, data_dir, ROWS, LEGACY_CONTRACTS)
    table_dir = output_folder(spark, output_dir, LEGACY_CONTRACTS)
    name = name or f"{LEGACY_CONTRACTS}_{uuid.uuid5(uuid.NAMESPACE_URL, table_dir).hex}"
    if not spark.catalog.tableExists(name):
        catalog.create_table(legacy_contracts, name, table_dir)
    refresh_named_table(name, reduce_rows(report_rows), table_dir)
    return spark.table(name)


def count_run(report_rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return one row with the counts that a refresh from ``report_rows`` would produce."""
    line_counts = (
        nullify_invalid_keys(parse_report(report_rows))
        .groupBy(*KEY_COLUMNS)
        .agg(F.expr("count(*) AS lines"))
    )
    return line_counts.join(
        contracts_per_key(contracts), list(KEY_COLUMNS), "left"
    ).selectExpr(
        "coalesce(sum(lines), 0) AS rows_read",
        f"coalesce(sum(lines) FILTER (WHERE {CONTRACT_CODE} IS NOT NULL), 0) AS rows_clean",
        f"count({CONTRACT_CODE}) AS keys_sent",
        f"count({CONTRACT_CODE}) - count(contracts) AS keys_ignored",
        "coalesce(sum(contracts), 0) AS rows_updated",
    )


def refresh_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input and valid rows, sent and ignored keys, and updated contracts across all reports."""
    return count_run(*read_tables(spark, data_dir, ROWS, CONTRACTS))
