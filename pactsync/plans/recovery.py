"""Backfill from the report archive month by month, and roll back a refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    CONTRACT_CODE,
    KEY_COLUMNS,
    RESULT_COLUMNS,
    VALUE_COLUMNS,
)
from pactsync.functions.dates import truncate_to_month
from pactsync.operators.merge import get_latest_per_key
from pactsync.plans.refresh import apply_updates, open_contracts
from pactsync.plans.reports import parse_report, nullify_invalid_keys
from pactsync.plans.updates import Updates, reduce_rows
from pactsync.sinks.snapshots import SnapshotTable
from pactsync.sources.tables import ROWS, read_table
from pactsync.workspace import materialize, temporary_stages

LEDGER_SCHEMA = (
    "month_start DATE, rows_read BIGINT, rows_clean BIGINT, "
    "rows_updated BIGINT, rows_changed BIGINT"
)
MIDYEAR = dt.date(2025, 7, 1)


def backfill(
    table: SnapshotTable, report_rows: DataFrame, stop_after: int | None = None
) -> None:
    """Run one refresh per arrival month, oldest first, resuming after the last committed month.

    Each month's ledger entry is committed with its table version, so an interruption never skips
    or repeats a month. ``stop_after`` limits the number of months processed. The rows are parsed
    and deduplicated once for all months, and each refresh then reads only its own partition.
    """
    last_committed_month = _last_month(table)
    if last_committed_month:
        report_rows = report_rows.filter(
            ~received_before(_next_month(last_committed_month))
        )
    report_rows = report_rows.withColumn(
        "month_start", truncate_to_month("received_at")
    )
    if stop_after is not None:
        pending_months = (
            report_rows.select("month_start")
            .distinct()
            .orderBy("month_start")
            .take(stop_after)
        )
        if not pending_months:
            return
        report_rows = report_rows.filter(
            received_before(_next_month(pending_months[-1]["month_start"]))
        )
    parsed = nullify_invalid_keys(
        parse_report(report_rows, ["month_start", *ARRIVAL_ORDER])
    )
    monthly_updates = materialize(
        get_latest_per_key(
            parsed, ["month_start", *KEY_COLUMNS], ARRIVAL_ORDER, lines=F.count("*")
        ),
        partition_by="month_start",
    )
    monthly_counts = monthly_updates.groupBy("month_start").agg(
        F.sum("lines"), F.expr(f"sum(IF({CONTRACT_CODE} IS NULL, 0, lines))")
    )
    for month, rows_read, rows_clean in sorted(monthly_counts.collect()):
        updates = Updates(
            monthly_updates.filter(f"month_start = DATE'{month}'"),
            rows_read,
            rows_clean,
        )
        apply_updates(table, updates, notes={"month_start": month.isoformat()})


def read_ledger(table: SnapshotTable) -> DataFrame:
    """Return the row counts for every month that a backfill has committed to the table."""
    return table.read_notes(LEDGER_SCHEMA).filter("month_start IS NOT NULL")


def _last_month(table: SnapshotTable) -> dt.date | None:
    """Return the last backfilled month in the table's lineage; a restore also rolls this back."""
    months = (snapshot.notes.get("month_start") for snapshot in table.lineage())
    return next(map(dt.date.fromisoformat, filter(None, months)), None)


def _next_month(month: dt.date) -> dt.date:
    return (month + dt.timedelta(days=31)).replace(day=1)


def received_before(cutoff: dt.date) -> Column:
    """Return a predicate for rows received before the start of the ``cutoff`` date."""
    return F.expr(f"received_at < TIMESTAMP_NTZ'{cutoff}'")


@temporary_stages()
def backfill_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill one month, resume using only the persisted state, and return the full ledger."""
    report_rows = read_table(spark, data_dir, ROWS)
    table = open_contracts(spark, data_dir, output_dir)
    backfill(table, report_rows, stop_after=1)
    reopened_table = SnapshotTable(spark, table.path)
    backfill(reopened_table, report_rows)
    return read_ledger(reopened_table)


def restore(table: SnapshotTable, version: int) -> DataFrame:
    """Restore the table to ``version`` and return it, flagging the changed rows as ``reverted``."""
    before_restore = table.read().select("id", F.struct(*VALUE_COLUMNS).alias("undone"))
    table.restore(version)
    is_reverted = ~F.struct(*VALUE_COLUMNS).eqNullSafe(F.col("undone"))
    return (
        table.read()
        .join(before_restore, "id", "left")
        .withColumn("reverted", is_reverted)
        .drop("undone")
    )


@temporary_stages()
def restore_contracts_as_of(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = MIDYEAR,
) -> DataFrame:
    """Publish the reports before and after ``cutoff`` as two versions, and restore the first."""
    report_rows = read_table(spark, data_dir, ROWS)
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, reduce_rows(report_rows.filter(received_before(cutoff))))
    cutoff_version = table.version
    apply_updates(table, reduce_rows(report_rows.filter(~received_before(cutoff))))
    return restore(table, cutoff_version).select(*RESULT_COLUMNS, "reverted")
