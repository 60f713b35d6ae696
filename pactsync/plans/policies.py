"""Alternative refresh policies: export-time ordering, a reject threshold, and upserts."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    AS_OF,
    KEY_COLUMNS,
    LINE_KEY,
    RESULT_COLUMNS,
    VALUE_COLUMNS,
)
from pactsync.operators.bitsets import count_numbers
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import MATCHED, unmatched
from pactsync.plans.refresh import (
    apply_updates,
    merge_updates,
    open_contracts,
    write_with_counts,
)
from pactsync.plans.reports import VALID_ROW_PREDICATE, parse_report
from pactsync.plans.updates import Updates, reduce_report, reduce_rows
from pactsync.sinks.snapshots import SnapshotTable, open_table
from pactsync.sources.tables import DELIVERIES, ROWS, read_table, read_tables
from pactsync.workspace import temporary_stages

log = logging.getLogger(__name__)

MAX_REJECTED_PERCENT = 20


def reduce_by_export_time(report_rows: DataFrame, deliveries: DataFrame) -> Updates:
    """Keep the latest export per key, so a late-arriving older export overwrites nothing.

    The export time is stored as ``as_of``. Rows from an unregistered or undated delivery fall back
    to their arrival time.
    """
    export_times = deliveries.select("report_id", "exported_at")
    with_export_time = lookup_join(
        parse_report(report_rows, ARRIVAL_ORDER), export_times, ["report_id"]
    )
    with_as_of = with_export_time.withColumn(
        AS_OF, F.coalesce("exported_at", "received_at")
    )
    return reduce_report(with_as_of.drop("exported_at"), [AS_OF, *ARRIVAL_ORDER])


@temporary_stages()
def refresh_in_export_order(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh by export time instead of arrival, and store that time on each matched row."""
    updates = reduce_by_export_time(*read_tables(spark, data_dir, ROWS, DELIVERIES))
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(table, updates, set_columns=[*VALUE_COLUMNS, AS_OF])
    return table.read().select(*RESULT_COLUMNS, AS_OF)


def find_quarantined_deliveries(
    report_rows: DataFrame, max_percent: int = MAX_REJECTED_PERCENT
) -> DataFrame:
    """Return the deliveries in which more than ``max_percent`` of the distinct lines are invalid."""
    flagged_rows = parse_report(report_rows, LINE_KEY).withColumn(
        "usable", F.expr(VALID_ROW_PREDICATE)
    )
    return (
        count_numbers(flagged_rows, ["report_id", "usable"], "line_no")
        .groupBy("report_id")
        .agg(
            F.expr("sum(distinct_count) AS line_count"),
            F.expr("sum(IF(usable, 0, distinct_count)) AS unusable_lines"),
        )
        .filter(F.col("unusable_lines") * 100 > F.col("line_count") * max_percent)
    )


@temporary_stages()
def refresh_with_reject_gate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_percent: int = MAX_REJECTED_PERCENT,
) -> DataFrame:
    """Refresh from deliveries within the reject threshold; quarantine the rest in ``held_deliveries``.

    Each matched row also stores the ``report_id`` of its source report.
    """
    report_rows = read_table(spark, data_dir, ROWS)
    quarantine_table = open_table(spark, output_dir, "held_deliveries")
    quarantine_table.publish(find_quarantined_deliveries(report_rows, max_percent))
    accepted_rows = lookup_join(
        parse_report(report_rows, ARRIVAL_ORDER),
        quarantine_table.read(),
        ["report_id"],
        "left_anti",
    )
    table = open_contracts(spark, data_dir, output_dir)
    apply_updates(
        table, reduce_report(accepted_rows), set_columns=[*VALUE_COLUMNS, "report_id"]
    )
    return table.read().select(*RESULT_COLUMNS, "report_id")


def upsert(target: DataFrame, updates: Updates) -> DataFrame:
    """Return the rows of `merge_updates` plus one per new key, each with a ``merge_action``."""
    action = F.when(F.col(MATCHED), "updated").otherwise("kept")
    existing_rows = merge_updates(target, updates).withColumn("merge_action", action)
    inserted_rows = unmatched(updates.rows, target, KEY_COLUMNS).selectExpr(
        *KEY_COLUMNS, *VALUE_COLUMNS, "'inserted' AS merge_action"
    )
    return existing_rows.unionByName(inserted_rows, allowMissingColumns=True)


def apply_upsert(table: SnapshotTable, updates: Updates) -> DataFrame:
    """Publish updates and inserts as one version, and return each row's ``merge_action``."""
    with table.transaction() as transaction:
        merged = upsert(table.read(), updates)
        counts = write_with_counts(
            merged.drop("merge_action"), updates, transaction.overwrite
        )
        transaction.notes.update(asdict(counts))
    log.info("Refreshed and extended %s: %s", table.path, counts)
    return merged.select(*RESULT_COLUMNS, "merge_action")


@temporary_stages()
def upsert_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update existing contracts and insert newly reported ones in a single table version.

    The action taken on each row in this run is stored separately, in the ``merge_actions`` table.
    """
    updates = reduce_rows(read_table(spark, data_dir, ROWS))
    actions = apply_upsert(open_contracts(spark, data_dir, output_dir), updates)
    return open_table(spark, output_dir, "merge_actions").publish(actions).read()
