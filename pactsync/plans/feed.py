"""Change data feed between two published versions of the contract table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import KEY_COLUMNS, START_DATE, STATUS, VALUE_COLUMNS
from pactsync.plans.policies import apply_upsert
from pactsync.plans.recovery import MIDYEAR, received_before
from pactsync.plans.refresh import open_contracts
from pactsync.plans.updates import reduce_rows
from pactsync.sinks.snapshots import SnapshotTable, open_table
from pactsync.sources.tables import ROWS, read_table
from pactsync.workspace import temporary_stages

# Inserted rows have a null ID, so the business key is needed to identify them.
_ROW_KEY_COLUMNS = ("id", *KEY_COLUMNS)


def list_changes(table: SnapshotTable, old_version: int, new_version: int) -> DataFrame:
    """Return rows that were inserted, or whose date or status changed, between two versions."""
    old = (
        table.read(old_version)
        .select(*_ROW_KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias("before"))
        .alias("old")
    )
    new = (
        table.read(new_version)
        .select(*_ROW_KEY_COLUMNS, F.struct(*VALUE_COLUMNS).alias("after"))
        .alias("new")
    )
    join_conditions = [
        F.expr(f"new.{name} <=> old.{name}") for name in _ROW_KEY_COLUMNS
    ]
    return (
        new.join(old, join_conditions, "left")
        .filter("NOT before <=> after")
        .selectExpr(
            *(f"new.{name}" for name in _ROW_KEY_COLUMNS),
            "IF(before IS NULL, 'inserted', 'changed') AS change_type",
            f"before.{START_DATE} AS old_date",
            f"after.{START_DATE} AS new_date",
            f"before.{STATUS} AS old_status",
            f"after.{STATUS} AS new_status",
        )
    )


@temporary_stages()
def changes_between_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: dt.date = MIDYEAR,
) -> DataFrame:
    """Upsert reports in two batches split at ``cutoff`` and write the version diff to ``change_feed``."""
    rows = read_table(spark, data_dir, ROWS)
    table = open_contracts(spark, data_dir, output_dir)
    for batch_filter in (received_before(cutoff), ~received_before(cutoff)):
        apply_upsert(table, reduce_rows(rows.filter(batch_filter)))
    changes = list_changes(table, table.version - 1, table.version)
    return open_table(spark, output_dir, "change_feed").publish(changes).read()
