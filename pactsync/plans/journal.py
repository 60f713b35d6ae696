"""Journal of refresh runs. Unlike a table's version history, it also records failed runs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pactsync.columns import STANDARD_LAYOUT, VALUE_COLUMNS, Layout
from pactsync.plans.refresh import RunCounts, apply_updates
from pactsync.plans.reports import parse_report
from pactsync.plans.updates import reduce_report
from pactsync.sinks.snapshots import SnapshotTable
from pactsync.sources.download import (
    RECORD_ORDER,
    locate_report,
    read_report,
    report_path,
)
from pactsync.workspace import temporary_stages

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = (
    "run_no INT, report_name STRING, failed_in STRING, "
    "rows_read BIGINT, rows_clean BIGINT, rows_updated BIGINT, error_text STRING"
)


@temporary_stages()
def refresh_with_journal(
    table: SnapshotTable,
    journal: SnapshotTable,
    path: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    set_columns: Sequence[str] = VALUE_COLUMNS,
    audit: Callable[[DataFrame], None] | None = None,
    **read_options: str | bool,
) -> RunCounts:
    """Refresh ``table`` from the report at ``path`` and append one entry to ``journal``.

    On failure, the exception is logged, recorded in the journal and re-raised. The entry holds the
    counts known so far, and its ``failed_in`` is ``locate``, ``read`` or ``update``.
    """
    path = report_path(path)
    entry = {"report_name": path.rstrip("/").rpartition("/")[2], "failed_in": "locate"}
    try:
        locate_report(table.spark, path)
        entry["failed_in"] = "read"
        raw = read_report(table.spark, path, **read_options)
        try:
            parsed = parse_report(raw, RECORD_ORDER, layout)
        except ValueError:
            # Count here because records are normally counted during cleaning, which will not run.
            entry["rows_read"] = raw.count()
            raise
        updates = replace(reduce_report(parsed, RECORD_ORDER), report=path)
        entry.update(
            failed_in="update",
            rows_read=updates.rows_read,
            rows_clean=updates.rows_clean,
        )
        counts = apply_updates(table, updates, set_columns, audit=audit)
        entry.update(failed_in=None, rows_updated=counts.rows_updated)
        return counts
    except BaseException as error:
        log.exception(
            "The refresh from %s failed in the step '%s'", path, entry["failed_in"]
        )
        entry["error_text"] = f"{type(error).__name__}: {error}"
        raise
    finally:
        _append_entry(journal, entry)


def _append_entry(journal: SnapshotTable, entry: dict[str, object]) -> None:
    with journal.transaction() as transaction:
        values = {**entry, "run_no": transaction.pending.version}
        columns = (
            F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(JOURNAL_SCHEMA)
        )
        transaction.append(journal.spark.range(1, numPartitions=1).select(*columns))
