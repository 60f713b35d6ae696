"""Deduplicate a report to one update per key and collect its row counts.

The result is materialized, so the report is fully read and validated before any table is modified,
and a failed commit can be retried without rereading the report.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    CONTRACT_CODE,
    KEY_COLUMNS,
    STANDARD_LAYOUT,
    Layout,
)
from pactsync.operators.merge import get_latest_per_key
from pactsync.plans.reports import parse_report, nullify_invalid_keys
from pactsync.sources.download import RECORD_ORDER, read_report, report_path
from pactsync.sources.report_files import DELIMITER, ENCODING
from pactsync.workspace import materialize_with_totals

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Updates:
    """A deduplicated report. In ``reduced``, invalid rows are grouped under the null key."""

    reduced: DataFrame
    rows_read: int
    rows_clean: int
    report: str | None = None

    @property
    def rows(self) -> DataFrame:
        """The valid updates, one per key."""
        return self.reduced.filter(F.isnotnull(CONTRACT_CODE))


def reduce_report(
    parsed: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER,
    keep_apart: Sequence[str] = (),
    **aggregates: Column,
) -> Updates:
    """Keep the latest valid row per key and compute the report's row counts in a single pass.

    The last ``order_by`` column is the record position; rows where it is null are not counted.
    ``keep_apart`` lists additional grouping columns, and ``aggregates`` are computed per group.
    """
    reduced = get_latest_per_key(
        nullify_invalid_keys(parsed),
        [*KEY_COLUMNS, *keep_apart],
        order_by,
        _records=F.count(order_by[-1]),
        **aggregates,
    )
    materialized, counts = materialize_with_totals(
        reduced,
        rows_read=F.expr("coalesce(sum(_records), 0)"),
        rows_clean=F.expr(
            f"coalesce(sum(IF({CONTRACT_CODE} IS NULL, 0, _records)), 0)"
        ),
    )
    log.info(
        "Cleaned the report: rows_read=%(rows_read)d, rows_clean=%(rows_clean)d", counts
    )
    return Updates(materialized.drop("_records"), **counts)


def reduce_rows(rows: DataFrame) -> Updates:
    """Parse raw report rows and return the latest update per key, by arrival order."""
    return reduce_report(parse_report(rows, ARRIVAL_ORDER))


def reduce_download(
    spark: SparkSession,
    path: str | None = None,
    layout: Layout = STANDARD_LAYOUT,
    delimiter: str = DELIMITER,
    encoding: str = ENCODING,
    multiline: bool = True,
) -> Updates:
    """Read updates from the delimited report at ``path``, defaulting to the latest download."""
    raw = read_report(spark, path, delimiter, encoding, multiline)
    updates = reduce_report(parse_report(raw, RECORD_ORDER, layout), RECORD_ORDER)
    return replace(updates, report=report_path(path))
