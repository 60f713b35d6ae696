"""Sync a contract table from messy delimited reports using Spark."""

from pactsync.columns import Layout
from pactsync.plans.refresh import apply_updates
from pactsync.plans.reports import clean_report, refreshed
from pactsync.plans.updates import reduce_download, reduce_rows
from pactsync.sinks.snapshots import SnapshotTable, read_snapshot, write_snapshot
from pactsync.sources.download import read_report

__version__ = "0.1.0"

__all__ = [
    "Layout",
    "SnapshotTable",
    "apply_updates",
    "clean_report",
    "read_report",
    "read_snapshot",
    "reduce_download",
    "reduce_rows",
    "refreshed",
    "write_snapshot",
]
