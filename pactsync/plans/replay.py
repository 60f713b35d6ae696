"""Quarantine invalid report lines during a refresh and replay them with additional date formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    KEY_COLUMNS,
    LINE_KEY,
    REPORT_FIELDS,
    STANDARD_LAYOUT,
    START_DATE,
)
from pactsync.functions.dates import parse_date
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import CHANGED, get_latest_per_key
from pactsync.plans.refresh import apply_updates, merge_updates, open_contracts
from pactsync.plans.reports import VALID_ROW_PREDICATE, parse_report
from pactsync.plans.updates import reduce_report, reduce_rows
from pactsync.sinks.snapshots import SnapshotTable, open_table
from pactsync.sources.tables import ROWS, read_table
from pactsync.workspace import materialize, temporary_stages

EXTRA_DATE_FORMATS = ("d/M/yy", "yyyyMMdd")


@dataclass(frozen=True)
class ReplayableRefresh:
    """The contract table and its replay state: quarantined lines and the latest update per key."""

    contracts: SnapshotTable
    quarantine: SnapshotTable
    winners: SnapshotTable

    def refresh(self, rows: DataFrame) -> None:
        """Refresh from all report rows and quarantine distinct invalid lines with raw fields."""
        quarantine_columns = [*ARRIVAL_ORDER, *REPORT_FIELDS]
        invalid_rows = parse_report(rows, quarantine_columns).filter(
            f"NOT {VALID_ROW_PREDICATE}"
        )
        self.quarantine.publish(invalid_rows.select(*quarantine_columns).distinct())
        updates = reduce_rows(rows)
        self.winners.publish(updates.rows)
        apply_updates(self.contracts, updates)

    def replay(self, date_formats: Sequence[str]) -> DataFrame:
        """Reprocess quarantined lines with ``date_formats`` and return each line's outcome.

        A recovered line is applied only if it is newer than the latest update for its key. The
        quarantine is updated last, so a failed replay loses no lines and is safe to retry.
        """
        quarantined = self.quarantine.read()
        start_date = parse_date(F.col(STANDARD_LAYOUT.date), date_formats)
        parsed = materialize(
            parse_report(quarantined, quarantined.columns).withColumn(
                START_DATE, start_date
            )
        )
        recovered = reduce_report(parsed.drop(*REPORT_FIELDS))
        latest = materialize(
            get_latest_per_key(
                self.winners.read().unionByName(recovered.rows),
                KEY_COLUMNS,
                ARRIVAL_ORDER,
            )
        )
        rows_to_apply = recovered.rows.join(
            latest, [*KEY_COLUMNS, *LINE_KEY], "left_semi"
        )
        updates = replace(recovered, reduced=materialize(rows_to_apply))
        outcomes = _classify_outcomes(
            parsed, updates.rows, merge_updates(self.contracts.read(), updates)
        )

        if recovered.rows_clean:
            apply_updates(self.contracts, updates)
            self.winners.publish(latest)
            self.quarantine.publish(
                parsed.filter(f"NOT {VALID_ROW_PREDICATE}").select(*quarantined.columns)
            )
        return outcomes


def _classify_outcomes(
    parsed: DataFrame, rows_to_apply: DataFrame, merged: DataFrame
) -> DataFrame:
    change_counts = merged.groupBy(*KEY_COLUMNS).agg(
        F.count_if(CHANGED).alias("changed")
    )
    outcome_sql = f"""
        CASE
            WHEN NOT {VALID_ROW_PREDICATE} THEN 'rejected'
            WHEN changed IS NULL THEN 'unmatched'
            WHEN wins THEN 'applied'
            ELSE 'superseded'
        END"""
    return (
        lookup_join(parsed, change_counts, KEY_COLUMNS)
        .join(
            rows_to_apply.selectExpr(*LINE_KEY, "true AS wins"), list(LINE_KEY), "left"
        )
        .withColumn("outcome", F.expr(outcome_sql))
        .selectExpr(
            *LINE_KEY,
            f"{START_DATE} AS replay_date",
            "outcome",
            "IF(outcome = 'applied', changed, 0) AS rows_changed",
        )
    )


@temporary_stages()
def replay_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = EXTRA_DATE_FORMATS,
) -> DataFrame:
    """Refresh, replay quarantined lines with extra date formats, and return each line's outcome."""
    job = ReplayableRefresh(
        open_contracts(spark, data_dir, output_dir),
        open_table(spark, output_dir, "quarantined_lines"),
        open_table(spark, output_dir, "winning_lines"),
    )
    job.refresh(read_table(spark, data_dir, ROWS))
    return (
        open_table(spark, output_dir, "replay_outcomes")
        .publish(job.replay(date_formats))
        .read()
    )
