"""Contract change history across reports, which the contract table does not retain.

An observation is the last valid row for a given key and ``received_at`` timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    KEY_COLUMNS,
    LINE_KEY,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
)
from pactsync.functions.dates import to_epoch_hour, truncate_to_month
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key
from pactsync.operators.sequences import number_changes, with_neighbours
from pactsync.plans.reports import clean_report, contracts_per_key
from pactsync.sinks.snapshots import open_table
from pactsync.sources.tables import CONTRACTS, ROWS, read_table, read_tables
from pactsync.workspace import materialize, temporary_stages

SECONDS_PER_DAY = 86_400


def to_observations(clean: DataFrame) -> DataFrame:
    """Deduplicate valid rows, keeping the last for each key and ``received_at``."""
    return get_latest_per_key(clean, [*KEY_COLUMNS, "received_at"], LINE_KEY)


def add_adjacent_observations(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` from each key's ``previous`` and ``next`` observations."""
    return with_neighbours(
        observations,
        KEY_COLUMNS,
        ["received_at"],
        to_epoch_hour("received_at"),
        columns,
    )


def drop_consecutive_duplicates(
    observations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Keep each key's first observation and any that differ from ``previous`` in ``columns``."""
    with_adjacent = add_adjacent_observations(
        observations.select(*KEY_COLUMNS, "received_at", *columns), columns
    )
    return with_adjacent.filter(~F.col("previous").eqNullSafe(F.struct(*columns))).drop(
        "next"
    )


def build_history(rows: DataFrame) -> DataFrame:
    """Build each key's SCD Type 2 history: numbered versions with contiguous validity intervals."""
    observations = to_observations(clean_report(rows, ARRIVAL_ORDER))
    changes = number_changes(
        observations,
        KEY_COLUMNS,
        "received_at",
        to_epoch_hour("received_at"),
        VALUE_COLUMNS,
    )
    return changes.selectExpr(
        *KEY_COLUMNS,
        "number AS version_no",
        *VALUE_COLUMNS,
        "received_at AS valid_from",
        "until AS valid_to",
    )


@temporary_stages()
def contract_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every reported contract's versions to the ``contract_history`` table and return it."""
    history = build_history(read_table(spark, data_dir, ROWS))
    return open_table(spark, output_dir, "contract_history").publish(history).read()


def count_transitions(rows: DataFrame) -> DataFrame:
    """Count transitions for each status pair, with the mean days spent in the previous status."""
    with_status = clean_report(rows, ARRIVAL_ORDER).filter(f"{STATUS} != ''")
    status_changes = drop_consecutive_duplicates(
        to_observations(with_status), [STATUS]
    ).drop("previous")
    # Sum seconds as exact decimals so that the mean does not depend on aggregation order.
    duration_seconds = "CAST(received_at - previous.received_at AS DECIMAL(24, 6))"
    return (
        add_adjacent_observations(status_changes, [STATUS, "received_at"])
        .filter("previous IS NOT NULL")
        .groupBy(
            F.expr(f"previous.{STATUS} AS from_status"),
            F.col(STATUS).alias("to_status"),
        )
        .agg(
            F.expr("count(*) AS transitions"),
            F.countDistinct(*KEY_COLUMNS).alias("key_count"),
            F.expr(
                f"double(sum({duration_seconds})) / count(*) / {SECONDS_PER_DAY} AS mean_days"
            ),
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize contract status transitions and the time spent in the previous status."""
    return count_transitions(read_table(spark, data_dir, ROWS))


def find_revisions(rows: DataFrame) -> DataFrame:
    """Summarize start date revisions per revised key: count, first and last date, largest shift."""
    date_changes = drop_consecutive_duplicates(
        to_observations(clean_report(rows, ARRIVAL_ORDER).drop(STATUS)), [START_DATE]
    )
    return (
        date_changes.filter("previous IS NOT NULL")
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.expr("count(*) AS revisions"),
            F.expr(f"min_by(previous.{START_DATE}, received_at) AS first_date"),
            F.expr(f"max_by({START_DATE}, received_at) AS last_date"),
            F.expr(
                f"max(abs(datediff({START_DATE}, previous.{START_DATE}))) AS largest_shift_days"
            ),
        )
    )


def start_date_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose reported start date changed over time."""
    return find_revisions(read_table(spark, data_dir, ROWS))


def count_month_end_statuses(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count contract rows by status at the end of each month that has reports.

    To avoid rebuilding the table per month, each transition decrements the old status count and
    increments the new one. The cumulative deltas are then added to the stored baseline counts.
    """
    baseline_counts = contracts.groupBy(STATUS).agg(F.expr("count(*) AS gain"))
    deltas = _count_monthly_transitions(rows, contracts).selectExpr(
        "month",
        f"stack(2, new_status, contracts, old_status, -contracts) AS ({STATUS}, gain)",
    )
    all_months = rows.agg(F.collect_set(truncate_to_month("received_at"))).scalar()
    return (
        deltas.groupBy("month", STATUS)
        .agg(F.expr("sum(gain) AS gain"))
        .unionByName(baseline_counts, allowMissingColumns=True)
        .withColumn("all_months", all_months)
        .withColumn("month_start", F.explode("all_months"))
        .filter("month IS NULL OR month <= month_start")
        .groupBy("month_start", STATUS)
        .agg(F.expr("sum(gain) AS contracts"))
        .filter("contracts > 0")
    )


def _count_monthly_transitions(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count the ``contracts`` moving from ``old_status`` to ``new_status`` per key and ``month``.

    Rows sharing a key can differ in status before its first report. After that they share a status.
    """
    changes = materialize(_monthly_status_changes(rows))
    baseline_counts = contracts.groupBy(
        *KEY_COLUMNS, F.col(STATUS).alias("old_status")
    ).agg(F.expr("count(*) AS contracts"))
    first_transitions = lookup_join(
        baseline_counts,
        changes.filter("is_first").drop("old_status"),
        KEY_COLUMNS,
        "inner",
    )
    later_transitions = lookup_join(
        changes.filter("NOT is_first"),
        contracts_per_key(contracts),
        KEY_COLUMNS,
        "inner",
    )
    return first_transitions.unionByName(later_transitions)


def _monthly_status_changes(rows: DataFrame) -> DataFrame:
    """Return each key's month-end status for its first reported month and whenever it changes."""
    valid_rows = clean_report(rows, ARRIVAL_ORDER).withColumn(
        "month", truncate_to_month("received_at")
    )
    # Deduplication leaves one row per key and month, so the month count bounds each window partition.
    month_window = Window.partitionBy(*KEY_COLUMNS).orderBy("month")
    return (
        get_latest_per_key(
            valid_rows.drop(START_DATE), [*KEY_COLUMNS, "month"], ARRIVAL_ORDER
        )
        .select(
            *KEY_COLUMNS,
            "month",
            F.lag(STATUS).over(month_window).alias("old_status"),
            F.col(STATUS).alias("new_status"),
            F.lag("month").over(month_window).isNull().alias("is_first"),
        )
        .filter("is_first OR NOT old_status <=> new_status")
    )


def month_end_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count contracts by status at the end of every reporting month."""
    return count_month_end_statuses(*read_tables(spark, data_dir, ROWS, CONTRACTS))
