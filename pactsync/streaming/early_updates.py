"""Buffer report rows that arrive shortly before their contract is created."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    KEY_COLUMNS,
    KEY_DDL,
    VALUE_COLUMNS,
    VALUES_DDL,
)
from pactsync.functions.dates import to_epoch_hour
from pactsync.operators.joins import lookup_join
from pactsync.operators.sequences import with_running_aggregates
from pactsync.plans.reports import clean_report
from pactsync.sources.tables import CONTRACTS, ROWS, stream_table
from pactsync.streaming.job import StreamJob
from pactsync.streaming.tables import BatchTable, KeyedTable, time_range

RETENTION_HOURS = 30 * 24
RETENTION_INTERVAL = f"INTERVAL {RETENTION_HOURS} HOURS"


def held_updates(lines: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate each contract row's lines received within `RETENTION_INTERVAL` before its creation.

    A key may have many lines and many contracts. To avoid a many-to-many join, a running count of
    lines is computed per key and looked up at both bounds of each retention window.
    """
    creations = contracts.select(*KEY_COLUMNS, "criado_em").distinct()
    # Buffered lines = running count at creation minus running count at the start of the window.
    window_bounds = creations.selectExpr(
        "*",
        f"stack(2, criado_em, 1, criado_em - {RETENTION_INTERVAL}, -1) AS (moment, sign)",
    )
    # A window spans only the time buckets of its two bounds, so skip lines in other buckets.
    buckets = window_bounds.select(*KEY_COLUMNS, _time_bucket("moment")).distinct()
    arrivals = (
        lookup_join(
            lines.select("*", _time_bucket("received_at")),
            buckets,
            buckets.columns,
            "left_semi",
        )
        .groupBy(*KEY_COLUMNS, F.col("received_at").alias("moment"))
        .agg(
            F.expr("count(DISTINCT report_id, line_no) AS lines"),
            F.max(F.struct(*ARRIVAL_ORDER, *VALUE_COLUMNS)).alias("last"),
        )
    )
    timeline = arrivals.unionByName(window_bounds, allowMissingColumns=True)
    running_totals = with_running_aggregates(
        timeline.withColumn("is_arrival", F.isnull("sign")),
        keys=KEY_COLUMNS,
        order=["moment", "is_arrival"],
        span=to_epoch_hour("moment"),
        lines=F.sum,
        last=F.max,
    )
    buffered = (
        running_totals.filter("NOT is_arrival")
        .groupBy(*KEY_COLUMNS, "criado_em")
        .agg(F.expr("sum(sign * lines) AS held_lines"), F.expr("max(last) AS last"))
        .filter("held_lines > 0")
    )
    return lookup_join(
        contracts, buffered, [*KEY_COLUMNS, "criado_em"], "inner"
    ).select(
        "id",
        "held_lines",
        *(f"last.{name}" for name in (*VALUE_COLUMNS, "received_at")),
    )


def _time_bucket(time_column: str) -> Column:
    return F.floor(to_epoch_hour(time_column) / RETENTION_HOURS).alias("period")


def merge_streams(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Union report rows and contract creations into one stream; only creations have an ``id``."""
    lines = clean_report(rows, ARRIVAL_ORDER).withColumnRenamed("received_at", "moment")
    creations = contracts.filter("criado_em IS NOT NULL").selectExpr(
        "id", *KEY_COLUMNS, "criado_em AS moment"
    )
    return lines.unionByName(creations, allowMissingColumns=True)


class EarlyUpdates(StreamJob):
    """Maintain `held_updates` over the events from `merge_streams`, regardless of arrival order.

    Without a watermark, Spark's stream-stream join would keep every row of a hot key in one state
    partition indefinitely. Events are stored in a table instead, and each batch recomputes only
    its own keys, within the retention interval around its time range.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._events = BatchTable(
            self,
            "events",
            f"{KEY_DDL}, moment TIMESTAMP_NTZ, id BIGINT, report_id BIGINT, line_no BIGINT, "
            + VALUES_DDL,
            divide_by=KEY_COLUMNS,
        )
        self._held = KeyedTable(
            self,
            "held_updates",
            f"id BIGINT, held_lines BIGINT, {VALUES_DDL}, received_at TIMESTAMP_NTZ",
            keys=["id"],
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._events.add(batch, batch_id)
        incoming = self._events.read_last_batch()
        earliest, latest = time_range(incoming, "moment")
        retention = F.expr(RETENTION_INTERVAL)
        event_time = F.col("moment")
        in_range = event_time.between(earliest - retention, latest + retention)
        events = self._events.read(in_range, among=incoming)

        creations = events.filter(F.isnotnull("id") & (event_time >= earliest))
        lines = (
            events.filter("id IS NULL")
            .drop("id")
            .withColumnRenamed("moment", "received_at")
        )
        contracts = creations.selectExpr("id", *KEY_COLUMNS, "moment AS criado_em")
        self._held.upsert(held_updates(lines, contracts), batch_id)

    def result(self) -> DataFrame:
        return self._held.read()


def stream_hold_early_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream report rows and contract creations into a table of buffered updates, and return it."""
    rows, contracts = (
        stream_table(spark, data_dir, name) for name in (ROWS, CONTRACTS)
    )
    return EarlyUpdates(spark, output_dir).catch_up(merge_streams(rows, contracts))
