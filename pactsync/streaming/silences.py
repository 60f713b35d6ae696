"""Inactivity alerts for contracts that stop appearing in the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import KEY_COLUMNS, KEY_DDL
from pactsync.functions.dates import truncate_to_month
from pactsync.plans.reports import parse_report, nullify_invalid_keys
from pactsync.sources.tables import ROWS, stream_table
from pactsync.streaming.job import StreamJob
from pactsync.streaming.tables import BatchTable, KeyedTable
from pactsync.workspace import materialize

# Longer than any month, so aggregating activity by month cannot hide an inactivity gap.
INACTIVITY_THRESHOLD = "INTERVAL 1080 HOURS"


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate to the first-seen and last-seen timestamps per key and month."""
    return sightings.groupBy(*KEY_COLUMNS, "month").agg(
        F.expr("min(first_seen_at) AS first_seen_at"),
        F.expr("max(last_seen_at) AS last_seen_at"),
    )


def find_inactivity_gaps(sightings: DataFrame, now: Column) -> DataFrame:
    """Find each key's gaps longer than `INACTIVITY_THRESHOLD`, including those open at ``now``."""
    # Each key has one row per month, which bounds the window partition size.
    by_month = Window.partitionBy(*KEY_COLUMNS).orderBy("month")
    gaps = sightings.select(
        *KEY_COLUMNS,
        "last_seen_at",
        F.lead("first_seen_at").over(by_month).alias("resumed_at"),
    )
    return gaps.filter(
        F.coalesce("resumed_at", now) > F.expr(f"last_seen_at + {INACTIVITY_THRESHOLD}")
    )


class InactivityAlerts(StreamJob):
    """Maintain one alert per inactivity gap, based on event time rather than processing time.

    The current time is the maximum ``received_at`` so far. Each batch recomputes its own keys,
    whose gaps it may close or split, and the keys that cross the threshold as event time advances.
    The latter are looked up in an index by day.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self._sightings = BatchTable(
            self,
            "sightings",
            f"{KEY_DDL}, month DATE, first_seen_at TIMESTAMP_NTZ, last_seen_at TIMESTAMP_NTZ",
            combine=merge_sightings,
            divide_by=KEY_COLUMNS,
        )
        self._by_day = BatchTable(
            self,
            "by_day",
            f"day DATE, {KEY_DDL}, last_seen_at TIMESTAMP_NTZ",
            divide_by=["day"],
        )
        self._alerts = KeyedTable(
            self,
            "silences",
            f"{KEY_DDL}, last_seen_at TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ",
            keys=[*KEY_COLUMNS, "last_seen_at"],
            divide_by=KEY_COLUMNS,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep invalid rows under a null key, because they also advance event time.
        return nullify_invalid_keys(parse_report(stream, ["received_at"])).select(
            *KEY_COLUMNS,
            truncate_to_month("received_at").alias("month"),
            F.col("received_at").alias("first_seen_at"),
            F.col("received_at").alias("last_seen_at"),
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        self._sightings.add(merge_sightings(batch), batch_id)
        incoming = self._sightings.read_last_batch()
        index_rows = incoming.selectExpr(
            "date(last_seen_at) AS day", *KEY_COLUMNS, "last_seen_at"
        )
        self._by_day.add(index_rows, batch_id)
        prev_time = F.lit(self._alerts.notes().get("clock")).cast("timestamp_ntz")
        max_time = incoming.select(
            F.greatest(F.max("last_seen_at"), prev_time).cast("string")
        ).first()[0]
        now = F.lit(max_time).cast("timestamp_ntz")

        cutoffs = [
            event_time - F.expr(INACTIVITY_THRESHOLD) for event_time in (prev_time, now)
        ]
        expiring_days = F.explode(
            F.sequence(*(cutoff.cast("date") for cutoff in cutoffs))
        )
        expiring = self._by_day.read(
            F.col("last_seen_at").between(*cutoffs),
            among=self.spark.range(1, numPartitions=1).select(
                expiring_days.alias("day")
            ),
        )
        affected_keys = materialize(
            incoming.select(*KEY_COLUMNS)
            .union(expiring.select(*KEY_COLUMNS))
            .distinct()
        )
        self._alerts.replace(
            old=self._alerts.read(among=affected_keys),
            new=find_inactivity_gaps(self._sightings.read(among=affected_keys), now),
            batch_id=batch_id,
            clock=max_time,
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


def stream_silent_contracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the report rows into a table of alerts for inactivity over 45 days, and return it."""
    return InactivityAlerts(spark, output_dir).catch_up(
        stream_table(spark, data_dir, ROWS)
    )
