"""Route streamed report rows to clean and quarantine tables, and compute daily row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import (
    CONTRACT_CODE,
    KEY_COLUMNS,
    KEY_DDL,
    LINE_KEY,
    REPORT_FIELDS,
    VALUE_COLUMNS,
    VALUES_DDL,
)
from pactsync.operators.bitsets import drop_members, merge_masks, to_masks
from pactsync.operators.joins import lookup_join
from pactsync.plans.reports import (
    VALID_ROW_PREDICATE,
    contracts_per_key,
    parse_report,
    nullify_invalid_keys,
)
from pactsync.sources.tables import CONTRACTS, ROWS, read_table, stream_table
from pactsync.streaming.job import StreamJob
from pactsync.streaming.tables import BatchTable, create_static_table
from pactsync.workspace import materialize

_COUNTS = ("rows_read", "rows_clean", "rows_matched")


class LineRouter(StreamJob):
    """Write each line exactly once, to ``clean`` if it is valid and to ``quarantine`` otherwise.

    Duplicates can arrive arbitrarily late, so written lines are tracked in a bitset, one bit each.
    Spark's ``dropDuplicates`` would keep a state entry per line and send all its duplicates to one
    task.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        parsed_ddl = f"report_id BIGINT, line_no BIGINT, {KEY_DDL}, {VALUES_DDL}"
        raw_ddl = ", ".join(f"{name} STRING" for name in REPORT_FIELDS)
        self.clean = BatchTable(self, "clean", parsed_ddl)
        self.quarantine = BatchTable(self, "quarantine", f"{parsed_ddl}, {raw_ddl}")
        self._delivered = BatchTable(
            self,
            "delivered_lines",
            "report_id BIGINT, block BIGINT, mask BIGINT",
            combine=lambda masks: merge_masks(masks, ["report_id"]),
            divide_by=["report_id"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Keep raw text only for rejected lines, to reduce shuffle size.
        raw = {
            name: F.expr(f"IF({VALID_ROW_PREDICATE}, NULL, {name})")
            for name in REPORT_FIELDS
        }
        return parse_report(stream, [*LINE_KEY, *REPORT_FIELDS]).withColumns(raw)

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch.distinct())
        delivered_masks = self._delivered.read(among=lines)
        new_lines = drop_members(lines, delivered_masks, ["report_id"], "line_no")
        self.clean.add(
            new_lines.filter(VALID_ROW_PREDICATE).drop(*REPORT_FIELDS), batch_id
        )
        self.quarantine.add(new_lines.filter(f"NOT {VALID_ROW_PREDICATE}"), batch_id)
        # Update deduplication state last, so retrying a partial batch yields the same new lines.
        self._delivered.add(to_masks(lines, ["report_id"], "line_no"), batch_id)

    def result(self) -> DataFrame:
        clean, rejected = (
            table.read().select(
                *LINE_KEY,
                F.lit(name).alias("destination"),
                *KEY_COLUMNS,
                *VALUE_COLUMNS,
            )
            for name, table in (("clean", self.clean), ("quarantine", self.quarantine))
        )
        return clean.union(rejected)


def stream_clean_rows_once(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the report rows into clean and quarantine tables, and return their union."""
    return LineRouter(spark, output_dir).catch_up(stream_table(spark, data_dir, ROWS))


class DailyIntake(StreamJob):
    """Maintain counts of total, valid and contract-matched rows per received date.

    Rows are pre-aggregated by day and key before the contract join. A join in the streaming query
    would have to run before the aggregation, and would send all rows of a hot key to one task.
    """

    def __init__(self, contracts: DataFrame, folder: str | None = None):
        super().__init__(contracts.sparkSession, folder)
        self._stored_keys = create_static_table(
            self, "contract_keys", contracts_per_key(contracts), KEY_COLUMNS
        )
        schema = "received_on DATE, " + ", ".join(f"{name} BIGINT" for name in _COUNTS)
        self._days = BatchTable(self, "daily_intake", schema, combine=self._add_up)

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = nullify_invalid_keys(parse_report(stream, ["received_at"]))
        return parsed.selectExpr(
            "CAST(received_at AS DATE) AS received_on", *KEY_COLUMNS
        )

    def commit(self, batch: DataFrame, batch_id: int) -> None:
        per_key = materialize(
            batch.groupBy(*batch.columns).agg(F.expr("count(*) AS rows_read"))
        )
        counts = lookup_join(
            per_key, self._stored_keys.read(among=per_key), KEY_COLUMNS
        ).selectExpr(
            "received_on",
            "rows_read",
            f"IF({CONTRACT_CODE} IS NULL, 0, rows_read) AS rows_clean",
            "IF(contracts IS NULL, 0, rows_read) AS rows_matched",
        )
        self._days.add(self._add_up(counts), batch_id)

    def result(self) -> DataFrame:
        return self._days.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("received_on").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )


def stream_daily_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the report rows into a table of daily counts, and return it."""
    job = DailyIntake(read_table(spark, data_dir, CONTRACTS), output_dir)
    return job.catch_up(stream_table(spark, data_dir, ROWS))
