"""Delivery-level quality checks: counts, conflicts, date formats, duplicates and arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.columns import (
    KEY_COLUMNS,
    LINE_KEY,
    REPORT_FIELDS,
    STANDARD_LAYOUT,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
)
from pactsync.functions.dates import (
    date_form,
    to_epoch_hour,
    parse_date,
    parse_month_first_date,
)
from pactsync.operators.bitsets import count_numbers
from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key
from pactsync.operators.sequences import with_neighbours, with_running_aggregates
from pactsync.plans.reports import (
    validate_report_schema,
    clean_report,
    contracts_per_key,
)
from pactsync.sources.tables import CONTRACTS, DELIVERIES, ROWS, read_table, read_tables
from pactsync.workspace import materialize


def count_delivery_runs(
    rows: DataFrame, deliveries: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Compute each delivery's counts as a standalone run and flag whether it is registered."""
    line_counts = count_numbers(rows, ["report_id"], "line_no")
    key_counts = (
        clean_report(rows, ["report_id"]).groupBy("report_id", *KEY_COLUMNS).count()
    )
    run_counts = (
        lookup_join(key_counts, contracts_per_key(contracts), KEY_COLUMNS)
        .groupBy("report_id")
        .agg(
            F.sum("count").alias("rows_clean"), F.sum("contracts").alias("rows_updated")
        )
    )
    return (
        line_counts.join(run_counts, "report_id", "left")
        .join(
            deliveries.selectExpr("report_id", "true AS registered"),
            "report_id",
            "full",
        )
        .selectExpr(
            "report_id",
            "registered IS TRUE AS registered",
            "row_count AS rows_read",
            "rows_clean",
            "row_count - distinct_count AS rows_repeated",
            "rows_updated",
        )
        .fillna(0)
    )


def delivery_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the registered deliveries with the stored report rows."""
    return count_delivery_runs(
        *read_tables(spark, data_dir, ROWS, DELIVERIES, CONTRACTS)
    )


def find_conflicts(rows: DataFrame) -> DataFrame:
    """Return keys with conflicting values within a delivery, and the line that takes precedence."""
    variants = (
        clean_report(rows, LINE_KEY)
        .groupBy("report_id", *KEY_COLUMNS, *VALUE_COLUMNS)
        .agg(
            F.expr("count(DISTINCT line_no) AS lines"),
            F.expr("max(line_no) AS winning_line"),
        )
    )
    aggregates = {"variants": F.count("*"), "line_count": F.sum("lines")}
    return (
        get_latest_per_key(
            variants, ["report_id", *KEY_COLUMNS], ["winning_line"], **aggregates
        )
        .filter("variants > 1")
        .select("report_id", *KEY_COLUMNS, *aggregates, "winning_line", *VALUE_COLUMNS)
    )


def conflicting_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contracts whose final values within a delivery depend only on line order."""
    return find_conflicts(read_table(spark, data_dir, ROWS))


def count_date_formats(rows: DataFrame) -> DataFrame:
    """Count rows by delivery and date format, flagging the format of the first parseable date."""
    raw_date = F.col(STANDARD_LAYOUT.date)
    format_counts = (
        validate_report_schema(rows)
        .withColumn("day", parse_date(raw_date))
        .groupBy(
            "report_id",
            date_form(raw_date, F.col("day")).alias("date_form"),
            (F.isnotnull("day") & raw_date.contains(":")).alias("has_time"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(line_no) FILTER (WHERE day IS NOT NULL) AS first_line"),
        )
    )
    # Each window partition has at most ten rows: one per format, with and without a time.
    is_first = F.col("first_line") == F.min("first_line").over(
        Window.partitionBy("report_id")
    )
    return format_counts.withColumn(
        "like_first", F.coalesce(is_first, F.lit(False))
    ).drop("first_line")


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows that would be lost if the format were inferred from the first date."""
    return count_date_formats(read_table(spark, data_dir, ROWS))


def count_date_order_evidence(rows: DataFrame) -> DataFrame:
    """Count each delivery's day-first-only, month-first-only and ambiguous dates."""
    raw_date = F.col(STANDARD_LAYOUT.date)
    parsed_dates = {
        "day_first": parse_date(raw_date),
        "month_first": parse_month_first_date(raw_date),
    }
    return (
        validate_report_schema(rows)
        .withColumns(parsed_dates)
        .groupBy("report_id")
        .agg(
            F.expr(
                "count_if(day_first IS NOT NULL AND month_first IS NULL) AS day_first_only"
            ),
            F.expr(
                "count_if(day_first IS NULL AND month_first IS NOT NULL) AS month_first_only"
            ),
            F.expr("count_if(day_first != month_first) AS ambiguous"),
        )
        .selectExpr("*", "month_first_only > day_first_only AS suspect")
    )


def detect_month_first_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect deliveries with month-first dates, whose day and month would be silently swapped."""
    return count_date_order_evidence(read_table(spark, data_dir, ROWS))


def fingerprint_deliveries(rows: DataFrame) -> DataFrame:
    """Return one row per delivery with a 192-bit ``fingerprint`` of its content.

    The fingerprint is the XOR of the hashes of the distinct lines, including their line numbers.
    XOR supports partial aggregation, so no task needs a whole delivery and no text is shuffled.
    """
    # xxhash64 skips nulls, so include a null indicator for each field.
    hash_inputs = ["line_no", *REPORT_FIELDS, *map(F.isnull, REPORT_FIELDS)]
    hashes = {
        f"hash_{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in range(3)
    }
    return (
        rows.withColumns(hashes)
        .select("report_id", "received_at", *hashes)
        .distinct()
        .groupBy("report_id")
        .agg(
            F.min("received_at").alias("received_at"),
            F.count("*").alias("line_count"),
            F.struct(*map(F.bit_xor, hashes)).alias("fingerprint"),
        )
    )


def find_duplicate_deliveries(rows: DataFrame) -> DataFrame:
    """Return deliveries that duplicate an earlier one line for line, with the original's ID."""
    fingerprints = materialize(fingerprint_deliveries(rows))
    originals = fingerprints.groupBy("fingerprint").agg(
        F.expr("min_by(report_id, struct(received_at, report_id)) AS original_id")
    )
    return (
        lookup_join(fingerprints, originals, ["fingerprint"], "inner")
        .filter("report_id != original_id")
        .select("report_id", "original_id", "line_count")
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that are exact duplicates of an earlier one."""
    return find_duplicate_deliveries(read_table(spark, data_dir, ROWS))


def find_stale_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return deliveries containing keys for which a newer export had already arrived."""
    arrival_order = ["received_at", "report_id"]
    exports = deliveries.selectExpr(
        "report_id", "exported_at", "exported_at AS newest"
    ).dropna()
    delivery_keys = (
        clean_report(rows, arrival_order)
        .select(*KEY_COLUMNS, *arrival_order)
        .distinct()
    )
    key_exports = lookup_join(delivery_keys, exports, ["report_id"], "inner")
    return (
        with_running_aggregates(
            key_exports,
            KEY_COLUMNS,
            arrival_order,
            to_epoch_hour("received_at"),
            newest=F.max,
        )
        .filter("newest > exported_at")
        .groupBy("report_id", "exported_at")
        .agg(
            F.countDistinct(*KEY_COLUMNS).alias("stale_keys"),
            F.max("newest").alias("newest_overwritten"),
        )
    )


def late_delivery_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving deliveries that would overwrite newer values with stale ones."""
    return find_stale_deliveries(*read_tables(spark, data_dir, ROWS, DELIVERIES))


def compare_deliveries(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the keys each delivery adds, removes or changes since its unit's previous export.

    Each record is emitted twice: as the new side of its own delivery's diff, and as the old side
    of the next delivery's. A single aggregation then pairs the two sides for each key.
    """
    delivery_sequence = with_neighbours(
        deliveries.dropna(subset=["id_unidade", "exported_at"]),
        keys=["id_unidade"],
        order=["exported_at", "report_id"],
        span=to_epoch_hour("exported_at"),
        columns=["report_id"],
    ).selectExpr(
        "report_id", "previous.report_id AS previous_id", "next.report_id AS next_id"
    )
    latest_rows = get_latest_per_key(
        clean_report(rows, LINE_KEY), ["report_id", *KEY_COLUMNS], ["line_no"]
    )
    diff_sides = (
        lookup_join(latest_rows, delivery_sequence, ["report_id"], "inner")
        .withColumn("held", F.struct(*VALUE_COLUMNS))
        .selectExpr(
            *KEY_COLUMNS,
            """stack(2, report_id, previous_id, NULL, held, next_id, report_id, held, NULL)
               AS (report_id, previous_report_id, old, new)""",
        )
        .dropna(subset=["report_id", "previous_report_id"])
    )
    group_columns = ["report_id", *KEY_COLUMNS, "previous_report_id"]
    return (
        diff_sides.groupBy(*group_columns)
        .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
        .filter("NOT old <=> new")
        .selectExpr(
            *group_columns,
            "IF(old IS NULL, 'added', IF(new IS NULL, 'removed', 'changed')) AS change_type",
            f"old.{START_DATE} AS old_date",
            f"new.{START_DATE} AS new_date",
            f"old.{STATUS} AS old_status",
            f"new.{STATUS} AS new_status",
        )
    )


def delivery_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each unit's consecutive full reports to list added, removed and changed contracts."""
    return compare_deliveries(*read_tables(spark, data_dir, ROWS, DELIVERIES))
