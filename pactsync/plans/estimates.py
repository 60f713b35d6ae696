"""Approximate aggregations: each task shuffles a fixed-size sketch instead of its rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import CONTRACT_CODE, KEY_COLUMNS, START_DATE, CONTRACT_YEAR
from pactsync.functions.dates import truncate_to_month
from pactsync.plans.reports import clean_report, refreshed
from pactsync.sources.tables import CONTRACTS, ROWS, read_table, read_tables

# 2^16 HyperLogLog registers give a standard error of 0.4%.
SKETCH_BITS = 16
PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 10_000
# Minimum fraction of all valid rows for a key to count as a heavy hitter.
HEAVY_HITTER_MIN_SHARE = 0.001
SKETCHES_PER_MERGE = 1_000


def estimate_distinct_keys(rows: DataFrame) -> DataFrame:
    """Count valid rows and estimate distinct keys per month received and overall (``all``)."""
    monthly_sketches = (
        clean_report(rows, ["received_at"])
        .groupBy(truncate_to_month("received_at").alias("month"))
        .agg(
            F.expr("count(*) AS rows_clean"),
            F.hll_sketch_agg(F.xxhash64(*KEY_COLUMNS), SKETCH_BITS).alias("sketch"),
        )
    )
    period_sketches = monthly_sketches.selectExpr(
        "explode(array(left(string(month), 7), 'all')) AS period_name",
        "rows_clean",
        "sketch",
    )
    empty_total = rows.sparkSession.sql("SELECT 'all' AS period_name, 0L AS rows_clean")
    return (
        period_sketches.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("period_name")
        .agg(
            F.expr("sum(rows_clean) AS rows_clean"),
            F.expr("hll_union_agg(sketch) AS sketch"),
        )
        # Union the sketch with itself to make the estimate independent of insertion order.
        .withColumn(
            "approx_keys", F.expr("hll_sketch_estimate(hll_union(sketch, sketch))")
        )
        .drop("sketch")
    )


def approx_distinct_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct contracts were reported in each month and overall."""
    return estimate_distinct_keys(read_table(spark, data_dir, ROWS))


def estimate_delay_quantiles(contracts: DataFrame) -> DataFrame:
    """Estimate percentiles of the days from signing to start for each tender type."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("delay", probabilities, QUANTILE_ACCURACY)
    return (
        contracts.select(
            "modalidade", F.datediff(START_DATE, "data_assinatura").alias("delay")
        )
        .filter("delay IS NOT NULL")
        .groupBy("modalidade")
        .agg(
            F.expr("count(*) AS contracts"),
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("quantiles"),
        )
        .selectExpr("*", "explode(quantiles) AS (percent_point, delay_days)")
        .select("modalidade", "percent_point", "contracts", "delay_days")
    )


def approx_start_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail start delays of the refreshed contracts."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return estimate_delay_quantiles(refreshed(rows, contracts, [START_DATE]))


def find_heavy_keys(
    rows: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find keys with at least ``min_share`` of the valid rows in one pass, shuffling only sketches.

    A frequent-items sketch never undercounts, and at this size overcounts by less than a fifth of
    ``min_share``. No heavy hitter is missed, and any false positives are just below the threshold.
    """
    max_items_tracked = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    # Merge the per-partition sketches in groups first, so that no single task merges them all.
    sketches = (
        clean_report(rows)
        .select(
            F.concat_ws(" ", CONTRACT_YEAR, CONTRACT_CODE).alias("key"),
            F.spark_partition_id().alias("task"),
        )
        .groupBy(F.floor(F.col("task") / SKETCHES_PER_MERGE))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr(f"approx_top_k_accumulate(key, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        sketches.groupBy(F.lit("all"))
        .agg(
            F.expr("sum(row_count) AS total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr("total_rows", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") >= F.floor(F.col("total_rows") * min_share))
        .withColumn("key", F.split("item", " ", 2))
        .selectExpr(
            f"key[1] AS {CONTRACT_CODE}",
            f"bigint(key[0]) AS {CONTRACT_YEAR}",
            "count AS approx_rows",
            "total_rows",
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter contract keys in the reports, with approximate row counts."""
    return find_heavy_keys(read_table(spark, data_dir, ROWS))
