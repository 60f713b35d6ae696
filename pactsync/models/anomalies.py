"""Flag deliveries that are outliers for their unit, before they are applied.

Size, reject rate and status distribution are each scored in standard deviations from a baseline.
Size and rate baselines are medians, so broken deliveries cannot mask themselves by skewing the
baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import CONTRACT_CODE, KEY_COLUMNS, LINE_KEY, STATUS
from pactsync.operators.joins import lookup_join
from pactsync.plans.reports import parse_report, nullify_invalid_keys
from pactsync.sources.tables import DELIVERIES, ROWS, read_tables
from pactsync.workspace import materialize

MAX_SCORE = 4.0
MIN_DELIVERIES_PER_UNIT = 4
# Expected variation beyond sampling error in log size, arcsine-transformed reject rate, and the
# Hellinger distance between status distributions.
SIZE_NOISE = 0.15
REJECT_NOISE = 0.05
MIX_NOISE = 0.08


def score_deliveries(
    rows: DataFrame, deliveries: DataFrame, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return metrics, baselines and anomaly ``reasons`` for each stored or registered delivery.

    The reasons are ``empty``, ``size``, ``reject_rate`` and ``status_mix``. A delivery whose unit
    is unknown or has too few deliveries is compared with all deliveries and is not scored on size.
    """
    status_counts = materialize(_count_by_status(rows))
    metrics = materialize(_compute_delivery_metrics(status_counts, deliveries))
    scored = (
        _with_peer_baselines(metrics)
        .join(_compute_status_drift(status_counts, metrics), "report_id", "left")
        .selectExpr(
            "*",
            f"""abs(ln((line_count + 1) / (usual_lines + 1))) / greatest(
                    size_spread, 1 / sqrt(usual_lines + 1), {SIZE_NOISE}) AS size_score""",
            f"""2 * (asin(sqrt(reject_rate)) - asin(sqrt(usual_reject_rate)))
                    / hypot(try_divide(1, sqrt(line_count)), {REJECT_NOISE}) AS reject_score""",
            f"status_shift / hypot(chance_shift, {MIX_NOISE}) AS mix_score",
        )
    )
    reasons = F.concat_ws(
        ",",
        F.when(F.col("line_count") == 0, "empty").when(
            F.col("size_score") > max_score, "size"
        ),
        F.when(F.col("reject_score") > max_score, "reject_rate"),
        F.when(F.col("mix_score") > max_score, "status_mix"),
    )
    return scored.select(
        "report_id",
        "id_unidade",
        "line_count",
        "usual_lines",
        "reject_rate",
        "usual_reject_rate",
        "status_shift",
        F.expr("round(greatest(size_score, reject_score, mix_score, 0), 3) AS score"),
        reasons.alias("reasons"),
        (reasons != "").alias("unusual"),
    )


def flag_unusual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery against its unit's baseline size, reject rate and status distribution."""
    return score_deliveries(*read_tables(spark, data_dir, ROWS, DELIVERIES))


def _count_by_status(rows: DataFrame) -> DataFrame:
    """Count distinct lines, rejected lines and keys per delivery and status. Hot keys count once."""
    return (
        nullify_invalid_keys(parse_report(rows, LINE_KEY))
        .fillna({STATUS: ""})
        .groupBy("report_id", STATUS, *KEY_COLUMNS)
        .agg(F.expr("count(DISTINCT line_no) AS lines"))
        .groupBy("report_id", STATUS)
        .agg(
            F.expr("sum(lines) AS lines"),
            F.expr(f"sum(IF({CONTRACT_CODE} IS NULL, lines, 0)) AS rejected"),
            F.count(CONTRACT_CODE).alias("keys"),
        )
    )


def _compute_delivery_metrics(
    status_counts: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return metrics per delivery. ``peers`` is its comparison group: a unit ID or ``all``."""
    delivery_units = deliveries.select("report_id", "id_unidade")
    eligible_units = (
        delivery_units.groupBy("id_unidade")
        .count()
        .filter(F.col("count") >= MIN_DELIVERIES_PER_UNIT)
    )
    totals = status_counts.groupBy("report_id").agg(
        F.expr("sum(lines) AS line_count"),
        F.expr("sum(rejected) / sum(lines) AS reject_rate"),
    )
    return lookup_join(
        totals.join(delivery_units, "report_id", "full"), eligible_units, ["id_unidade"]
    ).selectExpr(
        "report_id",
        "id_unidade",
        "coalesce(line_count, 0) AS line_count",
        "reject_rate",
        "IF(count IS NULL, 'all', string(id_unidade)) AS peers",
    )


def _explode_peer_groups(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "peers", F.expr("explode(array_distinct(array(peers, 'all')))")
    )


def _with_peer_baselines(metrics: DataFrame) -> DataFrame:
    """Add the peer group's median size, median reject rate and log-size spread."""
    baselines = (
        _explode_peer_groups(metrics.filter("line_count > 0"))
        .groupBy("peers")
        .agg(
            F.expr(
                "percentile_approx(line_count, array(0.25, 0.5, 0.75)) AS quartiles"
            ),
            F.expr("percentile_approx(reject_rate, 0.5) AS usual_reject_rate"),
        )
        .selectExpr(
            "peers",
            "usual_reject_rate",
            "IF(peers = 'all', NULL, quartiles[1]) AS usual_lines",
            # The interquartile range of a normal distribution is 1.349 standard deviations.
            "ln(quartiles[2] / quartiles[0]) / 1.349 AS size_spread",
        )
    )
    return lookup_join(metrics, baselines, ["peers"])


def _compute_status_drift(status_counts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute each delivery's Hellinger distance from its peers' statuses, and the sampling noise."""
    peer_counts = lookup_join(
        status_counts.filter("keys > 0"),
        metrics.select("report_id", "peers"),
        ["report_id"],
    )
    pooled = (
        _explode_peer_groups(peer_counts)
        .groupBy("peers", STATUS)
        .agg(F.expr("sum(keys) AS pooled"))
    )
    totals = pooled.groupBy("peers").agg(F.expr("sum(pooled) AS all_keys"))
    overlaps = (
        lookup_join(peer_counts, pooled, ["peers", STATUS])
        .groupBy("report_id", "peers")
        .agg(
            F.expr("sum(sqrt(keys) * sqrt(pooled - keys)) AS overlap"),
            F.expr("sum(keys) AS keys"),
        )
    )
    return (
        lookup_join(overlaps, totals, ["peers"])
        .filter("all_keys > keys")
        .selectExpr(
            "report_id",
            """round(sqrt(greatest(1 - overlap / sqrt(keys) / sqrt(all_keys - keys), 0)), 6)
               AS status_shift""",
            "sqrt(0.25 / keys) AS chance_shift",
        )
    )
