"""Leave-one-out prediction of a row's label from its closest peer group.

The caller lists groupings from fine to coarse. Each row uses the finest group with enough other
labelled rows, falling back to all rows. Training is a single aggregation, and a row is left out by
subtracting it from the counts. Each prediction therefore uses only the other rows' labels, and the
result does not depend on a seed, fold or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactsync.operators.joins import lookup_join
from pactsync.operators.merge import get_latest_per_key
from pactsync.workspace import materialize

# Takes (group, label, labelled) rows and adds ``prediction`` and ``support`` columns.
Estimator = Callable[[DataFrame], DataFrame]


def predict_from_peers(
    df: DataFrame,
    label: Column,
    groupings: Sequence[Sequence[Column | str]],
    estimator: Estimator,
    min_support: int,
) -> DataFrame:
    """Return ``(id, label, prediction)``; the prediction is null if no other row has a label."""
    group_hashes = [
        F.xxhash64(F.lit(level), *columns)
        for level, columns in enumerate([*groupings, []])
    ]
    examples = materialize(
        df.select("id", label, F.array(*group_hashes)).toDF("id", "label", "groups")
    )
    # Rows with the same groups and label get the same prediction, so compute it once.
    profile = F.xxhash64("groups", "label").alias("profile")
    memberships = (
        examples.groupBy("groups", "label")
        .agg(F.expr("count(label) AS labelled"))
        .select(profile, "label", "labelled", F.posexplode(F.reverse("groups")))
        .withColumnsRenamed({"pos": "fineness", "col": "group"})
    )
    counts = memberships.groupBy("group", "label").agg(
        F.expr("sum(labelled) AS labelled")
    )
    label_key = F.struct("label").alias("own")
    estimates = estimator(counts).select("group", label_key, "prediction", "support")
    eligible = (
        lookup_join(
            memberships.select("*", label_key), estimates, ["group", "own"], "inner"
        )
        .filter(f"support >= IF(fineness = 0, 1, {min_support})")
        .select("profile", "fineness", "support", "prediction")
    )
    best = get_latest_per_key(
        eligible, ["profile"], ["fineness", "support", "prediction"]
    )
    predictions = lookup_join(examples.select("*", profile), best, ["profile"])
    return predictions.select("id", "label", "prediction")


def commonest(counts: DataFrame) -> DataFrame:
    """Return candidates for the leave-one-out mode: the group's two most frequent labels."""
    frequency_window = Window.partitionBy("group").orderBy(
        F.desc("labelled"), F.desc("label")
    )
    top_labels = (
        counts.withColumn("place", F.row_number().over(frequency_window))
        .filter("place <= 2")
        .selectExpr("group", "label AS prediction", "labelled AS votes")
    )
    return lookup_join(counts, top_labels, ["group"], "inner").selectExpr(
        "*", "votes - IF(label = prediction, 1, 0) AS support"
    )


def median(counts: DataFrame) -> DataFrame:
    """Return the leave-one-out lower median of a low-cardinality label, such as days in a year.

    It is one of the full group's two middle labels, depending on which side the excluded row is on.
    """
    group_window = Window.partitionBy("group")
    ranked = counts.withColumns(
        {
            "total": F.sum("labelled").over(group_window),
            "rank": F.sum("labelled").over(group_window.orderBy("label")),
        }
    )
    median_bounds = ranked.withColumns(
        {
            "lower": F.min(F.expr("IF(rank >= total DIV 2, label, NULL)")).over(
                group_window
            ),
            "upper": F.min(F.expr("IF(rank > total DIV 2, label, NULL)")).over(
                group_window
            ),
        }
    )
    return median_bounds.selectExpr(
        "*",
        "IF(coalesce(label > lower, label IS NULL AND total % 2 = 0), lower, upper) AS prediction",
        "total - IF(label IS NULL, 0, 1) AS support",
    )
