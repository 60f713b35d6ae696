"""Tests for column pruning, shuffles and data skew, using a hot key with a third of all rows."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pactsync.operators import sequences
from pactsync.operators.joins import broadcast_if_small, might_contain
from pactsync.operators.merge import get_latest_per_key, update_matched
from pactsync.operators.sequences import (
    number_changes,
    with_neighbours,
    with_running_aggregates,
)
from pactsync.operators.similarity import one_edit_join
from pactsync.plans.history import build_history
from pactsync.plans.summaries import monthly_contract_starts
from pactsync.sources.tables import ROWS, read_table
from tests.support import configured, executed_plan

ROW_COUNT = 90_000
# These settings make Spark plan a small table the way it would normally plan a very large one.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
}


@pytest.fixture
def skewed(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(ROW_COUNT, numPartitions=12).selectExpr(
            "id", "IF(id % 3 = 0, -1, id DIV 10) AS key", "md5(string(id)) AS value"
        )


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_job_prunes_unused_columns(spark, small_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = executed_plan(monthly_contract_starts(spark, small_dir))
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", schemas)) == {
        *("received_at", "report_id", "line_no", "cod_cotc", "ano_cotc", "dt_inic_vig"),
        *("cod_contrato", "ano_contrato", "inicio_vigencia", "valor"),
    }


def test_latest_per_key_uses_partial_aggregation_and_one_shuffle(skewed):
    plan = executed_plan(get_latest_per_key(skewed, ["key"], ["id"]))
    assert re.findall("Exchange|partial_max", plan) == ["Exchange", "partial_max"]


def test_merge_splits_hot_target_key_across_partitions(skewed):
    updates = get_latest_per_key(skewed, ["key"], ["id"])
    assert (
        max_partition_share(update_matched(skewed, updates, ["key"], ["value"])) < 0.1
    )
    assert (
        max_partition_share(
            skewed.join(updates.toDF("key", "last", "new"), "key", "left")
        )
        > 1 / 3
    )


def test_sequence_operators_split_hot_key_across_partitions(skewed):
    bucket = F.expr("id DIV 300")
    assert (
        max_partition_share(with_neighbours(skewed, ["key"], ["id"], bucket, ["id"]))
        < 0.1
    )
    assert (
        max_partition_share(
            with_running_aggregates(skewed, ["key"], ["id"], bucket, value=F.max)
        )
        < 0.1
    )
    assert (
        max_partition_share(number_changes(skewed, ["key"], "id", bucket, ["value"]))
        < 0.1
    )


def test_build_history_uses_at_most_four_exchanges(spark, small_dir, monkeypatch):
    plans = []

    def materialize_spy(df, original_materialize=sequences.materialize):
        plans.append(executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(sequences, "materialize", materialize_spy)
    plans.append(executed_plan(build_history(read_table(spark, small_dir, ROWS))))
    assert "".join(plans).count("Exchange") <= 4


@pytest.mark.parametrize("max_rows, is_broadcast", [(5, True), (4, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, skewed, max_rows, is_broadcast
):
    joined = skewed.join(broadcast_if_small(spark.range(5), max_rows), "id")
    assert ("BroadcastHashJoin" in executed_plan(joined)) == is_broadcast


def test_one_edit_join_shuffles_hashed_keys_without_text_or_broadcast(spark):
    left, right = (
        spark.range(50).selectExpr("1 AS key", f"hex(id) AS {name}") for name in "ab"
    )
    plan = re.sub(
        r"#\d+L?", "", executed_plan(one_edit_join(left, right, ["key"], "a", "b"))
    )
    assert "SortMergeJoin [_gap]" in plan
    shuffled_columns = re.findall(
        r"hashpartitioning\(_gap.*\n.* Project \[(\w+), xxhash64.* AS _gap]", plan
    )
    assert shuffled_columns == ["_left", "_right"]


@pytest.mark.parametrize(("n_longs", "most_others"), [(1 << 20, 300), (2, 9000)])
def test_bitmap_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, n_longs, most_others
):
    monkeypatch.setattr("pactsync.operators.joins._MAX_BITMAP_LONGS", n_longs)
    df = spark.range(-5000, 5000)
    candidate_ids = {
        row.id
        for row in df.filter(might_contain(df.filter("id % 10 = 0"), "id")).collect()
    }
    assert candidate_ids >= set(range(-5000, 5000, 10))
    assert len(candidate_ids) <= 1000 + most_others
    assert df.filter(might_contain(df.limit(0), "id")).isEmpty()
