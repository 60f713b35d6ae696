"""Status and delay predictions: held-out accuracy and no leakage of a row's own label."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pactsync.models import peers, predictions
from pactsync.sources.tables import CONTRACTS, read_table
from tests.support import to_multiset, make_contract, make_df, query_steps

pytestmark = pytest.mark.usefixtures("scalable_plans")


def commonest_by_hand(labels):
    count, label = max((count, label) for label, count in Counter(labels).items())
    return label, count


def median_by_hand(labels):
    return statistics.median_low(labels), len(labels)


@pytest.mark.parametrize(
    "estimator, by_hand",
    [(peers.commonest, commonest_by_hand), (peers.median, median_by_hand)],
)
def test_peer_predictions_match_leave_one_out_reference(spark, estimator, by_hand):
    rng = random.Random(0)
    choices = ["aaabbc", [*range(9), None], [1, 2, 3, None]]
    rows = [(row_id, *map(rng.choice, choices)) for row_id in range(150)]
    rows += [(150, "alone", 0, 7), (151, None, None, None)]

    def predict(row):
        training_rows = [
            other for other in rows if other is not row and other[3] is not None
        ]
        for depth, min_support in [(3, 3), (2, 3), (1, 1)]:
            labels = [
                other[3] for other in training_rows if other[1:depth] == row[1:depth]
            ]
            if labels and by_hand(labels)[1] >= min_support:
                return by_hand(labels)[0]

    df = spark.createDataFrame(rows, "id BIGINT, kind STRING, size INT, value INT")
    result = peers.predict_from_peers(
        df, F.col("value"), [["kind", "size"], ["kind"]], estimator, 3
    )
    assert to_multiset(result) == to_multiset(
        (row[0], row[3], predict(row)) for row in rows
    )


def test_status_predictions_beat_majority_class_baseline(spark, medium_dir):
    rows = predictions.predict_contract_status(spark, medium_dir).dropna().collect()
    baseline_correct = max(Counter(row["known_status"] for row in rows).values())
    model_correct = sum(row["known_status"] == row["predicted_status"] for row in rows)
    assert model_correct - baseline_correct > 0.4 * len(rows)


def test_delay_predictions_beat_median_baseline(spark, medium_dir):
    rows = predictions.predict_start_delay(spark, medium_dir).dropna().collect()
    median = statistics.median(known for _, known, _ in rows)
    total_abs_error = sum(abs(known - predicted) for _, known, predicted in rows)
    assert total_abs_error < 0.5 * sum(abs(known - median) for _, known, _ in rows)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_all_edge_case_rows_get_a_prediction(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    statuses = predictions.predict_contract_status(spark, data_dir).collect()
    known_statuses = query_steps(
        "SELECT id, nullif(cod_situ, '') FROM refreshed", data_dir
    )
    assert to_multiset(row[:2] for row in statuses) == to_multiset(known_statuses)
    assert {row[2] for row in statuses} <= {
        status for _, status in known_statuses if status
    }

    delays = predictions.predict_start_delay(spark, data_dir).collect()
    sql = """
        SELECT id, if(days BETWEEN 0 AND 365, days, NULL)
        FROM (SELECT *, inicio_vigencia - data_assinatura AS days FROM refreshed)
        WHERE data_assinatura IS NOT NULL
    """
    assert to_multiset(row[:2] for row in delays) == to_multiset(
        query_steps(sql, data_dir)
    )
    assert all(0 <= row[2] <= 365 for row in delays)


def test_only_known_status_does_not_leak_into_its_own_prediction(spark):
    contracts = make_df(
        spark, CONTRACTS, [make_contract(1, "A"), make_contract(2, "B", cod_situ="")]
    )
    assert to_multiset(predictions.suggest_statuses(contracts)) == to_multiset(
        [(1, "OLD", None), (2, None, "OLD")]
    )


def test_predictions_do_not_depend_on_partitioning(spark, small_dir):
    contracts = read_table(spark, small_dir, CONTRACTS)
    for predict in (predictions.suggest_statuses, predictions.suggest_delays):
        assert to_multiset(predict(contracts)) == to_multiset(
            predict(contracts.repartition(5))
        )
