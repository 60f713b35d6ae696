"""Tests that sketch estimates and the review sample stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pactsync.crosscheck import load_reference_queries
from pactsync.plans import estimates, impact
from tests.support import to_multiset, query_steps, run_sql

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def generate_report_rows(spark, num_rows, code_expr):
    return spark.range(num_rows, numPartitions=6).selectExpr(
        f"string({code_expr}) AS cod_cotc",
        "'2024' AS ano_cotc",
        "'01/05/2024' AS dt_inic_vig",
        "make_timestamp_ntz(2025, int(id % 2) + 1, 1, 0, 0, 0) AS received_at",
    )


def test_monthly_and_overall_distinct_estimates_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT (cod_contrato, ano_contrato))
        FROM (SELECT *, strftime(received_at, '%Y-%m') AS month FROM clean) GROUP BY ROLLUP (month)
    """
    expected = [
        (period, row_count, pytest.approx(key_count, rel=0.02, abs=1))
        for period, row_count, key_count in sorted(query_steps(sql, data_dir))
    ]
    assert (
        sorted(
            to_multiset(estimates.approx_distinct_contracts(spark, data_dir)).elements()
        )
        == expected
    )


def test_distinct_estimate_ignores_duplicates_and_row_order(spark):
    rows_df = generate_report_rows(spark, 60_000, "id DIV 2")
    baseline, with_duplicates = (
        dict(
            estimates.estimate_distinct_keys(df)
            .select("period_name", "approx_keys")
            .collect()
        )
        for df in (rows_df, rows_df.union(rows_df).repartition(1))
    )
    assert baseline == with_duplicates
    assert baseline == pytest.approx(
        dict.fromkeys(["2025-01", "2025-02", "all"], 30_000), rel=0.02
    )


def test_quantiles_are_observed_delays_within_rank_error(spark, data_dir):
    sql = """
        SELECT modalidade, list(delay ORDER BY delay)
        FROM (SELECT *, inicio_vigencia - data_assinatura AS delay FROM refreshed)
        WHERE delay IS NOT NULL GROUP BY modalidade
    """
    delays = dict(query_steps(sql, data_dir))
    quantiles = estimates.approx_start_delay_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in quantiles) == to_multiset(
        (modality, pct, len(days))
        for modality, days in delays.items()
        for pct in (50, 90, 99)
    )
    for modality, pct, count, delay in quantiles:
        ranks = [
            rank for rank, days in enumerate(delays[modality], start=1) if days == delay
        ]
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= count / 1000 + 1


def assert_heavy_keys(heavy_keys, exact_counts):
    total = sum(exact_counts.values())
    estimated = {(code, year): count for code, year, count, _ in heavy_keys}
    assert {row["total_rows"] for row in heavy_keys} <= {total}
    assert {key for key, count in exact_counts.items() if count >= total / 1000} <= set(
        estimated
    )
    for key, count in estimated.items():
        assert (
            total / 2000
            <= exact_counts[key]
            <= count
            <= exact_counts[key] + total / 5000
        )


def test_finds_all_heavy_keys(spark, data_dir):
    sql = "SELECT cod_contrato, ano_contrato, count(*) FROM clean GROUP BY ALL"
    exact_counts = {
        (code, year): count for code, year, count in query_steps(sql, data_dir)
    }
    assert_heavy_keys(
        estimates.approx_heavy_keys(spark, data_dir).collect(), exact_counts
    )


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(estimates, "SKETCHES_PER_MERGE", 2)
    code_expr = "CASE WHEN id % 1000 = 1 THEN 'just heavy' WHEN id % 3 = 0 THEN 'hot' ELSE hex(id) END"
    rows_df = generate_report_rows(spark, 300_000, code_expr)
    exact_counts = Counter(
        (code, 2024) for code in rows_df.toArrow()["cod_cotc"].to_pylist()
    )
    assert_heavy_keys(estimates.find_heavy_keys(rows_df).collect(), exact_counts)


def test_samples_up_to_twenty_pending_changes_per_year(spark, data_dir):
    year_by_id = dict(
        query_steps("SELECT id, ano_contrato FROM tb_contratos", data_dir)
    )
    changes_by_year = defaultdict(set)
    for change in run_sql(
        load_reference_queries()["preview_refresh_changes"], data_dir
    )[1]:
        changes_by_year[year_by_id[change[0]]].add(change[:5])

    sample = impact.sample_updates_for_review(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in sample) == to_multiset(
        (year, draw_no + 1, len(pending))
        for year, pending in changes_by_year.items()
        for draw_no in range(min(20, len(pending)))
    )
    assert all(row[3:] in changes_by_year[row[0]] for row in sample)
    assert len({row["id"] for row in sample}) == len(sample)


def test_sample_is_uniform_and_deterministic_per_seed(spark):
    value_exprs = (f"0 AS {name}" for name in impact.CHANGE_COLUMNS[1:])
    changes_df = spark.range(40_000).selectExpr(
        "id DIV 40 AS ano_contrato", "id", *value_exprs
    )
    sample_df = impact.sample_changes(changes_df)
    assert to_multiset(sample_df) == to_multiset(
        impact.sample_changes(changes_df.orderBy(F.desc("id")))
    )
    assert to_multiset(sample_df) != to_multiset(
        impact.sample_changes(changes_df, seed=1)
    )
    position_counts = Counter(row["id"] % 40 for row in sample_df.collect())
    assert position_counts == pytest.approx(dict.fromkeys(range(40), 500), abs=70)
