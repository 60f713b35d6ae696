"""Tests that exactly the deliveries with injected anomalies are flagged, with the right reasons."""

import random

import pytest

from pactsync.models.anomalies import flag_unusual_deliveries
from tests.support import to_multiset, make_delivery, query_steps, write_tables

pytestmark = pytest.mark.usefixtures("scalable_plans")


def test_flags_anomalies_against_per_unit_baseline(spark, tmp_path):
    rng = random.Random(0)

    def make_lines(
        count, statuses=("VIGENTE", "VIGENTE", "ARQUIVADO"), reject_rate=0.05
    ):
        dates = rng.choices(
            ["1/5/2024", "never"], [1 - reject_rate, reject_rate], k=count
        )
        return [
            (f"C{n}", "2024", date, rng.choice(statuses))
            for n, date in enumerate(dates)
        ]

    # Low line counts and numeric statuses are normal for unit 2 but anomalous for unit 1.
    cases = [(1, make_lines(rng.randint(190, 210)), "") for _ in range(12)]
    cases += [(2, make_lines(rng.randint(28, 32), ["06"]), "") for _ in range(8)]
    cases += [
        (1, make_lines(30), "size"),
        (1, make_lines(200, reject_rate=0.6), "reject_rate"),
        (1, make_lines(200, ["06"]), "status_mix"),
        (1, make_lines(30, [None]), "size,status_mix"),
        (1, [], "empty"),
        (3, make_lines(900), ""),
        (None, make_lines(50, reject_rate=0.9), "reject_rate"),
    ]
    rows = [
        row for n, (_, lines, _) in enumerate(cases) for row in make_delivery(n, *lines)
    ]
    data_dir = write_tables(
        tmp_path,
        report_rows=rows + rows[:1] * 1000,
        report_deliveries=[
            {"report_id": n, "id_unidade": case[0]} for n, case in enumerate(cases)
        ],
    )
    flags_df = flag_unusual_deliveries(spark, data_dir).select(
        "report_id", "reasons", "unusual"
    )
    assert to_multiset(flags_df) == to_multiset(
        (n, reasons, bool(reasons)) for n, (*_, reasons) in enumerate(cases)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_computes_metrics_for_every_stored_or_registered_delivery(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = """
        SELECT report_id, count(DISTINCT line_no) AS lines,
               count(DISTINCT line_no) FILTER (NOT usable) / nullif(lines, 0)
        FROM parsed FULL JOIN report_deliveries USING (report_id) GROUP BY report_id
    """
    scored_df = flag_unusual_deliveries(spark, data_dir).filter(
        "score >= 0 AND NOT isnan(score)"
    )
    metrics_df = scored_df.select("report_id", "line_count", "reject_rate")
    assert to_multiset(metrics_df) == to_multiset(query_steps(sql, data_dir))
