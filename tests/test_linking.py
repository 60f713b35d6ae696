"""Tests for record linkage by description. The mojibake and truncated texts are synthetic."""

from decimal import Decimal
from itertools import permutations

import pytest

from pactsync.models import linking
from pactsync.sources.tables import CONTRACTS, ROWS
from tests.support import (
    to_multiset,
    make_contract,
    make_delivery,
    make_df,
    query_steps,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")

MATCHES_SQL = """
    SELECT cod_contrato, ano_contrato, list(id) FILTER (id IS NOT NULL)
    FROM winners LEFT JOIN tb_contratos USING (cod_contrato, ano_contrato) GROUP BY ALL
"""


def test_links_held_out_keys_to_correct_contracts(spark, medium_dir):
    matches = {
        (code, year): ids
        for code, year, ids in query_steps(MATCHES_SQL, medium_dir)
        if ids
    }
    links = (
        linking.link_report_keys_by_description(spark, medium_dir)
        .filter("has_match")
        .collect()
    )
    assert sum(
        link["candidate_id"] in matches[link[:2]] for link in links
    ) > 0.95 * len(matches)


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_returns_one_row_per_key_and_scores_only_candidates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    links = linking.link_report_keys_by_description(spark, data_dir).collect()
    expected = (
        (code, year, bool(ids))
        for code, year, ids in query_steps(MATCHES_SQL, data_dir)
    )
    assert to_multiset(link[:3] for link in links) == to_multiset(expected)
    for *_, candidate_id, score in links:
        assert score is None if candidate_id is None else 0 <= score <= 1


def test_links_by_description_rather_than_key(spark):
    contract_specs = [
        ("A", "Reforma de praça na Rua Alfa", "Primeira Obras Ltda", 100),
        ("B", "Pintura de túnel na Vila Beta", "Segunda Serviços ME", 2_000),
        ("C", "Construção de creche no Jardim Gama", "Terceira S.A.", 30_000),
    ]
    contracts = [
        make_contract(
            row_id, code, objeto=text, fornecedor=supplier, valor=Decimal(amount)
        )
        for row_id, (code, text, supplier, amount) in enumerate(contract_specs, start=1)
    ]
    report_fields = {
        "A": ("PINTURA TUNEL NA VILA BETA", "Segunda Serviços", "2.000,00"),
        "garbled": ("Reforma de praÃ§a na Rua Alfa", "PRIMEIRA OBRAS LTDA", "N/A"),
        "shortened": ("Construção de creche no Jar", "Terceira", "31.000,00"),
        "unknown": ("Ponte nova", "Quarta", "4,00"),
    }
    lines = [
        (code, "2024", "1/5/2024", "S", *fields)
        for code, fields in report_fields.items()
    ]
    rows_df = make_df(spark, ROWS, make_delivery(1, *lines))
    links_df = linking.link_keys(
        rows_df, make_df(spark, CONTRACTS, contracts), min_score=0
    )
    assert to_multiset(
        links_df.select("cod_contrato", "has_match", "candidate_id")
    ) == to_multiset(
        [
            ("A", True, 2),
            ("garbled", False, 1),
            ("shortened", False, 3),
            ("unknown", False, None),
        ]
    )


def test_selects_contract_matching_all_phrases_regardless_of_id_order(spark):
    texts = ["reforma escola central bloco um", "pintura escola norte bloco dois"]
    texts.append("reforma escola norte bloco tres")
    contracts, lines, expected = [], [], []
    for case, id_offsets in enumerate(permutations(range(3))):
        ids, supplier = [10 * case + offset for offset in id_offsets], f"firma{case}"
        contracts += [
            make_contract(n, "X", objeto=t, fornecedor=supplier)
            for n, t in zip(ids, texts)
        ]
        lines.append(
            (str(case), "2024", "1/5/2024", "S", "reforma escola norte bloco", supplier)
        )
        expected.append((str(case), ids[2]))
    rows_df = make_df(spark, ROWS, make_delivery(1, *lines))
    links_df = linking.link_keys(
        rows_df, make_df(spark, CONTRACTS, contracts), min_score=0
    )
    assert to_multiset(links_df.select("cod_contrato", "candidate_id")) == to_multiset(
        expected
    )


def test_frequent_blocking_key_does_not_explode_candidate_pairs(spark, monkeypatch):
    size, row_counts = 2000, []

    def materialize_and_count(df, materialize=linking.materialize):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(linking, "materialize", materialize_and_count)
    contracts = [
        make_contract(n, "X", objeto="obra nova", valor=Decimal(n + 1))
        for n in range(size)
    ]
    lines = [
        (str(n), "2024", "1/5/2024", "S", "obra nova", None, f"{n},50")
        for n in range(size)
    ]
    rows_df = make_df(spark, ROWS, make_delivery(1, *lines))
    assert (
        linking.link_keys(rows_df, make_df(spark, CONTRACTS, contracts)).count() == size
    )
    assert max(row_counts) <= size


def test_tokenizes_descriptions_once_per_join_side(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df, materialize=linking.materialize):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(linking, "materialize", capture_plan_and_materialize)
    text = "reforma escola central bloco um"
    contracts_df = make_df(
        spark, CONTRACTS, [make_contract(7, "A", objeto=text, fornecedor="firma")]
    )
    rows_df = make_df(
        spark, ROWS, make_delivery(1, ("A", "2024", "1/5/2024", "S", text, "firma"))
    )
    assert [
        link.candidate_id for link in linking.link_keys(rows_df, contracts_df).collect()
    ] == [7]
    assert sum(plan.count("split(") for plan in plans) == 2
