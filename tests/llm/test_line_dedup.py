"""Test the line similarity join against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from pactsync import workspace
from pactsync.llm import line_dedup
from pactsync.llm.corpus import doc_key_columns
from pactsync.llm.line_dedup import drop_similar_lines, remove_similar_lines
from tests.llm.samples import (
    to_multiset,
    apply_random_edits,
    make_df,
    sorted_distinct_documents,
    make_edge_case_documents,
    generate_text,
)


def brute_force(documents, threshold):
    seen_word_sets, results = [], {}
    for doc_id, text in documents:
        lines, removed_indices = [] if text is None else text.split("\n"), []
        for index, line in enumerate(lines):
            if words := set(re.findall(r"[^ \t\r]+", line.lower())):
                if any(
                    len(words & other) >= threshold * len(words | other)
                    for other in seen_word_sets
                ):
                    removed_indices.append(index)
                seen_word_sets.append(words)
        deduped_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            tuple(removed_indices),
        )
    return results


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_similarity_join_matches_brute_force(spark, scalable_plans, threshold):
    rng = random.Random(1)
    base_lines = [
        generate_text(rng, n_words)
        for n_words in (5, 6, 9, 10, 20, 45, 63, 70, 130, 400)
    ]

    def make_variant(line):
        return apply_random_edits(
            rng, line, rng.randint(0, int(len(line.split()) * (1 - threshold)))
        )

    rows = [
        (n, "\n".join(map(make_variant, rng.choices(base_lines, k=5))))
        for n in range(80)
    ]
    rows += [
        (100, "a b c d\n\nA\tB  c d e\r\na b c"),
        (101, "d c b a a"),
        *make_edge_case_documents(),
    ]
    docs = make_df(spark, rows)
    expected = brute_force(sorted_distinct_documents(docs), Fraction(str(threshold)))
    result = remove_similar_lines(docs, threshold)
    actual = to_multiset(
        result.select("doc.doc_id", "text", "n_lines", "removed_lines")
    )
    assert actual == Counter(expected[row] for row in rows)
    assert 100 < sum(len(row[3]) for row in actual) < 390


def test_large_near_duplicate_group_avoids_quadratic_candidate_pairs(
    spark, monkeypatch
):
    pair_counts = []

    def count_and_verify(texts, pairs, threshold, original_verify=line_dedup._verified):
        pair_counts.append(pairs.count())
        return original_verify(texts, pairs, threshold)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    base_line = generate_text(random.Random(2), 60)
    docs = make_df(spark, [(n, f"{base_line} own{n}") for n in range(1000)])
    assert [row.doc_id for row in drop_similar_lines(docs).collect()] == [0]
    assert sum(pair_counts) < 10_000


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = make_df(
        spark, [(1, "a b\nc d"), (2, "c d\n\na b"), (3, "a b\ne"), (4, None), (5, "")]
    )
    result = drop_similar_lines(docs)
    assert result.columns == docs.columns
    assert to_multiset(result) == to_multiset(
        make_df(spark, [(1, "a b\nc d"), (3, "e"), (4, None), (5, "")])
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        remove_similar_lines(make_df(spark, []), 0)


def test_unmatched_lines_are_materialized_only_once(spark, monkeypatch):
    stage_row_counts = []

    def write_and_count(*args, original_write=workspace._write_stage):
        staged_df = original_write(*args)
        stage_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(workspace, "_write_stage", write_and_count)
    rows = [(n, f"a{n} b{n}\nc{n} d{n}") for n in range(500)] + [
        (500, "e\na7 b7\n\nD9 c9")
    ]
    changed_docs = remove_similar_lines(make_df(spark, rows)).filter(
        "size(removed_lines) > 0"
    )
    assert to_multiset(changed_docs.select("doc.doc_id", "text", "removed_lines")) == {
        (500, "e\n", (1, 3)): 1
    }
    assert [count for count in stage_row_counts if count > 100] == [1003]


def test_cached_words_plan_has_single_lambda_and_no_inline(spark, monkeypatch):
    texts = spark.range(3).selectExpr("id AS doc_id", "concat('a A  b', id) AS text")
    plans = []

    def explain_and_persist(df, storage_level, original_persist=type(texts).persist):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_persist(df, storage_level)

    monkeypatch.setattr(type(texts), "persist", explain_and_persist)
    signatures = line_dedup._materialize_signatures(
        texts.select(*doc_key_columns(), "text"), Fraction(4, 5)
    )
    assert to_multiset(signatures.select("size")) == {(2,): 3}
    assert [
        (plan.count("lambdafunction"), plan.count("inline(")) for plan in plans
    ] == [(1, 0)]


def test_ranks_positive_and_negative_hashes_by_ascending_frequency(spark):
    hashes_by_frequency = [2**63 - 1, -(2**63), 5, -5, 0x12345 << 44, -(0x6789A << 44)]
    rows = [(hashes_by_frequency[n:],) for n in range(6) for _ in range(2**n)]
    lines = spark.createDataFrame(rows, "words ARRAY<BIGINT>")
    longest_line = lines.filter(F.size("words") == 6)
    line_with_rarity = longest_line.withColumn(
        "rarity", line_dedup._build_rarity_table(lines)
    )
    ranks = line_with_rarity.select(line_dedup._sort_by_rarity()).first()[0]
    assert [divmod(rank, 2**56) for rank in ranks] == [
        (level, word_hash % 2**56)
        for level, word_hash in zip([0, 4, 8, 11, 14, 17], hashes_by_frequency)
    ]
