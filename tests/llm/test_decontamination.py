"""Test the multi-pattern search against a brute-force n-gram search."""

import random
import re
from collections import Counter

import duckdb
import pytest

from pactsync.llm.decontamination import (
    CONTAMINATION_SQL,
    benchmark_contamination,
    drop_contaminated,
    find_benchmark_passages,
)
from tests.llm.samples import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(doc_id, text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[start : start + ngram_size])
            for start in range(len(item) - ngram_size + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return (
        doc_id,
        len(words),
        tuple(sorted(matched_positions)),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


@pytest.mark.parametrize("max_part_bytes", [1 << 20, 700])
def test_finds_all_matches_with_single_or_multiple_partitions(spark, max_part_bytes):
    rng = random.Random(1)

    def generate_small_vocab_text(n_words):
        return "".join(
            rng.choice("aAbé") + rng.choice([" ", ", ", "_\n"]) for _ in range(n_words)
        )

    long_text = generate_text(rng, 40)
    items = [
        (n, generate_small_vocab_text(rng.choice([5, 7, 9, 10, 11, 30])))
        for n in range(30)
    ]
    items += [(40, long_text), (40, long_text), (100, long_text), (None, "X")]
    items += [(41, None), (42, "..."), (43, "p q")]
    rows = [(n, generate_small_vocab_text(rng.randint(0, 400))) for n in range(60)] + [
        (60, "p"),
        (61, "q"),
    ]
    rows += [
        (62, long_text),
        (63, f"{generate_text(rng, 20_000)} {long_text[30:]}"),
        *make_edge_case_documents(long_words=9),
    ]
    result = find_benchmark_passages(
        make_df(spark, rows),
        make_df(spark, items, "item_id"),
        max_part_bytes=max_part_bytes,
    )
    assert to_multiset(
        result.select("doc_id", "n_words", "hit_words", "item_ids")
    ) == Counter(brute_force(*row, items) for row in rows)


def test_empty_benchmark_keeps_all_rows(spark):
    docs = make_df(spark, make_edge_case_documents())
    assert to_multiset(
        drop_contaminated(docs, make_df(spark, [], "item_id"))
    ) == to_multiset(docs)


def test_job_matches_reference_sql(spark, medium_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert to_multiset(benchmark_contamination(spark, medium_dir)) == Counter(expected)
