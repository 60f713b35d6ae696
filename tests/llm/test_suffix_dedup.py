"""Tests for suffix arrays and exact substring deduplication against brute-force references."""

import random
import re
from collections import Counter
from itertools import product

import pytest

from pactsync.llm import suffix_dedup
from pactsync.llm.suffix_array import suffix_arrays
from pactsync.llm.suffix_dedup import remove_repeated_strings
from tests.llm.samples import (
    to_multiset,
    apply_random_edits,
    make_df,
    sorted_distinct_documents,
    make_edge_case_documents,
    generate_text,
)


def test_suffix_arrays_match_naive_sort():
    rng = random.Random(1)
    texts = [
        bytes(text) for size in range(7) for text in product(b"\0a\xff", repeat=size)
    ]
    texts += [bytes(rng.choices(b"ab", k=300)) for _ in range(20)]
    texts += [
        b"",
        b"a" * 500,
        b"abaab" * 90,
        b"graindraining",
        generate_text(rng, 400).encode(),
    ]
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + n for _, n in sorted((text[n:], n) for n in range(len(text)))
        ]
        offset += len(text)
    assert suffix_arrays(texts).tolist() == expected
    assert suffix_arrays([]).tolist() == []


def brute_force(documents, window_size):
    seen, results = set(), {}
    for doc_id, text in documents:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        deduped = bytes(
            byte for byte, masked in zip(data, duplicate_mask) if not masked
        )
        results[doc_id, text] = (doc_id, len(data), spans, deduped)
    return results


@pytest.mark.parametrize(
    ("window", "max_shard_segments"), [(100, 64), (100, 3), (17, 5)]
)
def test_substring_dedup_matches_brute_force(
    spark, monkeypatch, window, max_shard_segments
):
    monkeypatch.setattr(suffix_dedup, "_WINDOWS_PER_BLOCK", 1000)
    rng = random.Random(2)
    base_texts = [generate_text(rng, 300) for _ in range(4)]
    noise = "".join(rng.choices("pqrs", k=100))
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randint(0, 25))
        for _ in range(30)
    ]
    texts += [
        f"{generate_text(rng, 20)} {base_texts[0][:130]} {generate_text(rng, 20)}"
        for _ in range(30)
    ]
    texts += [
        "z" * 3000,
        "é" * 51,
        "tick tock " * 150,
        noise,
        f"-{noise[:99]}",
        f"-{noise}-",
    ]
    texts += [
        noise[:60],
        noise[60:] + "u" * 70,
        "".join(rng.choices("ab", [1, 40], k=2000)),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs_df = make_df(spark, rng.sample(rows, len(rows)))
    expected = brute_force(sorted_distinct_documents(docs_df), window)
    deduped_df = remove_repeated_strings(docs_df, window, max_shard_segments)
    assert to_multiset(deduped_df) == Counter(expected[row] for row in rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(make_df(spark, [])).isEmpty()
