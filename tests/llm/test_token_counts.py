"""Tests that the transducer's token counts match SentencePiece exactly."""

import random
from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from pactsync.llm import token_counts
from pactsync.llm.corpus import read_documents
from pactsync.llm.token_counts import (
    MODEL_FILE,
    TokenCounter,
    count_tokens,
    document_token_counts,
    resolve_tokenizer_path,
)
from pactsync.llm.transducer import MergeRules
from tests.llm.samples import to_multiset, make_df, make_edge_case_documents


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def rules():
    return MergeRules(Path(resolve_tokenizer_path(MODEL_FILE)).read_bytes())


def assert_counts_agree(counter, reference_tokenizer, texts):
    counts = counter.count([text.encode() for text in texts])
    assert counts.tolist() == [len(ids) for ids in reference_tokenizer.encode(texts)]


def test_counts_match_for_shuffled_vocabulary(rules, library):
    pieces = random.Random(1).sample(rules.pieces, len(rules.pieces))
    texts = ["".join(pieces[start : start + 20]) for start in range(0, len(pieces), 20)]
    texts += [text.replace("▁", "") for text in texts[:200]]
    assert_counts_agree(TokenCounter(rules), library, texts)


def test_counts_match_for_runs_with_ambiguous_state_across_chunks(rules, library):
    units = ["a", " ", "=", "-", "ab", "*", "0", "\r", "..", "aab"]
    texts = [
        prefix + unit * n for prefix in ("", "x") for unit in units for n in (127, 3001)
    ]
    assert_counts_agree(TokenCounter(rules), library, texts)


def test_counts_match_when_transition_table_resets_mid_text(
    rules, library, monkeypatch
):
    monkeypatch.setattr(token_counts, "_CHUNKS_PER_SCAN", 3)
    texts = [text or "" for _, text in make_edge_case_documents(long_words=500)] + [
        "=" * 2000
    ]
    assert_counts_agree(TokenCounter(rules, max_states=10), library, texts)


def test_counts_match_for_each_edge_case_row(spark, library):
    rows = make_edge_case_documents(long_words=200_000)
    assert to_multiset(
        count_tokens(make_df(spark, rows), resolve_tokenizer_path(MODEL_FILE))
    ) == Counter(
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        make_df(spark, []), resolve_tokenizer_path(MODEL_FILE)
    ).isEmpty()


def test_counts_match_for_sample_documents(spark, small_dir, library):
    docs = read_documents(spark, small_dir).collect()
    expected_counts = {row.doc_id: len(library.encode(row.text or "")) for row in docs}
    assert to_multiset(
        document_token_counts(spark, small_dir).drop("n_bytes")
    ) == Counter(
        (doc_id, count, count > 4096) for doc_id, count in expected_counts.items()
    )
