"""Tests for the unigram and context tree language models against reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from pactsync.llm import context_tree
from pactsync.llm.corpus import in_fold
from pactsync.llm.scoring import language_model_scores, score_documents
from tests.llm.samples import make_df, make_edge_case_documents, generate_text


class ReferenceContextTree:
    """Reference implementation of context tree weighting (CTW).

    A bit's probability is the ratio of the root's weighted probabilities with and without it.
    """

    def __init__(self, texts, depth):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for prefix, context, bit in self.decisions(text):
                for length in range(depth + 1):
                    self.counts[prefix, context[:length]][bit] += 1
                    self.children[prefix, context[:length]].add(context[: length + 1])
        self.log_weighted = cache(self.log_weighted)

    def decisions(self, text):
        padded = b"\xff" * self.depth + text + b"\xff"
        for offset in range(self.depth, len(padded)):
            bits, context = (
                f"{padded[offset]:08b}",
                padded[offset - self.depth : offset][::-1],
            )
            yield from ((bits[:n], context, int(bits[n])) for n in range(8))

    def log_weighted(self, prefix, context, path=None, bit=None):
        counts = list(self.counts.get((prefix, context), (0, 0)))
        children = set(self.children.get((prefix, context), ()))
        if path is not None:
            counts[bit] += 1
            children.add(path[: len(context) + 1])
        log_kt = sum(math.lgamma(n + 0.5) - math.lgamma(0.5) for n in counts)
        log_kt -= math.lgamma(sum(counts) + 1)
        if len(context) == self.depth:
            return log_kt
        log_children = sum(
            (
                self.log_weighted(prefix, child, path, bit)
                if path is not None and path.startswith(child)
                else self.log_weighted(prefix, child)
            )
            for child in children
        )
        return max(log_kt, log_children) + math.log(
            (1 + math.exp(-abs(log_kt - log_children))) / 2
        )

    def score(self, text):
        return sum(
            self.log_weighted(prefix, b"", context, bit)
            - self.log_weighted(prefix, b"")
            for prefix, context, bit in self.decisions(text)
        ) / math.log(10)


def brute_force(rows, depth):
    texts = [(doc_id, (text or "").encode().lower()) for doc_id, text in rows]
    held_out = {
        n: n is not None and zlib.crc32(str(n).encode()) % 10 == 0 for n, _ in texts
    }
    train_texts = [text for doc_id, text in texts if not held_out[doc_id]]
    counts = Counter(token for text in train_texts for token in [*text.split(), None])
    total = counts.total() + 0.1 * (len(counts) + 1)
    tree = ReferenceContextTree(train_texts, depth)
    for doc_id, text in texts:
        freqs = [counts[token] for token in [*text.split(), None]]
        base_score = sum(math.log10((freq + 0.1) / total) for freq in freqs)
        n_known = sum(map(bool, freqs))
        yield doc_id, held_out[doc_id], len(
            freqs
        ), n_known, counts.total(), base_score, tree.score(text)


@pytest.mark.parametrize(("depth", "broadcast_rows"), [(4, 300), (2, 0)])
def test_scores_match_brute_force(spark, monkeypatch, depth, broadcast_rows):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_SHARD", 500)
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, 20).title()) for n in range(40)
    ] + make_edge_case_documents(long_words=500)
    rows.append((50, "Very Long " * 3000))
    scored_df = score_documents(
        make_df(spark, rows), ~in_fold(10, 0), depth, broadcast_rows
    )

    def sort_results(results):
        return sorted(results, key=lambda row: (str(row[0]), row[2]))

    expected = sort_results(brute_force(rows, depth))
    assert any(row[1] and row[3] < row[2] for row in expected)
    for row, expected_row in zip(
        sort_results(scored_df.collect()), expected, strict=True
    ):
        assert row[:5] == expected_row[:5]
        assert row[5:7] == pytest.approx(expected_row[5:], rel=1e-6)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_documents(make_df(spark, [(1, "two words")]), F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)
    assert (row.bits_per_byte, row.base_score) == pytest.approx((8, 0))


def test_empty_input_returns_no_rows(spark):
    assert score_documents(make_df(spark, []), F.lit(True)).isEmpty()


def test_held_out_documents_have_low_bits_per_byte(spark, small_dir):
    held_out_df = language_model_scores(spark, small_dir).filter("held_out")
    assert held_out_df.agg(F.median("bits_per_byte")).first()[0] < 3
