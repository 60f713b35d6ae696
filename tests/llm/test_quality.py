"""Tests for quality metrics, unsupervised label model fitting, and low-quality filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from pactsync.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_label_model,
    quality_verdicts,
)
from pactsync.sources.tables import read_table
from tests.llm.samples import (
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
)


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(ngrams)
    repeated = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a", "é", "#|", " ", " ", "\n", "\r\n", "\x0c", "\x1c", "\xa0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 400)))) for n in range(100)
    ]
    rows += [(100, "a a a a"), (101, "a b a b a"), *make_edge_case_documents()]
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
    verdicts_df = assess_quality(make_df(spark, rows))
    assert to_multiset(verdicts_df.select(*columns)) == Counter(
        brute_force(*row) for row in rows
    )
    assert verdicts_df.filter("kept AND base_failed OR kept IS NULL").isEmpty()


def test_label_model_estimates_accuracies_without_labels():
    rng = np.random.default_rng(2)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6, 0.5])
    true_labels = np.where(rng.random(50_000) < 0.7, 1, -1)[:, None]
    votes = np.where(rng.random((50_000, 6)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.8
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.02)


def test_drops_low_quality_documents_but_tolerates_one_rule_violation(spark):
    rng = random.Random(3)
    clean_texts = [generate_text(rng, 120) for _ in range(80)]
    bad_texts = [
        text.replace(" ", noise)
        for text in clean_texts[:5]
        for noise in (" | ", "$$$ ")
    ]
    bad_texts += [text.upper().replace(" ", "!! ") for text in clean_texts[:5]]
    docs_df = make_df(
        spark, enumerate([*clean_texts, clean_texts[0].upper(), *bad_texts, None])
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(81))


def test_keeps_all_documents_in_clean_corpus(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 120) + "\nsame" * (n % 5) for n in range(100)]
    verdicts_df = assess_quality(make_df(spark, enumerate(texts)))
    assert set(to_multiset(verdicts_df.select("kept", "objections"))) == {
        (True, ""),
        (True, "repeated_lines"),
    }


def test_verdicts_match_held_out_labels(spark, medium_dir):
    labels_df = read_table(spark, medium_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )
    eval_df = (
        quality_verdicts(spark, medium_dir)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert eval_df.selectExpr("avg(int(kept = good))").first()[0] > 0.99
