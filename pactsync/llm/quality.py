"""Quality filtering by weak supervision.

Each rule labels a document good or bad, or abstains. No rule is trusted on its own: expectation
maximisation estimates rule accuracies from their agreement (Dawid and Skene, 1979; Ratner et al.,
"Data Programming", 2016), and documents are filtered on the posterior probability of being good.

The texts are scanned once. Only the counts per vote pattern are shuffled and collected, and there
are at most 3 ** len(rules) patterns regardless of corpus size.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    read_documents,
    text_bytes,
    join_doc_results,
)
from pactsync.llm.tasks import Columns, map_texts
from pactsync.workspace import materialize

# Common English insults. Override with a list that suits the corpus.
ABUSIVE_WORDS = frozenset(
    "bastard cretin disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid "
    "trash worthless".split()
)

# Documents that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Caps the number of vote patterns at about 1.6 million.
MAX_RULES = 13

_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))


class TextMetrics(NamedTuple):
    """Per-document metrics available to the rules. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_lines: int
    n_distinct_words: int
    n_short_words: int
    n_top_word: int
    n_letters: int
    n_capitals: int
    n_exclamations: int
    n_abusive_words: int


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares ``part / whole`` with ``good`` and ``bad`` thresholds.

    ``part`` and ``whole`` are SQL expressions over `TextMetrics`. The rule abstains when the ratio
    falls between the thresholds or the denominator is zero.
    """

    name: str
    part: str
    whole: str
    good: float
    bad: float

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad and 0 to abstain."""
        ratio = F.try_divide(F.expr(self.part), F.expr(self.whole))
        scaled_ratio = (ratio - self.bad) / (self.good - self.bad)
        return F.when(scaled_ratio >= 1, 1).when(scaled_ratio <= 0, -1).otherwise(0)


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.05, bad=0.2),
    Rule("letters", "n_letters", "word_chars", good=0.9, bad=0.75),
    Rule("capitals", "n_capitals", "n_letters", good=0.15, bad=0.4),
    Rule("exclamations", "n_exclamations", "n_words", good=0.05, bad=0.25),
    Rule("function_words", "n_short_words", "n_words", good=0.15, bad=0.08),
    Rule("top_word", "n_top_word", "n_words", good=0.15, bad=0.25),
    Rule("vocabulary", "n_distinct_words", "pow(n_words, 0.8)", good=1.4, bad=0.7),
    Rule("repeated_phrases", "n_repeat_words", "n_words", good=0.2, bad=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4),
    Rule("word_length", "word_chars", "n_words", good=7.0, bad=10.0),
    Rule("abuse", "n_abusive_words", "n_words", good=0.0, bad=0.005),
)


def compute_text_metrics(text: bytes, abusive_words: Collection[bytes]) -> TextMetrics:
    """Compute the metrics for one UTF-8 text. All non-ASCII characters count as letters."""
    words = text.split()
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]

    def count_bytes(byte_set: bytes) -> int:
        return len(text) - len(text.translate(None, byte_set))

    return TextMetrics(
        n_words=len(words),
        word_chars=len(text) - count_bytes(_NON_WORD_BYTES),
        n_symbols=count_bytes(b"#*$%&|<>"),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeat_words(words),
        n_lines=len(lines),
        n_distinct_words=len(word_counts),
        n_short_words=sum(
            n for word, n in word_counts.items() if len(word) <= 3 and word.isalpha()
        ),
        n_top_word=max(word_counts.values(), default=0),
        n_letters=count_bytes(_LETTER_BYTES),
        n_capitals=count_bytes(string.ascii_uppercase.encode()),
        n_exclamations=text.count(b"!"),
        n_abusive_words=sum(word_counts.get(word, 0) for word in abusive_words),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    """Count the words covered by trigrams that occur more than once in the text."""
    first_seen: dict[tuple[bytes, ...], int] = {}
    starts: set[int] = set()
    for start, trigram in enumerate(zip(words, words[1:], words[2:])):
        if (first_start := first_seen.setdefault(trigram, start)) != start:
            starts.update((first_start, start))
    return sum(
        min(3, end - start) for start, end in pairwise([*sorted(starts), len(words)])
    )


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and the log-odds weights of good and bad votes.

        Rules that perform no better than chance get zero weight.
        """
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)).clip(min=0),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad).clip(max=0),
        )

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a document is good, given its votes."""
        prior_log_odds, good_weights, bad_weights = self.weights()
        evidence = (
            F.when(vote > 0, good_weight).when(vote < 0, bad_weight).otherwise(0.0)
            for vote, good_weight, bad_weight in zip(
                votes, good_weights.tolist(), bad_weights.tolist()
            )
        )
        return 1 / (1 + F.exp(-sum(evidence, F.lit(prior_log_odds))))


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: float = 0.7,
    prior_weight: float = 0.002,
    iterations: int = 100,
) -> LabelModel:
    """Fit the label model by expectation maximisation over distinct vote patterns and their counts.

    Each class is smoothed with ``prior_weight`` of pseudo-observations on which every rule has
    ``prior_accuracy``. This anchors the "bad" class when the corpus has few low-quality documents.
    """
    pattern_freqs = counts / max(counts.sum(), 1)
    good_votes = (patterns > 0).astype(float)
    bad_votes = (patterns < 0).astype(float)
    has_vote = good_votes + bad_votes

    def estimate_accuracy(weights: np.ndarray, correct_votes: np.ndarray) -> np.ndarray:
        return (weights @ correct_votes + prior_weight * prior_accuracy) / (
            weights @ has_vote + prior_weight
        )

    p_good = (bad_votes.sum(axis=1) < 2).astype(float)
    for _ in range(iterations):
        good_mass = pattern_freqs * p_good
        bad_mass = pattern_freqs * (1 - p_good)
        good_prior = (good_mass.sum() + prior_weight) / (
            pattern_freqs.sum() + 2 * prior_weight
        )
        model = LabelModel(
            good_prior,
            estimate_accuracy(good_mass, good_votes),
            estimate_accuracy(bad_mass, bad_votes),
        )
        prior_log_odds, good_weights, bad_weights = model.weights()
        p_good = 1 / (
            1
            + np.exp(
                -(prior_log_odds + good_votes @ good_weights + bad_votes @ bad_weights)
            )
        )
    return model


def learn_rule_accuracies(
    metrics: DataFrame, rules: Sequence[Rule] = RULES
) -> LabelModel:
    """Fit the label model to the votes on all documents."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    votes = [
        rule.vote().cast("tinyint").alias(f"vote_{n}") for n, rule in enumerate(rules)
    ]
    pattern_counts = np.column_stack(metrics.groupBy(*votes).count().toArrow().columns)
    pattern_counts = pattern_counts[np.lexsort(pattern_counts.T)]
    return fit_label_model(pattern_counts[:, :-1], pattern_counts[:, -1])


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    abusive_words: Collection[str] = ABUSIVE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, `DOC_KEY`, the `TextMetrics` and a quality assessment for each row.

    The assessment columns are ``base_failed``, ``kept``, ``quality`` (the posterior) and
    ``objections`` (the rules that voted bad). A null or empty text has no words and fails the base
    check. Texts are never truncated. Duplicate rows and null ids are scored and counted like any
    others. ``min_probability`` is inclusive, and empty input returns no rows.
    """
    encoded_abusive_words = [word.encode() for word in abusive_words]

    def compute_batch_metrics(texts: list[bytes]) -> Columns:
        batch_metrics = np.array(
            [compute_text_metrics(text, encoded_abusive_words) for text in texts],
            np.int64,
        )
        return dict(zip(TextMetrics._fields, batch_metrics.T))

    schema = ", ".join(f"{name} BIGINT" for name in TextMetrics._fields)
    texts = docs.select("doc_id", *doc_key_columns(), text_bytes())
    metrics = materialize(map_texts(texts, compute_batch_metrics, schema))
    quality = learn_rule_accuracies(metrics, rules).posterior(
        [rule.vote() for rule in rules]
    )
    failed_rules = F.array(*(F.when(rule.vote() < 0, rule.name) for rule in rules))
    return metrics.withColumns(
        {
            "base_failed": F.expr(BASE_FAILURE_CONDITION),
            "quality": quality,
            "objections": F.concat_ws(",", failed_rules),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= min_probability))


def drop_low_quality(docs: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns."""
    assessments = assess_quality(docs, min_probability=min_probability)
    rejected_keys = materialize(
        assessments.filter("NOT kept").select(*DOC_KEY).distinct()
    )
    return join_doc_results(docs, rejected_keys, "left_anti").select("doc.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and whether it passes the quality filter."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
        "objections",
        "n_abusive_words",
    )
