"""Score documents with a byte-level context-tree model and a word-level unigram baseline.

Both models are tables that grow with the corpus and stay distributed. The most frequent entries of
each, up to a fixed limit, are broadcast for map-side lookup while the texts are scanned. The rest
are resolved with joins, so no entry is dropped and hot keys never reach a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.arrays import get_lengths, get_start_offsets
from pactsync.llm.context_tree import CONTEXT_DEPTH, gram_probabilities, extract_grams
from pactsync.llm.corpus import in_fold, read_documents, text_bytes
from pactsync.llm.tasks import Columns, map_texts, list_column, map_chunks
from pactsync.workspace import materialize, materialize_with_totals, materialized

SMOOTHING = 0.1
BROADCAST_ROWS = 400_000

# End-of-text token. It is whitespace, so it cannot collide with a word.
_END_TOKEN = b"\n"
_WORDS_PER_BATCH = 600_000
_MAX_BROADCAST_WORD_BYTES = 40


def _tokenize(text: bytes) -> list[bytes]:
    return [*text.lower().split(), _END_TOKEN]


class _FrequentEntries:
    """Broadcast lookup tables for the two models. Each worker indexes them once."""

    def __init__(self, words: pa.Table, grams: pa.Table, depth: int):
        self._words = words
        self._grams = grams
        self._depth = depth

    @cached_property
    def _word_counts(self) -> dict[bytes, int]:
        return dict(
            zip(self._words["word"].to_numpy(), self._words["n"].to_numpy().tolist())
        )

    @cached_property
    def _gram_scores(self) -> tuple[pd.Index, np.ndarray]:
        """The n-gram index and scores, with a trailing zero for lookup misses (index -1)."""
        return pd.Index(self._grams["gram"].to_numpy()), np.append(
            self._grams["log10_p"], 0.0
        )

    def describe(self, texts: list[bytes]) -> Columns:
        """Return each text's partial sums over broadcast words and n-grams, and its misses."""
        tokenized = [_tokenize(text) for text in texts]
        words = list(chain.from_iterable(tokenized))
        n_tokens = get_lengths(tokenized)
        counts = np.fromiter(
            map(self._word_counts.get, words, repeat(0)), np.int64, len(words)
        )
        n_known = np.add.reduceat(
            counts > 0, get_start_offsets(n_tokens), dtype=np.int64
        )
        log_counts = np.where(counts > 0, np.log10(counts + SMOOTHING), 0.0)
        unmatched_words = pa.array(compress(words, (counts == 0).tolist()), pa.binary())

        grams, n_grams = extract_grams(texts, self._depth)
        index, scores = self._gram_scores
        positions = index.get_indexer(grams)
        n_unmatched_grams = np.add.reduceat(
            positions < 0, get_start_offsets(n_grams), dtype=np.int64
        )
        return {
            "n_bytes": n_grams - 1,
            "n_tokens": n_tokens,
            "n_known": n_known,
            "log_counts": np.add.reduceat(log_counts, get_start_offsets(n_tokens)),
            "score": np.add.reduceat(scores[positions], get_start_offsets(n_grams)),
            "words": list_column(n_tokens - n_known, unmatched_words),
            "grams": list_column(n_unmatched_grams, grams[positions < 0]),
        }


@materialized
def score_documents(
    docs: DataFrame,
    trains: Column,
    depth: int = CONTEXT_DEPTH,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Train on the rows where ``trains`` is true and score every row, lowercasing ASCII letters.

    ``score`` is the log10 probability of the text's bytes and end marker under the context-tree
    model, and ``bits_per_byte`` is their average code length. ``base_score`` is the log10
    probability of its ``n_tokens`` tokens (words split on ASCII whitespace, plus an end token)
    under add-`SMOOTHING` unigrams. ``n_known`` of them occur among the ``train_tokens``.

    A null text is treated as empty, so only its end marker is scored. Texts are never truncated.
    Every input row is counted and yields one output row, regardless of its id. With no training
    data, each byte costs eight bits. ``broadcast_rows`` affects performance, not results.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", trains.eqNullSafe(True).alias("trains"), text_bytes())
    grams = gram_probabilities(texts, depth)
    words, totals = materialize_with_totals(
        _count_words(texts.where("trains")), tokens=F.sum("n"), distinct=F.count("*")
    )
    train_tokens = totals["tokens"] or 0
    log_total = math.log10(train_tokens + SMOOTHING * (totals["distinct"] + 1))

    short_words = words.where(F.length("word") <= _MAX_BROADCAST_WORD_BYTES)
    top_entries = (
        _collect_most_frequent(model, broadcast_rows) for model in (short_words, grams)
    )
    broadcast_lookup = spark.sparkContext.broadcast(
        _FrequentEntries(*top_entries, depth)
    )
    schema = (
        "n_bytes BIGINT, n_tokens BIGINT, n_known BIGINT, log_counts DOUBLE, score DOUBLE, "
        "words ARRAY<BINARY>, grams ARRAY<BIGINT>"
    )
    partial_scores = map_texts(
        texts, lambda chunk: broadcast_lookup.value.describe(chunk), schema
    )
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )

    def join_unmatched(join_key: str, model: DataFrame) -> DataFrame:
        unmatched = partial_scores.select(
            "row", F.explode(f"{join_key}s").alias(join_key)
        )
        return unmatched.join(model, join_key, "left")

    word_totals = (
        join_unmatched("word", words)
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.zeroifnull("n") + SMOOTHING)).alias("more_log_counts"),
        )
    )
    gram_totals = (
        join_unmatched("gram", grams)
        .groupBy("row")
        .agg(F.sum("log10_p").alias("more_score"))
    )
    log_counts = F.col("log_counts") + F.zeroifnull("more_log_counts")
    score = F.col("score") + F.zeroifnull("more_score")
    return (
        partial_scores.join(word_totals, "row", "left")
        .join(gram_totals, "row", "left")
        .select(
            "doc_id",
            (~F.col("trains")).alias("held_out"),
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            (-score * math.log2(10) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        )
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        word_counts: Counter[bytes] = Counter()
        for chunk in chunks:
            word_counts.update(
                chain.from_iterable(map(_tokenize, chunk["text"].to_pylist()))
            )
            if len(word_counts) > _WORDS_PER_BATCH:
                yield {"word": list(word_counts), "n": list(word_counts.values())}
                word_counts.clear()
        yield {"word": list(word_counts), "n": list(word_counts.values())}

    partial_counts = map_chunks(
        texts.select("text"), count_partition_words, "word BINARY, n BIGINT"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _collect_most_frequent(model: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to ``max_rows`` entries with the highest ``n``, using a histogram-based cutoff."""
    freq_bin = F.floor(4 * F.log2(F.col("n") + 1))
    remaining_rows, cutoff_bin = max_rows, -1
    for bin_id, n_entries in sorted(
        model.groupBy(freq_bin).count().collect(), reverse=True
    ):
        remaining_rows -= n_entries
        if remaining_rows < 0:
            cutoff_bin = bin_id
            break
    return model.where(freq_bin > cutoff_bin).toArrow().combine_chunks()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with models trained on a 90% split."""
    return score_documents(read_documents(spark, data_dir), ~in_fold(10, 0))
