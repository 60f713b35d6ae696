"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), trained on Spark.

Each byte is decomposed into eight binary decisions, each with its own context tree over the
preceding bytes. Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its
children's weighted probabilities, giving a mixture over all depths. Counts come from the training
texts.

A *gram* packs a byte and its ``depth`` preceding bytes into one integer, with the most recent byte
most significant. A *node* packs a leading 1 and the current byte's bit prefix above the context
bytes; dropping the lowest byte gives its parent. Subtrees are sharded by the two most recent
context bytes. The two levels above them have at most 257 * 255 nodes, regardless of corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactsync.llm.arrays import (
    read_uint64_windows,
    get_lengths,
    get_sequence_indices,
    expand_ranges,
    find_runs,
)
from pactsync.llm.tasks import Columns, map_chunks
from pactsync.operators.joins import repartition_for_fanout
from pactsync.workspace import materialize_with_totals, materialized

CONTEXT_DEPTH = 4
MIN_DEPTH, MAX_DEPTH = 2, 6

# Never occurs in valid UTF-8. Pads the initial context and is predicted as the end-of-text marker.
_BOUNDARY_BYTE = b"\xff"
_GRAMS_PER_SHARD = 30_000
_GRAMS_PER_BATCH = 1 << 21


class TreeLevel(NamedTuple):
    """Sorted nodes of one tree level, with bit counts and their children's log probability."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_below: np.ndarray


def extract_grams(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an ASCII-lowercased gram for each byte and end marker, and the count per text."""
    lengths = get_lengths(texts) + 1
    padded = b"".join(
        _BOUNDARY_BYTE * depth + text.lower() + _BOUNDARY_BYTE for text in texts
    )
    valid_mask = np.ones(len(padded), bool)
    valid_mask[
        expand_ranges(np.cumsum(lengths + depth) - depth, np.full(len(texts), depth))
    ] = False
    return (
        read_uint64_windows(padded)[valid_mask].view(np.int64) & 256 ** (depth + 1) - 1,
        lengths,
    )


@materialized
def gram_probabilities(texts: DataFrame, depth: int = CONTEXT_DEPTH) -> DataFrame:
    """Return ``gram``, ``n`` and ``log10_p`` for every gram in the binary ``text`` column.

    ``n`` is the gram's count in rows where ``trains`` is true. ``log10_p`` is the log probability
    of its last byte given the preceding bytes. For any context, the 256 probabilities sum to one.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between {MIN_DEPTH} and {MAX_DEPTH}")
    counts_df, totals = materialize_with_totals(
        _count_grams(texts, depth), grams=F.count("*")
    )
    shard_key = F.shiftright("gram", 8 * (depth - 2)) % 256**2
    shard_id = F.pmod(
        F.xxhash64(shard_key), F.lit(totals["grams"] // _GRAMS_PER_SHARD + 1)
    )
    shards = repartition_for_fanout(
        counts_df.withColumn("shard", shard_id), ["shard"]
    ).groupBy("shard")

    def summarize_shard(grams: pa.Table) -> pa.Table:
        return pa.table(_mix_subtrees(grams, depth)[-1]._asdict())

    summaries_df = (
        shards.applyInArrow(
            summarize_shard, "node BIGINT, zeros DOUBLE, ones DOUBLE, log_below DOUBLE"
        )
        .groupBy("node")
        .sum(*TreeLevel._fields[1:])
    )
    top_level = TreeLevel(
        *(
            column.to_numpy()
            for column in summaries_df.toArrow().sort_by("node").columns
        )
    )
    offsets, scales, _ = _mix_levels(top_level, 2)

    def score_shard(grams: pa.Table) -> pa.Table:
        leaves, bits, p_one, _ = _mix_subtrees(grams, depth)
        ancestor_indices = np.searchsorted(top_level.node, leaves >> 8 * (depth - 1))
        p_one = offsets[ancestor_indices] + scales[ancestor_indices] * p_one
        log10_p = np.log10(np.where(bits, p_one, 1 - p_one)).sum(axis=0)
        return grams.select(["gram", "n"]).append_column("log10_p", pa.array(log10_p))

    return shards.applyInArrow(score_shard, "gram BIGINT, n BIGINT, log10_p DOUBLE")


def _count_grams(texts: DataFrame, depth: int) -> DataFrame:
    def merge_counts(partials: list[np.ndarray]) -> np.ndarray:
        combined = np.hstack(partials)
        grams, counts = combined[:, np.argsort(combined[0], kind="stable")]
        starts, _ = find_runs(grams)
        return np.array([grams[starts], np.add.reduceat(counts, starts)])

    def count_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partials: list[np.ndarray] = []
        for chunk in chunks:
            for is_training in (True, False):
                rows = chunk.filter(
                    chunk["trains"].to_numpy(zero_copy_only=False) == is_training
                )
                grams, _ = extract_grams(rows["text"].to_pylist(), depth)
                grams, counts = np.unique(grams, return_counts=True)
                partials.append(np.array([grams, counts * is_training]))
            if sum(part.shape[1] for part in partials) > _GRAMS_PER_BATCH:
                partials = [merge_counts(partials)]
                if partials[0].shape[1] > _GRAMS_PER_BATCH // 2:
                    yield dict(zip(("gram", "n"), partials.pop()))
        if partials:
            yield dict(zip(("gram", "n"), merge_counts(partials)))

    partial_counts_df = map_chunks(
        texts.select("trains", "text"),
        count_partition,
        "gram BIGINT, n BIGINT",
        1 << 20,
    )
    return partial_counts_df.groupBy("gram").agg(F.sum("n").alias("n"))


def _mix_subtrees(
    grams: pa.Table, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, TreeLevel]:
    """Return the leaf, bit value and P(bit = 1) for each of a gram's eight binary decisions.

    The probability mixes depths two and greater. The last return value holds the aggregated
    statistics for the depth-one nodes.
    """
    symbols, contexts = np.divmod(grams["gram"].to_numpy(), 256**depth)
    remaining_bits = np.arange(8, 0, -1)[:, None]
    leaves = (symbols | 256) >> remaining_bits << 8 * depth | contexts
    bits = symbols >> remaining_bits - 1 & 1
    nodes, node_indices = np.unique(leaves.ravel(), return_inverse=True)
    counts = grams["n"].to_numpy()
    zeros, ones = (
        np.bincount(node_indices, ((bits == bit) * counts).ravel()) for bit in (0, 1)
    )
    # Leaves have no children, so use their own KT estimate as the child probability.
    leaf_level = TreeLevel(nodes, zeros, ones, _log_kt(zeros, ones))
    offsets, scales, top_level = _mix_levels(leaf_level, depth - 1)
    p_one = offsets + scales * _kt_estimate(zeros, ones)
    return leaves, bits, p_one[node_indices].reshape(bits.shape), top_level


def _mix_levels(
    level: TreeLevel, n_levels: int
) -> tuple[np.ndarray, np.ndarray, TreeLevel]:
    """Mix ``n_levels`` levels from ``level`` upward; return offsets, scales and the next level up.

    If a node's children predict P(bit = 1) = p, the mixture predicts offset + scale * p.
    """
    offsets = np.zeros(len(level.node))
    scales = np.ones(len(level.node))
    ancestors = np.arange(len(level.node))
    for _ in range(n_levels):
        log_kt = _log_kt(level.zeros, level.ones)
        log_total = np.logaddexp(log_kt, level.log_below)
        kt_weight = np.exp(log_kt - log_total)[ancestors]
        offsets += kt_weight * (
            _kt_estimate(level.zeros, level.ones)[ancestors] - offsets
        )
        scales *= 1 - kt_weight
        starts, lengths = find_runs(level.node >> 8)
        ancestors = get_sequence_indices(lengths)[ancestors]
        node_stats = (level.zeros, level.ones, log_total - math.log(2))
        level = TreeLevel(
            level.node[starts] >> 8,
            *(np.add.reduceat(stat, starts) for stat in node_stats),
        )
    return offsets, scales, level


def _kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return (ones + 0.5) / (zeros + ones + 1)


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the KT log probability of a binary sequence with the given counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1) - math.log(math.pi)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, unique_values), float, len(unique_values))[
        inverse
    ]
