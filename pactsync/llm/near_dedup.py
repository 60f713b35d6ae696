"""Cluster near-duplicate documents with Order MinHash LSH and edit distance verification.

See Marçais et al., "Locality-Sensitive Hashing for the Edit Distance" (2019). A k-mer is a word
shingle tagged with its occurrence index in the text. Each sketch combines the k-mers with the
smallest hashes, in text order. Texts with a matching sketch share a bucket and get an edge if their
word-level edit similarity meets the threshold. Clusters (classes) are the connected components.

Buckets are not capped, and duplicate groups are never expanded into all pairs. Exact duplicates are
collapsed first. Each text is then compared with the earliest text in each of its buckets, which
connects most near-duplicates. Finally, texts that share a bucket but are still in different
components are compared block by block, without materializing the pairs.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from fractions import Fraction
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from pactsync.llm.alignment import banded_distance
from pactsync.llm.arrays import GOLDEN_RATIO_64, mix64
from pactsync.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    hint_shuffle_hash,
    read_documents,
    text_bytes,
)
from pactsync.llm.tasks import Columns, map_texts, ship_package
from pactsync.operators.graph import connected_components
from pactsync.operators.joins import (
    lookup_join,
    force_shuffle_join,
    repartition_for_fanout,
)
from pactsync.workspace import materialize, materialize_with_totals, materialized

THRESHOLD = 0.8
SHINGLE_WORDS = 5

_PARITY_LONGS = 16
_HASHES_PER_BATCH = 1 << 18
_TILE_WORDS = 1 << 21


def hash_words(text: bytes) -> np.ndarray:
    """Lowercase the text, split it on ASCII whitespace and hash each word."""
    words = text.decode(errors="replace").lower().encode().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _hash_kmers(words: np.ndarray, width: int) -> np.ndarray:
    """Hash each shingle of ``width`` words. A shorter text yields a single shingle."""
    kmers = np.zeros(max(len(words) - width + 1, 1), np.uint64)
    for offset in range(min(width, len(words))):
        kmers = kmers * GOLDEN_RATIO_64 + words[offset : offset + len(kmers)]
    return kmers


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketcher with a per-sketch collision rate of about J ** kmers_per_sketch.

    J is the fraction of k-mers that two texts share in the same order. With the defaults, the false
    negative rate is 1 in 100 million at J = 0.5, 1 in 1,600 at J = 0.33, and 1 in 14 at J = 0.2,
    which corresponds to editing 20% of the words at random.
    """

    kmer_words: int = SHINGLE_WORDS
    kmers_per_sketch: int = 2
    n_sketches: int = 64

    def sketches(self, words: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per sketch."""
        kmers = _hash_kmers(words, self.kmer_words)
        n_kmers = len(kmers)
        tagged_kmers = mix64(kmers + _count_prior_occurrences(kmers))

        seeds = np.arange(1, self.n_sketches + 1, dtype=np.uint64)
        multipliers = mix64(seeds) | np.uint64(1)
        positions = np.empty(
            (self.n_sketches, min(self.kmers_per_sketch, n_kmers)), np.int64
        )
        batch_size = max(_HASHES_PER_BATCH // n_kmers, 1)
        for start in range(0, self.n_sketches, batch_size):
            hashes = multipliers[start : start + batch_size, None] * tagged_kmers
            for min_positions in positions[start : start + batch_size].T:
                min_positions[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_positions] = np.iinfo(np.uint64).max
        sketches = seeds
        for selected_kmers in kmers[np.sort(positions)].T:
            sketches = mix64(sketches + selected_kmers)
        return sketches.view(np.int64)


def _count_prior_occurrences(values: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each element's value."""
    sorted_values = np.sort(values)
    prior_counts = np.zeros(len(values), np.uint64)
    if (sorted_values[1:] == sorted_values[:-1]).any():
        order = np.argsort(values, kind="stable")
        prior_counts[order] = np.arange(len(values)) - np.searchsorted(
            sorted_values, sorted_values
        )
    return prior_counts


def _parity_bits(words: np.ndarray) -> np.ndarray:
    """Build a parity bitmap. Each word occurrence flips one bit, so an edit flips at most two."""
    n_bits = 64 * _PARITY_LONGS
    counts = np.bincount(
        (words + _count_prior_occurrences(words)).view(np.int64) % n_bits,
        minlength=n_bits,
    )
    return np.packbits(counts & 1).view(np.int64)


@materialized
def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    sketcher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns ``doc_id``, `DOC_KEY`, ``class_id``, ``class_size`` and ``kept`` for each input row.

    Edit similarity is one minus the word-level edit distance divided by the longer text's word
    count; ``threshold`` is inclusive. The earliest document in a cluster is marked ``kept``, and
    its id is the ``class_id``. Texts are never truncated for sketching or alignment.

    Null, empty and blank texts form one cluster. Null and tied ids are ordered by `DOC_KEY`, so
    ``class_id`` is null only if every id in the cluster is null. Duplicate rows each count towards
    ``class_size`` and get the same ``kept`` value. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")

    def compute_signatures(texts: list[bytes]) -> Columns:
        hashed_texts = [hash_words(text) for text in texts]
        return {
            "digest": [xxh3_128_digest(words.tobytes()) for words in hashed_texts],
            "n_words": [len(words) for words in hashed_texts],
            "parity": [_parity_bits(words) for words in hashed_texts],
            "buckets": [sketcher.sketches(words) for words in hashed_texts],
        }

    texts = docs.select(
        "doc_id", F.struct(*doc_key_columns()).alias("id"), text_bytes()
    )
    schema = (
        "digest BINARY, n_words BIGINT, parity ARRAY<BIGINT>, buckets ARRAY<BIGINT>"
    )
    signatures = materialize(map_texts(texts, compute_signatures, schema))
    earliest = F.min(F.struct("id", "doc_id", "n_words", "parity", "buckets")).alias(
        "earliest"
    )
    distinct = materialize(
        signatures.groupBy("digest")
        .agg(earliest, F.count("*").alias("n_rows"))
        .select("digest", "n_rows", "earliest.*")
    )
    components = _cluster_texts(distinct, texts, 1 - Fraction(str(threshold)))

    clustered = materialize(
        _with_component(distinct.drop("n_words", "parity", "buckets"), components)
    )
    clusters = clustered.groupBy("component").agg(
        F.min("doc_id").alias("class_id"), F.sum("n_rows").alias("class_size")
    )
    clusters_by_digest = lookup_join(
        clustered.select("digest", "component"), clusters, ["component"]
    )
    return signatures.join(clusters_by_digest, "digest", "left").select(
        "doc_id", "id.*", "class_id", "class_size", F.expr("id = component AS kept")
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's ``component``, defaulting to its own ``id`` when there is no match."""
    joined = df.join(components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


@materialized
def _cluster_texts(
    distinct: DataFrame, texts: DataFrame, edit_share: Fraction
) -> DataFrame:
    """Return ``(id, component)`` for each distinct text connected to an earlier one."""
    postings = distinct.select("id", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        postings.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = materialize(
        postings.join(hint_shuffle_hash(shared_buckets), "bucket", "left_semi")
    )
    profiles = distinct.select("id", "n_words", "parity")
    profiles = materialize(profiles.join(members, "id", "left_semi"))
    candidate_texts = texts.select("id", "text").join(
        hint_shuffle_hash(profiles), "id", "left_semi"
    )
    candidate_texts = materialize(candidate_texts.dropDuplicates(["id"]))

    min_ids = members.groupBy("bucket").agg(F.min("id").alias("a"))
    bucket_pairs = lookup_join(members, min_ids, ["bucket"], "inner").select(
        "a", F.col("id").alias("b")
    )
    pairs = materialize(bucket_pairs.filter("a != b").distinct())
    components = connected_components(
        _filter_by_edit_distance(pairs, profiles, candidate_texts, edit_share)
    )

    clustered_members = materialize(_with_component(members, components))
    candidate_members = _find_candidate_members(clustered_members, profiles, edit_share)
    edges = _find_cross_component_edges(candidate_members, candidate_texts, edit_share)
    return (
        components if edges.isEmpty() else connected_components(edges.union(components))
    )


@materialized
def _find_candidate_members(
    members: DataFrame, profiles: DataFrame, edit_share: Fraction
) -> DataFrame:
    """Return the bucket members that could match a member of another component.

    Only texts outside the bucket's largest component become probes (``seeks`` is true); the other
    rows are their potential targets. Word counts and parity bits give a lower bound on the edit
    distance, and each semi join stops at the first match that passes this filter.
    """
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.count("*").alias("parts"),
        )
        .filter("parts > 1")
    )
    candidates = materialize(
        lookup_join(members, mixed_buckets, ["bucket"], "inner")
        .join(profiles, "id")
        .withColumn("main", F.expr("component = largest.component"))
        .drop("largest", "parts")
    )
    is_cross_component = F.expr(
        "x.bucket = y.bucket AND (y.main OR y.component < x.component)"
    )
    join_condition = is_cross_component & _passes_edit_bounds(edit_share)
    probe_side = candidates.filter("NOT main").alias("x")
    target_side = force_shuffle_join(candidates).alias("y")
    probes = materialize(probe_side.join(target_side, join_condition, "left_semi"))
    targets = target_side.join(probes.alias("x"), join_condition, "left_semi")
    columns = ["bucket", "id", "component", "n_words"]
    return probes.selectExpr(*columns, "true AS seeks").union(
        targets.selectExpr(*columns, "false")
    )


def _passes_edit_bounds(edit_share: Fraction) -> Column:
    hamming_distance = sum(
        F.expr(f"bit_count(x.parity[{n}] ^ y.parity[{n}])")
        for n in range(_PARITY_LONGS)
    )
    length_diff = F.abs(F.col("x.n_words") - F.col("y.n_words"))
    scaled_max_edits = F.greatest("x.n_words", "y.n_words") * edit_share.numerator
    return (length_diff * edit_share.denominator <= scaled_max_edits) & (
        (length_diff + hamming_distance) * edit_share.denominator
        <= 2 * scaled_max_edits
    )


def _is_similar(left: np.ndarray, right: np.ndarray, edit_share: Fraction) -> bool:
    """Check whether the edit distance is at most ``edit_share`` of the longer text's word count.

    The common prefix and suffix do not affect the distance and are trimmed. The remaining length is
    an upper bound and the number of unmatched words a lower bound. Alignment runs only when these
    bounds are inconclusive.
    """
    max_edits = int(edit_share * max(len(left), len(right)))
    for _ in range(2):
        min_len = min(len(left), len(right))
        prefix_len = np.append(left[:min_len] != right[:min_len], True).argmax()
        left = left[prefix_len:][::-1]
        right = right[prefix_len:][::-1]
    max_len = max(len(left), len(right))
    if max_len <= max_edits:
        return True
    common_words = np.intersect1d(
        left + _count_prior_occurrences(left),
        right + _count_prior_occurrences(right),
        assume_unique=True,
    )
    return (
        max_len - len(common_words) <= max_edits
        and banded_distance(left, right, max_edits) is not None
    )


@materialized
def _filter_by_edit_distance(
    pairs: DataFrame, profiles: DataFrame, texts: DataFrame, edit_share: Fraction
) -> DataFrame:
    """Keep pairs ``(a, b)`` whose edit distance is at most ``edit_share`` of the larger word count.

    Pairs are hash-partitioned by both ids into a grid of tiles of about `_TILE_WORDS` words. A text
    is shuffled and hashed once per tile, however many of that tile's pairs it appears in.
    """
    candidate_pairs, totals = materialize_with_totals(
        pairs.join(profiles.alias("x"), F.expr("a = x.id"))
        .join(profiles.alias("y"), F.expr("b = y.id") & _passes_edit_bounds(edit_share))
        .selectExpr("a", "b", "x.n_words + y.n_words AS n_words"),
        n_words=F.sum("n_words"),
    )
    n_blocks = isqrt((totals["n_words"] or 0) // _TILE_WORDS) + 1
    block_a, block_b = (F.pmod(F.xxhash64(id_col), F.lit(n_blocks)) for id_col in "ab")
    tiled_pairs = candidate_pairs.select(
        (block_a * n_blocks + block_b).alias("tile"), "a", "b"
    )
    required_ids = tiled_pairs.selectExpr(
        "tile AS to_tile", "explode(array(a, b)) AS id"
    ).distinct()
    pairs_by_tile = repartition_for_fanout(tiled_pairs, ["tile"]).groupBy("tile")
    texts_by_tile = repartition_for_fanout(
        required_ids.join(texts, "id"), ["to_tile"]
    ).groupBy("to_tile")

    def verify_pairs(tile_pairs: pa.Table, tile_texts: pa.Table) -> pa.Table:
        words_by_id = dict(
            zip(
                _keys(tile_texts["id"]),
                (hash_words(text.as_py()) for text in tile_texts["text"]),
            )
        )
        id_pairs = zip(_keys(tile_pairs["a"]), _keys(tile_pairs["b"]))
        is_match = [
            _is_similar(words_by_id[a], words_by_id[b], edit_share) for a, b in id_pairs
        ]
        return tile_pairs.select(["a", "b"]).filter(is_match)

    ship_package(pairs.sparkSession)
    return pairs_by_tile.cogroup(texts_by_tile).applyInArrow(
        verify_pairs, tiled_pairs.select("a", "b").schema
    )


def _keys(ids: pa.ChunkedArray) -> list[tuple[int, ...]]:
    return list(zip(*(field.to_pylist() for field in ids.flatten())))


@materialized
def _find_cross_component_edges(
    contested: DataFrame, texts: DataFrame, edit_share: Fraction
) -> DataFrame:
    """Return edges ``(a, b)`` connecting all components that have similar texts in a shared bucket.

    Texts are hash-partitioned into blocks. Each tile holds the probes from one block and their
    targets from another, so a pair is compared once however many buckets it shares, and is never
    materialized as a row.
    """
    opposite_counts = contested.groupBy("bucket", F.expr("NOT seeks AS seeks")).count()
    workloads = lookup_join(
        contested, opposite_counts, ["bucket", "seeks"], "inner"
    ).groupBy("id", "seeks")
    (n_words,) = (
        workloads.agg(F.expr("max(count * n_words) AS load")).agg(F.sum("load")).first()
    )
    n_blocks = isqrt((n_words or 0) // _TILE_WORDS) + 1

    with_blocks = contested.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    )
    opposite_blocks = with_blocks.groupBy("bucket", F.expr("NOT seeks AS seeks")).agg(
        F.collect_set("block").alias("facing")
    )
    block_assignments = (
        lookup_join(with_blocks, opposite_blocks, ["bucket", "seeks"], "inner")
        .groupBy("id", "component", "seeks", "block")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.array_distinct(F.flatten(F.collect_list("facing"))).alias("facing"),
        )
    )
    tile = F.expr(
        f"IF(seeks, block * {n_blocks} + other, other * {n_blocks} + block) AS tile"
    )
    replicated_texts = (
        block_assignments.join(texts, "id")
        .withColumn("other", F.explode("facing"))
        .select(tile, "component", "seeks", "buckets", "text")
    )

    def find_tile_edges(tile_texts: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile_texts, edit_share)

    ship_package(contested.sparkSession)
    schema = contested.selectExpr("component AS a", "component AS b").schema
    return (
        repartition_for_fanout(replicated_texts, ["tile"])
        .groupBy("tile")
        .applyInArrow(find_tile_edges, schema)
    )


def _find_spanning_edges(tile_texts: pa.Table, edit_share: Fraction) -> pa.Table:
    """Return edges between a tile's components, skipping pairs that are already connected."""
    words = [hash_words(text.as_py()) for text in tile_texts["text"]]
    tagged_words = [np.sort(text + _count_prior_occurrences(text)) for text in words]
    buckets = tile_texts["buckets"].to_pylist()
    is_probe = tile_texts["seeks"].to_numpy()
    components = _keys(tile_texts["component"])
    label_by_component = {
        component: label for label, component in enumerate(components)
    }
    labels = np.array([label_by_component[component] for component in components])
    targets_by_bucket = defaultdict(list)
    for row in np.flatnonzero(~is_probe).tolist():
        for bucket in buckets[row]:
            targets_by_bucket[bucket].append(row)

    edges = []
    for row in np.flatnonzero(is_probe):
        for target in set().union(
            *(targets_by_bucket[bucket] for bucket in buckets[row])
        ):
            if (
                labels[row] != labels[target]
                and _has_min_overlap(
                    tagged_words[row], tagged_words[target], edit_share
                )
                and _is_similar(words[row], words[target], edit_share)
            ):
                labels[labels == labels[row]] = labels[target]
                edges.append((row, target))
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [tile_texts["component"].take(rows) for rows in endpoints], names=["a", "b"]
    )


def _has_min_overlap(left: np.ndarray, right: np.ndarray, edit_share: Fraction) -> bool:
    """Check whether at most ``edit_share`` of the larger sorted set is missing from the other."""
    merged = np.sort(np.append(left, right), kind="stable")
    max_len = max(len(left), len(right))
    n_missing = max_len - np.count_nonzero(merged[1:] == merged[:-1])
    return n_missing <= max_len * edit_share.numerator // edit_share.denominator


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep one row per cluster, with all its columns. Exact duplicate rows are also removed."""
    duplicate_keys = (
        near_duplicate_classes(docs, threshold)
        .filter("NOT kept")
        .select(*DOC_KEY)
        .distinct()
    )
    unique_docs = docs.select(
        F.struct("*").alias("doc"), *doc_key_columns()
    ).dropDuplicates(DOC_KEY)
    return unique_docs.join(duplicate_keys, DOC_KEY, "left_anti").select("doc.*")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster id, cluster size and ``kept`` flag."""
    return near_duplicate_classes(read_documents(spark, data_dir)).drop(*DOC_KEY)
