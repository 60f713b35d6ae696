"""Exact substring deduplication: remove long substrings that also start earlier in the corpus.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded to co-locate equal
substrings. A *window* is a substring of the minimum match length. Its *anchor* is the shorter
substring within it that has the smallest hash, so equal windows have equal anchors. A *segment* is
a run of windows with the same anchor, and the anchor is the shard key. Equal windows are adjacent
in a shard's suffix array.

Three optimizations reduce shard and shuffle sizes without changing the result:

- An anchor that occurs once has no duplicates, so its text is never shuffled.
- Identical segments are combined map-side, and only the earliest is added to the shard.
- A skewed anchor with too many distinct segments is resharded using the full window as the key.

Hashes are used only for partitioning. Every removal is based on a byte-level comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.arrays import (
    GOLDEN_RATIO_64,
    read_uint64_windows,
    get_lengths,
    mix64,
    get_sequence_indices,
    expand_ranges,
    find_runs,
    get_start_offsets,
)
from pactsync.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    hint_shuffle_hash,
    read_documents,
    text_bytes,
)
from pactsync.llm.spans import SPAN_SCHEMA, remove_spans
from pactsync.llm.suffix_array import suffix_arrays
from pactsync.llm.tasks import Columns, map_chunks
from pactsync.operators.joins import repartition_for_fanout
from pactsync.workspace import materialize, materialized

WINDOW_BYTES = 100
ANCHOR_BYTES = 24
MAX_SHARD_SEGMENTS = 64

_POSITION_KEY = [*DOC_KEY, "start"]
_WINDOWS_PER_BLOCK = 1 << 18
_WINDOWS_PER_PERIODIC_SEGMENT = 128
_POSITION_BITS = np.uint64(24)


def remove_repeated_strings(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    max_shard_segments: int = MAX_SHARD_SEGMENTS,
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    Each input row yields its removed ``spans`` and its remaining bytes, ``kept``. A byte is removed
    if it is in a substring of ``window_bytes`` that also starts in an earlier document, or earlier
    in the same one; the two occurrences may overlap. Matches are found in the original input and
    never cross document boundaries. ``kept`` is binary because a span may split a character.

    Null text is treated as empty, and long texts are not truncated. Null and duplicate IDs are
    ordered by `DOC_KEY`; identical rows do not count as duplicates of each other. Empty input
    returns no rows.
    """
    if window_bytes < 8:
        raise ValueError("A window must have at least 8 bytes")
    last_start = F.length("text") - window_bytes
    block_starts = F.sequence(
        F.lit(0).cast("bigint"), last_start, F.lit(_WINDOWS_PER_BLOCK)
    )
    block_text = F.substring(
        "text", F.col("start") + 1, _WINDOWS_PER_BLOCK + window_bytes - 1
    )
    blocks_df = (
        docs.select(*doc_key_columns(), text_bytes())
        .filter(last_start >= 0)
        .withColumn("start", F.explode(block_starts))
        .select(*_POSITION_KEY, block_text.alias("text"))
    )
    anchor_bytes = min(ANCHOR_BYTES, max(window_bytes // 3, 8))
    return remove_spans(
        docs,
        _find_duplicate_spans(
            blocks_df, window_bytes, anchor_bytes, max_shard_segments
        ),
    )


@materialized
def _find_duplicate_spans(
    pieces: DataFrame, window: int, anchor_bytes: int, max_segments: int
) -> DataFrame:
    """Return spans covering every window in ``pieces`` that also occurs at an earlier position."""
    segments_df = _find_candidate_segments(pieces, window, anchor_bytes)
    distinct_df = materialize(
        segments_df.groupBy("anchor", "n_anchors", "text")
        .agg(F.min(F.struct(*_POSITION_KEY)).alias("place"))
        .select("anchor", "n_anchors", "text", "place.*")
    )
    spans_df = segments_df.select(
        *_POSITION_KEY, (F.col("start") + F.col("length")).alias("end")
    )
    spans_df = spans_df.join(hint_shuffle_hash(distinct_df), _POSITION_KEY, "left_anti")

    sizes_df = materialize(_find_repeated_anchors(distinct_df))
    # A full-window anchor has few distinct segments, so it needs no further skew handling.
    is_skewed = F.col("size") > max_segments if anchor_bytes < window else F.lit(False)

    def filter_segments(anchors_df: DataFrame) -> DataFrame:
        return distinct_df.join(hint_shuffle_hash(anchors_df), "anchor", "left_semi")

    if not sizes_df.filter(is_skewed).isEmpty():
        skewed_df = repartition_for_fanout(
            filter_segments(sizes_df.filter(is_skewed)).select(*_POSITION_KEY, "text"),
            _POSITION_KEY,
        )
        spans_df = spans_df.union(
            _find_duplicate_spans(materialize(skewed_df), window, window, max_segments)
        )
    return spans_df.union(
        _search_shards(
            materialize(filter_segments(sizes_df.filter(~is_skewed))), window
        )
    )


def _find_repeated_anchors(segments_df: DataFrame) -> DataFrame:
    return (
        segments_df.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("size"))
        .filter("size > 1")
    )


@materialized
def _find_candidate_segments(
    pieces: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, with their positions and bytes."""
    bounds_df = _find_candidate_bounds(pieces, window, anchor_bytes)
    return (
        pieces.join(hint_shuffle_hash(bounds_df), _POSITION_KEY)
        .select(*_POSITION_KEY, "text", F.inline("cuts"))
        .withColumn("text", F.substring("text", F.col("offset") + 1, F.col("length")))
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("offset")
    )


@materialized
def _find_candidate_bounds(
    pieces: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    def segment_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            row_indices, columns = _split_segments(
                chunk["text"].to_pylist(), window, anchor_bytes
            )
            yield {
                **{name: chunk[name].take(row_indices) for name in _POSITION_KEY},
                **columns,
            }

    schema = f"{DOC_KEY_SCHEMA}, start BIGINT, offset INT, length INT, anchor BIGINT, n_anchors INT"
    bounds_df = materialize(map_chunks(pieces, segment_chunks, schema))
    repeated_anchors_df = materialize(
        _find_repeated_anchors(bounds_df).select("anchor")
    )
    return (
        bounds_df.join(hint_shuffle_hash(repeated_anchors_df), "anchor", "left_semi")
        .groupBy(*_POSITION_KEY)
        .agg(
            F.collect_set(F.struct("offset", "length", "anchor", "n_anchors")).alias(
                "cuts"
            )
        )
        .withColumn("cuts", F.sort_array("cuts"))
    )


def _split_segments(
    texts: list[bytes], window: int, anchor_bytes: int
) -> tuple[np.ndarray, Columns]:
    """Split texts into segments and return each segment's text index, bounds and anchor.

    Every text must be at least one window long. ``n_anchors`` is greater than one where the text is
    periodic and the anchor repeats within the segment.
    """
    data, sizes = b"".join(texts), get_lengths(texts)
    hashes = _hash_windows(data, anchor_bytes)
    anchor_positions = _leftmost_minima(hashes, window - anchor_bytes + 1)

    text_starts = get_start_offsets(sizes)
    start_limits = text_starts + sizes - window + 1
    is_boundary = np.ones(len(anchor_positions) + 1, bool)
    is_boundary[1:-1] = anchor_positions[1:] != anchor_positions[:-1]
    is_boundary[text_starts] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(text_starts, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < start_limits[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]

    anchors = hashes[anchor_positions[starts]].view(np.int64)
    offsets = starts - text_starts[rows]
    run_starts, n_anchors = find_runs(
        rows, anchors, offsets // _WINDOWS_PER_PERIODIC_SEGMENT
    )
    return rows[run_starts], {
        "offset": offsets[run_starts],
        "length": stops[run_starts + n_anchors - 1] - starts[run_starts] + window - 1,
        "anchor": anchors[run_starts],
        "n_anchors": n_anchors,
    }


def _hash_windows(data: bytes, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` bytes."""
    words = mix64(read_uint64_windows(data))
    count = len(data) - length + 1
    hashes = words[length - 8 :][:count].copy()
    for offset in range(0, length - 8, 8):
        hashes *= GOLDEN_RATIO_64
        hashes += words[offset : offset + count]
    return hashes


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, comparing only high bits."""
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.view(np.int64) & (1 << int(_POSITION_BITS)) - 1


def _search_shards(segments_df: DataFrame, window: int) -> DataFrame:
    """Concatenate each shard's segments in corpus order and find duplicates with a suffix array."""

    def find_spans(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            positions = chunk["places"].flatten()
            lengths = positions.field("length").to_numpy().astype(np.int64)
            segment_indices, offsets = _find_duplicate_windows(
                chunk["text"].to_pylist(), lengths, window
            )
            run_starts, run_lengths = find_runs(
                segment_indices, offsets - np.arange(len(offsets))
            )
            key_columns = {
                name: positions.field(name).to_numpy()[segment_indices[run_starts]]
                for name in _POSITION_KEY
            }
            starts = key_columns["start"] + offsets[run_starts]
            yield {
                **key_columns,
                "start": starts,
                "end": starts + run_lengths + window - 1,
            }

    shards_df = (
        repartition_for_fanout(segments_df, ["anchor"])
        .groupBy("anchor")
        .agg(
            F.sort_array(F.collect_list(F.struct(*_POSITION_KEY, "text"))).alias(
                "parts"
            )
        )
        .selectExpr(
            "aggregate(parts, X'', (text, part) -> concat(text, part.text)) AS text",
            "transform(parts, part -> struct(part.doc_rank, part.doc_tag, part.start,"
            " length(part.text) AS length)) AS places",
        )
        # Suffix sorting is vectorized across shards, so it is fastest on shards of similar length.
        .sortWithinPartitions(F.length("text"))
    )
    return map_chunks(shards_df, find_spans, SPAN_SCHEMA, 1 << 19)


def _find_duplicate_windows(
    shards: list[bytes], lengths: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and offset of each window that also occurs earlier in its shard."""
    data = b"".join(shards)
    segment_starts = get_start_offsets(lengths)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[expand_ranges(segment_starts, lengths - window + 1)] = True
    suffixes = suffix_arrays(shards)
    suffixes = suffixes[is_window_start[suffixes]]

    windows = np.ndarray(len(data) - window + 1, f"S{window}", data, strides=(1,))
    run_starts, run_lengths = find_runs(windows[suffixes])
    duplicate_starts = np.sort(
        suffixes[
            suffixes > np.repeat(np.minimum.reduceat(suffixes, run_starts), run_lengths)
        ]
    )
    segment_indices = get_sequence_indices(lengths)[duplicate_starts]
    return segment_indices, duplicate_starts - segment_starts[segment_indices]


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document stats for 100-byte substring deduplication and a hash of the result."""
    return remove_repeated_strings(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
