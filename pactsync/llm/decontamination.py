"""Find benchmark passages in a corpus using word-level Wu-Manber multi-pattern search.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994). The alphabet is the
benchmark's vocabulary. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. The search tables are broadcast, so the corpus is scanned without a shuffle. A benchmark
that is too large for one broadcast is split into partitions that are searched separately.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import chain, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.arrays import get_lengths, mix64, expand_ranges, get_start_offsets
from pactsync.llm.corpus import (
    BENCHMARK_TABLE,
    DOC_KEY,
    doc_key_columns,
    read_documents,
    text_bytes,
    join_doc_results,
)
from pactsync.llm.tasks import Columns, map_texts, list_column
from pactsync.sources.tables import read_table
from pactsync.workspace import materialize

WINDOW_WORDS = 10
MAX_PARTITION_BYTES = 4 << 20

# DuckDB SQL equivalent of `benchmark_contamination`.
CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_doc, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), words AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, item_id, is_doc, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM words WHERE NOT is_doc AND len(words) > 0
), windows AS (
    SELECT row_id, item_id, is_doc, width, start,
        array_to_string(words[start:start + width - 1], ' ') AS phrase
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS start FROM words, widths
          WHERE is_doc OR width = least(len(words), 10))
), hits AS (
    SELECT row_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc.row_id, item.item_id, unnest(range(doc.start, doc.start + doc.width)) AS place
          FROM windows doc JOIN windows item USING (phrase) WHERE doc.is_doc AND NOT item.is_doc)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (row_id) WHERE is_doc
"""

_BLOCK_WORDS = 3
_LANE_WORDS = 128
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing ASCII letters."""
    return text.lower().translate(_SEPARATORS_TO_SPACES).split()


class ShiftTable:
    """Wu-Manber lookup tables for equal-length patterns, given as rows of word IDs."""

    def __init__(self, windows: np.ndarray, item_indices: np.ndarray):
        self.patterns, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        postings = np.unique(
            np.column_stack([pattern_ids.ravel(), item_indices]), axis=0
        )
        self._items = postings[:, 1]
        self._item_counts = np.bincount(postings[:, 0])
        self._item_starts = get_start_offsets(self._item_counts)

        self.width = windows.shape[1]
        self._block = min(_BLOCK_WORDS, self.width)
        self._bits = min(24, self.patterns.size.bit_length() + 3)
        word_ids = self.patterns.ravel()
        ends = np.arange(self.width - 1, len(word_ids), self.width)
        max_shift = self.width - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for distance in reversed(range(max_shift)):
            self._shifts[self._hash_blocks(word_ids, ends - distance)] = distance
        keys = self._bucket_keys(word_ids, ends)
        self._by_bucket = np.argsort(keys)
        self._keys = keys[self._by_bucket]

    def search(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern ID of each match."""
        ends = self._possible_ends(word_ids)
        keys = self._bucket_keys(word_ids, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(ends - self.width + 1, bucket_sizes)
        pattern_ids = self._by_bucket[expand_ranges(bucket_starts, bucket_sizes)]
        for offset in range(self.width):
            is_match = word_ids[starts + offset] == self.patterns[pattern_ids, offset]
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def items_of(self, patterns: np.ndarray) -> np.ndarray:
        """Return the indices of the benchmark items that contain any of the given patterns."""
        patterns = np.unique(patterns)
        return self._items[
            expand_ranges(self._item_starts[patterns], self._item_counts[patterns])
        ]

    def _possible_ends(self, word_ids: np.ndarray) -> np.ndarray:
        """Find candidate match end positions with a vectorized scan, using one cursor per lane."""
        cursors = np.arange(self.width - 1, len(word_ids), _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(word_ids))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._hash_blocks(word_ids, cursors)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def _hash_blocks(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block):
            hashes = mix64(hashes + word_ids[ends - offset])
        return (hashes >> np.uint64(64 - self._bits)).astype(np.int64)

    def _bucket_keys(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build lookup keys that bucket by suffix block hash, then by prefix block hash."""
        prefix_hashes = self._hash_blocks(word_ids, ends - self.width + self._block)
        return self._hash_blocks(word_ids, ends) << self._bits | prefix_hashes


class BenchmarkSearch:
    """Search index over benchmark word windows, with one `ShiftTable` per window length.

    Separate tables prevent one short item from reducing the shift distance for all the others.
    """

    def __init__(self, items: Iterable[tuple[str | None, bytes]], window_words: int):
        self._item_ids: list[str | None] = []
        # Word ID 0 is reserved for out-of-vocabulary words.
        self._numbers: dict[bytes, int] = {}
        by_width: dict[int, dict[int, np.ndarray]] = defaultdict(dict)
        for index, (item_id, text) in enumerate(items):
            self._item_ids.append(item_id)
            ids = [
                self._numbers.setdefault(w, len(self._numbers) + 1)
                for w in split_words(text)
            ]
            if width := min(len(ids), window_words):
                word_ids = np.array(ids, np.uint32)
                by_width[width][index] = np.lib.stride_tricks.sliding_window_view(
                    word_ids, width
                )
        self._tables = [
            ShiftTable(
                np.vstack([*by_item.values()]),
                np.repeat([*by_item], [*map(len, by_item.values())]),
            )
            for by_item in by_width.values()
        ]

    def describe(self, texts: list[bytes]) -> Columns:
        """Return the word count, matched word positions and matched item IDs for each text."""
        # An empty sentinel word after each text prevents matches across document boundaries.
        tokenized = [[*split_words(text), b""] for text in texts]
        lengths = get_lengths(tokenized)
        offsets = get_start_offsets(lengths)
        word_id_iter = map(self._numbers.get, chain.from_iterable(tokenized), repeat(0))
        word_ids = np.fromiter(word_id_iter, np.uint32, lengths.sum())

        is_hit = np.zeros(len(word_ids), bool)
        item_ids: list[set[str | None]] = [set() for _ in texts]
        for table in self._tables:
            starts, pattern_ids = table.search(word_ids)
            for offset in range(table.width):
                is_hit[starts + offset] = True
            rows = np.searchsorted(offsets, starts, "right") - 1
            for row in np.unique(rows):
                item_indices = np.unique(table.items_of(pattern_ids[rows == row]))
                item_ids[row].update(self._item_ids[index] for index in item_indices)
        n_hit = np.add.reduceat(is_hit, offsets, dtype=np.int64)
        return {
            "n_words": lengths - 1,
            "hit_words": list_column(
                n_hit, np.flatnonzero(is_hit) - np.repeat(offsets, n_hit)
            ),
            "item_ids": [sorted(ids - {None}) for ids in item_ids],
        }


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_part_bytes: int = MAX_PARTITION_BYTES,
) -> DataFrame:
    """Return ``doc_id``, `DOC_KEY`, ``n_words``, ``hit_words`` and ``item_ids`` for each document.

    A window is ``window_words`` consecutive words of a benchmark item ``(item_id, text)``, or the
    whole item if it is shorter. ``hit_words`` holds the zero-based positions of words covered by a
    matching window, and ``item_ids`` the sorted string IDs of all items containing those windows.

    Null and empty texts in either input have no words. Texts are never truncated. An item with a
    null ID still matches but is omitted from ``item_ids``, which is deduplicated. Each row of
    ``docs`` produces one output row regardless of its ID. An empty benchmark produces no matches.
    """
    texts = docs.select("doc_id", *doc_key_columns(), text_bytes())
    items = benchmark.select(F.col("item_id").cast("string"), text_bytes()).distinct()
    first_result, *other_results = (
        _search_benchmark_items(texts, part, window_words)
        for part in _partition_by_size(items, max_part_bytes)
    )
    if not other_results:
        return first_result
    other_hits = (
        reduce(DataFrame.union, other_results)
        .filter("size(hit_words) > 0")
        .distinct()
        .groupBy(*DOC_KEY)
        .agg(
            F.collect_list("hit_words").alias("words"),
            F.collect_list("item_ids").alias("ids"),
        )
    )
    merge_template = "array_sort(array_union({}, coalesce(flatten({}), array()))) AS {}"
    return first_result.join(materialize(other_hits), DOC_KEY, "left").selectExpr(
        "doc_id",
        *DOC_KEY,
        "n_words",
        merge_template.format("hit_words", "words", "hit_words"),
        merge_template.format("item_ids", "ids", "item_ids"),
    )


def _partition_by_size(
    items: DataFrame, max_bytes: int, seed: int = 0
) -> list[DataFrame]:
    """Recursively hash-partition items until each partition fits ``max_bytes`` or has one item."""
    n_items, total_bytes = items.selectExpr(
        "count(*)", "sum(length(text) + coalesce(octet_length(item_id), 0) + 1)"
    ).first()
    if n_items <= 1 or total_bytes <= max_bytes:
        return [items] if n_items or not seed else []
    n_parts = math.ceil(1.1 * total_bytes / max_bytes)
    part_id = F.pmod(F.xxhash64("item_id", "text", F.lit(seed)), F.lit(n_parts))
    parts = (
        _partition_by_size(items.filter(part_id == n), max_bytes, seed + 1)
        for n in range(n_parts)
    )
    return list(chain.from_iterable(parts))


def _search_benchmark_items(
    texts: DataFrame, items: DataFrame, window_words: int
) -> DataFrame:
    index = BenchmarkSearch(
        ((row[0], bytes(row[1])) for row in items.collect()), window_words
    )
    broadcast_index = texts.sparkSession.sparkContext.broadcast(index)
    schema = "n_words BIGINT, hit_words ARRAY<BIGINT>, item_ids ARRAY<STRING>"
    return map_texts(texts, lambda chunk: broadcast_index.value.describe(chunk), schema)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving all columns."""
    hits = find_benchmark_passages(docs, benchmark).filter("size(hit_words) > 0")
    contaminated_keys = materialize(hits.select(*DOC_KEY).distinct())
    return join_doc_results(docs, contaminated_keys, "left_anti").select("doc.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contamination metrics and a digest of the matched item IDs for each document."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, BENCHMARK_TABLE)
    return find_benchmark_passages(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )
