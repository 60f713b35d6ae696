"""Deduplicate passages by hashing lines, paragraphs, sentences or word windows.

Each unit is normalized and hashed. Digests are grouped across the corpus, the best-ranked
occurrence of each is retained, and the rest are removed at their original offsets. This shuffles
only digests and offsets, and hot keys are reduced by map-side aggregation first.

Short units such as "Yes." repeat by chance, so they are hashed with the following units and again
with the preceding ones. Sentences are hashed in addition to lines because passages are often pasted
mid-line, where line hashes miss them. Word windows catch passages that contain no complete
sentence. They are selected by content (Schleimer et al., "Winnowing", 2003), which guarantees that
a long duplicate contains one.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from pactsync.llm.arrays import (
    read_uint64_windows,
    get_lengths,
    mix64,
    get_sequence_indices,
)
from pactsync.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    hint_shuffle_hash,
    read_documents,
    text_bytes,
)
from pactsync.llm.spans import SPAN_SCHEMA, remove_spans
from pactsync.llm.tasks import Columns, map_chunks
from pactsync.operators.joins import lookup_join
from pactsync.workspace import materialize, materialized

# The delimiter for each unit type. It is part of the unit and is removed with it.
UNIT_END_PATTERNS = {
    "paragraph": re.compile(rb"\n[ \t\r]*\n\s*"),
    "line": re.compile(rb"\n"),
    "sentence": re.compile(rb"[.!?\n](?:(?<=\n)|\s+)"),
}
WINDOW = "window"
UNITS = ("line", "sentence", WINDOW)
MIN_WORDS = 5
# Duplicates of at least twice this many words are removed, leaving under one window at each end.
WINDOW_WORDS = 25

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SEPARATORS = (string.punctuation + string.whitespace + "\x1c\x1d\x1e\x1f").encode()
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Non-ASCII whitespace, encoded as UTF-8.
_UNICODE_SPACE_PATTERN = re.compile(
    rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)

# A unit's start and exclusive end word indices, followed by its start and end byte offsets.
_Extent = tuple[int, int, int, int]


def hash_units(
    text: bytes, units: Sequence[str], min_words: int
) -> dict[tuple[int, int], bytes]:
    """Return the 128-bit digest of each unit in a UTF-8 text, keyed by start and end offset.

    Case, ASCII punctuation and repeated whitespace are ignored. If several unit types cover the
    same word range, only the first in ``units`` is used, so a passage cannot match itself.
    """
    cleaned = _UNICODE_SPACE_PATTERN.sub(
        lambda match: b" " * len(match[0]), text.translate(_SEPARATORS_TO_SPACES)
    )
    normalized = " ".join(
        [*cleaned.decode(errors="replace").casefold().split(), ""]
    ).encode()
    word_starts, word_ends = _find_word_bounds(cleaned)
    normalized_starts = np.append(_find_word_bounds(normalized)[0], len(normalized))
    spans = {}
    for unit in units:
        if unit == WINDOW:
            extents = _winnow_windows(
                normalized, normalized_starts, word_starts, word_ends
            )
        else:
            extents = _iter_delimited_units(
                text, UNIT_END_PATTERNS[unit], word_starts, min_words
            )
        for first_word, stop_word, start, end in extents:
            spans.setdefault((first_word, stop_word), (start, end))
    return {
        span: xxh3_128_digest(
            normalized[normalized_starts[first_word] : normalized_starts[stop_word]]
        )
        for (first_word, stop_word), span in spans.items()
    }


def _find_word_bounds(text: bytes) -> np.ndarray:
    """Return the start and end offsets of space-delimited words."""
    in_word = np.frombuffer(b" " + text + b" ", np.uint8) != ord(" ")
    return np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T


def _iter_delimited_units(
    text: bytes, delimiter: re.Pattern[bytes], word_starts: np.ndarray, min_words: int
) -> Iterator[_Extent]:
    """Yield units split on ``delimiter``, extending short ones each way to reach ``min_words``."""
    boundaries = [0, *(match.end() for match in delimiter.finditer(text)), len(text)]
    word_offsets = np.searchsorted(word_starts, boundaries).tolist()
    for index, (first_word, stop_word) in enumerate(pairwise(word_offsets)):
        if stop_word - first_word >= min_words:
            yield first_word, stop_word, boundaries[index], boundaries[index + 1]
        elif stop_word > first_word:
            if (end_index := bisect_left(word_offsets, first_word + min_words)) < len(
                boundaries
            ):
                yield first_word, word_offsets[end_index], boundaries[
                    index
                ], boundaries[end_index]
            if (
                start_index := bisect_right(word_offsets, stop_word - min_words) - 1
            ) >= 0:
                yield word_offsets[start_index], stop_word, boundaries[
                    start_index
                ], boundaries[index + 1]


def _winnow_windows(
    normalized: bytes,
    normalized_starts: np.ndarray,
    word_starts: np.ndarray,
    word_ends: np.ndarray,
) -> Iterator[_Extent]:
    """Yield the minimum-hash word n-gram among every n consecutive ones (n = `WINDOW_WORDS`)."""
    if len(word_starts) < 2 * WINDOW_WORDS - 1:
        return
    byte_windows = read_uint64_windows(normalized)
    prefixes = byte_windows[normalized_starts[:-WINDOW_WORDS]]
    suffixes = byte_windows[normalized_starts[WINDOW_WORDS:] - 8]
    min_offsets = sliding_window_view(
        mix64(mix64(prefixes) + suffixes), WINDOW_WORDS
    ).argmin(axis=1)
    first_words = np.flatnonzero(np.bincount(min_offsets + np.arange(len(min_offsets))))
    stop_words = first_words + WINDOW_WORDS
    yield from zip(
        *np.array(
            [
                first_words,
                stop_words,
                word_starts[first_words],
                word_ends[stop_words - 1],
            ]
        ).tolist()
    )


@materialized
def repeated_units(
    docs: DataFrame,
    units: Sequence[str] = UNITS,
    min_words: int = MIN_WORDS,
    rank: Column | None = None,
) -> DataFrame:
    """Return `DOC_KEY`, ``start``, ``end`` and ``original`` for each duplicate unit.

    Occurrences are ordered by the numeric ``rank`` (ascending, nulls last), then by `DOC_KEY` and
    offset. All but the first are duplicates, and ``original`` is the position of the first.
    """
    valid_units = {*UNIT_END_PATTERNS, WINDOW}
    if min_words < 1 or not set(units) <= valid_units:
        raise ValueError(
            f"Units need at least one word, and are among {sorted(valid_units)}"
        )

    def hash_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            doc_digests = [
                hash_units(text, units, min_words) for text in chunk["text"].to_pylist()
            ]
            row_indices = get_sequence_indices(get_lengths(doc_digests))
            offsets = np.array(
                [
                    offset
                    for digests in doc_digests
                    for span in digests
                    for offset in span
                ],
                np.int64,
            )
            digest_halves = np.frombuffer(
                b"".join(b"".join(digests.values()) for digests in doc_digests),
                np.int64,
            )
            yield {
                **{name: chunk[name].take(row_indices) for name in (*DOC_KEY, "rank")},
                **dict(zip(("start", "end"), offsets.reshape(-1, 2).T)),
                **dict(zip(_DIGEST_COLUMNS, digest_halves.reshape(-1, 2).T)),
            }

    rank_col = F.coalesce(
        (F.lit(0) if rank is None else rank).cast("double"), F.lit(float("inf"))
    )
    texts_df = docs.select(*doc_key_columns(), rank_col.alias("rank"), text_bytes())
    schema = f"{SPAN_SCHEMA}, rank DOUBLE, digest_high BIGINT, digest_low BIGINT"
    occurrences_df = materialize(map_chunks(texts_df, hash_chunks, schema))
    # Most units are unique. Find candidates by counting half the digest to minimize shuffle size.
    repeated_digests_df = materialize(
        occurrences_df.groupBy(_DIGEST_COLUMNS[0]).count().filter("count > 1")
    )
    candidates_df = materialize(
        occurrences_df.join(
            hint_shuffle_hash(repeated_digests_df), _DIGEST_COLUMNS[0], "left_semi"
        )
    )

    position = F.struct(*DOC_KEY, "start")
    original_position = F.min(F.struct("rank", position.alias("place")))["place"].alias(
        "original"
    )
    joined_df = lookup_join(
        candidates_df,
        candidates_df.groupBy(*_DIGEST_COLUMNS).agg(original_position),
        _DIGEST_COLUMNS,
        "inner",
    )
    return joined_df.filter(position != F.col("original")).select(
        *DOC_KEY, "start", "end", "original"
    )


def remove_repeated_units(
    docs: DataFrame,
    units: Sequence[str] = UNITS,
    min_words: int = MIN_WORDS,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate units, returning ``doc_id``, ``n_bytes``, ``spans`` and ``text``.

    Each input row yields its removed ``spans`` and remaining ``text``. Duplicates are found in the
    original input, as in `repeated_units`. With ``units=["line"], min_words=1`` this is plain line
    deduplication. Null text is treated as empty, and long texts and lines are not truncated. Rank
    ties and null or duplicate IDs are ordered by `DOC_KEY`; identical rows do not count as
    duplicates of each other. Empty input returns no rows.
    """
    deduplicated_df = remove_spans(docs, repeated_units(docs, units, min_words, rank))
    return deduplicated_df.select(
        "doc_id", "n_bytes", "spans", F.col("kept").cast("string").alias("text")
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with previously seen passages removed, along with the removed spans."""
    return remove_repeated_units(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(text) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "array_join(transform(spans, span -> concat(span.start, '-', span.end)), ',') AS spans",
        "text",
    )
