"""Remove byte spans from documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactsync.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    doc_key_columns,
    hint_shuffle_hash,
    text_bytes,
)
from pactsync.llm.tasks import Columns, map_chunks
from pactsync.workspace import materialize

# Spans use zero-based UTF-8 byte offsets into the original text. The end offset is exclusive.
SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start BIGINT, end BIGINT"
_RESULT_SCHEMA = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the given byte spans from each document.

    Returns ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` (the remaining bytes) for each row.
    Overlapping or adjacent spans are merged, and spans are sorted by start offset.
    """
    # Texts are under 2**31 bytes, so both offsets pack into one long that sorts by start offset.
    packed_spans = F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias(
        "packed"
    )
    spans_by_doc = materialize(spans.groupBy(*DOC_KEY).agg(packed_spans))
    doc_texts = docs.select("doc_id", *doc_key_columns(), text_bytes())
    doc_texts = doc_texts.join(hint_shuffle_hash(spans_by_doc), DOC_KEY, "left").drop(
        *DOC_KEY
    )

    def remove_partition_spans(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in chunks:
            texts = chunk["text"].to_pylist()
            merged_spans = [
                _merge_spans(row)
                for row in chunk["packed"].to_numpy(zero_copy_only=False)
            ]
            yield {
                "doc_id": chunk["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": merged_spans,
                "kept": list(map(_strip_spans, texts, merged_spans)),
            }

    return map_chunks(doc_texts, remove_partition_spans, _RESULT_SCHEMA)


def _merge_spans(packed_spans: np.ndarray | None) -> list[tuple[int, int]]:
    if packed_spans is None:
        return []
    starts, ends = np.divmod(np.sort(packed_spans), 1 << 32)
    ends = np.maximum.accumulate(ends)
    has_gap = starts[1:] > ends[:-1]
    return list(
        zip(
            starts[np.append(True, has_gap)].tolist(),
            ends[np.append(has_gap, True)].tolist(),
        )
    )


def _strip_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
