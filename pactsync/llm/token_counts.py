"""Compute exact token counts with a finite-state tokenizer, without materializing tokens.

Texts are split into short chunks that run through the transducer in parallel. Each chunk produces a
map from entry state to exit state and token count, and a parallel prefix scan composes the maps
(Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014). No shuffle is required.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.arrays import get_lengths, get_start_offsets
from pactsync.llm.corpus import read_documents, text_bytes
from pactsync.llm.tasks import Columns, map_texts
from pactsync.llm.transducer import (
    END_SYMBOL,
    START_STATE,
    CountingTransducer,
    MergeRules,
)

MODEL_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
# Each state uses about 1.5 kB. Above this limit, the transition table is cleared and recompiled.
MAX_STATES = 80_000

_CHUNK_SYMBOLS = 128
_WARM_UP_SYMBOLS = 16
_CHUNKS_PER_SCAN = 8192
_STATE_BITS = 32


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


class TokenCounter:
    """Counts tokens with a transducer that caches compiled transitions across calls."""

    def __init__(self, rules: MergeRules, max_states: int = MAX_STATES):
        self._transducer = CountingTransducer(rules)
        self._max_states = max_states

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the number of tokens in each UTF-8 text."""
        encoded = [self._symbols(text) for text in texts]
        n_chunks = get_lengths(encoded) // _CHUNK_SYMBOLS + 1
        chunk_offsets = get_start_offsets(n_chunks)
        stream = np.full(n_chunks.sum() * _CHUNK_SYMBOLS, END_SYMBOL, np.uint16)
        for start, symbols in zip(chunk_offsets * _CHUNK_SYMBOLS, encoded):
            stream[start : start + len(symbols)] = symbols
        chunks = stream.reshape(-1, _CHUNK_SYMBOLS)

        state = START_STATE
        totals = [np.zeros(1, np.int64)]
        for offset in range(0, len(chunks), _CHUNKS_PER_SCAN):
            if len(self._transducer) > self._max_states:
                self._transducer, state = self._transducer.restarted(state)
            state, running_counts = self._scan(
                state, chunks[offset : offset + _CHUNKS_PER_SCAN]
            )
            totals.append(totals[-1][-1] + running_counts)
        prefix_sums = np.concatenate(totals)
        return prefix_sums[chunk_offsets + n_chunks] - prefix_sums[chunk_offsets]

    def _symbols(self, text: bytes) -> np.ndarray:
        prefixed_text = f" {text.decode(errors='replace')}" if text else ""
        code_points = np.frombuffer(prefixed_text.encode("utf-32-le"), "<i4")
        return self._transducer.rules.symbol_of.take(code_points)

    def _scan(self, state: int, chunks: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the final state and the cumulative token count at the end of each chunk."""
        entries, exits, counts = self._state_maps(state, chunks)
        # Link each entry to its successor in the next chunk, or to a final sink.
        successor = np.append(np.searchsorted(entries, exits), len(entries))
        emitted = np.append(counts, 0).astype(np.int64)
        # Pointer jumping: composing the maps with themselves doubles the chunks each one covers.
        path = np.zeros(1, np.int64)
        prefix_sums = np.zeros(1, np.int64)
        while len(path) < len(chunks):
            prefix_sums = np.append(prefix_sums, prefix_sums + emitted[path])
            path = np.append(path, successor[path])
            emitted = emitted + emitted[successor]
            successor = successor[successor]
        path = path[: len(chunks)]
        return (
            int(exits[path[-1]]) % (1 << _STATE_BITS),
            prefix_sums[: len(chunks)] + counts[path],
        )

    def _state_maps(self, state: int, chunks: np.ndarray) -> np.ndarray:
        """Build each chunk's transition map, covering every exit state of the previous chunk.

        Returns sorted entries with their exits and token counts. Each entry or exit packs a chunk
        index and a state into one integer. A chunk's first entry is predicted from the preceding
        symbols, which is nearly always correct. Unmatched exits are added as new entries.
        """
        start_states = np.full(len(chunks) - 1, START_STATE, np.int32)
        predicted_states, _ = self._transducer.run(
            start_states, chunks[:-1, -_WARM_UP_SYMBOLS:]
        )
        pending = np.arange(len(chunks)) << _STATE_BITS | np.append(
            state, predicted_states
        )
        maps, lookahead = np.empty((3, 0), np.int64), 1
        while len(pending):
            chunk_indices = pending >> _STATE_BITS
            exit_states, counts = self._transducer.run(
                pending.astype(np.int32), chunks[chunk_indices]
            )
            exits = chunk_indices + 1 << _STATE_BITS | exit_states
            maps = np.hstack([maps, [pending, exits, counts]])
            # In a run such as "aaaa...", subsequent chunks are missing the same state too.
            unmatched_exits = exits[~np.isin(exits, maps[0])]
            candidates = unmatched_exits[:, None] + (
                np.arange(lookahead) << _STATE_BITS
            )
            pending = np.setdiff1d(
                candidates[candidates >> _STATE_BITS < len(chunks)], maps[0]
            )
            lookahead = min(2 * lookahead, 256)
        return maps[:, np.argsort(maps[0])]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, matching SentencePiece's counts.

    The model must be a BPE model with byte fallback and no text normalization. Its file is read
    only on the driver. BOS and EOS tokens are not counted, and their literal forms are treated as
    plain text. Null or empty text has zero tokens, and long texts are not truncated. Ties between
    merges are resolved leftmost first. Each input row produces one output row, regardless of ID.
    """
    counter = TokenCounter(MergeRules(Path(model_path).read_bytes()))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)

    def count_batch(texts: list[bytes]) -> Columns:
        return {
            "n_bytes": get_lengths(texts),
            "n_tokens": broadcast_counter.value.count(texts),
        }

    texts_df = docs.select("doc_id", text_bytes())
    chunk_bytes = _CHUNK_SYMBOLS * _CHUNKS_PER_SCAN * 7 // 8
    return map_texts(
        texts_df, count_batch, "n_bytes BIGINT, n_tokens BIGINT", chunk_bytes
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return byte and token counts per document, flagging documents that exceed `TOKEN_LIMIT`."""
    model_path = resolve_tokenizer_path(MODEL_FILE, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), model_path)
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
