"""Pack documents into training sequences, so that each sequence holds related documents.

Documents are tokenized once, and their token ids serve as the terms of a BM25 index. Statistics are
computed over the whole corpus, while postings are sharded by each document's MinHash, so documents
are co-located roughly in proportion to their overlap. Within a shard, the first document of a
sequence is the seed, and its highest-scoring unused neighbours fill the sequence. A document that
overflows is split, and its remainder seeds the next sequence. Only the last sequence of a shard is
padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.arrays import (
    read_uint64_windows,
    get_lengths,
    mix64,
    get_sequence_indices,
    expand_ranges,
    get_start_offsets,
)
from pactsync.llm.corpus import DOC_KEY, doc_key_columns, read_documents, text_bytes
from pactsync.llm.encoding import WordEncoder
from pactsync.llm.tasks import Columns, map_texts, map_chunks
from pactsync.llm.token_counts import resolve_tokenizer_path
from pactsync.operators.joins import repartition_for_fanout
from pactsync.workspace import materialize

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
SHARD_TOKENS = 1 << 21

# Larger chunks have a lower ratio of distinct words to total words.
_ENCODING_CHUNK_BYTES = 8 << 20
_K1, _B = 1.2, 0.75
# Terms in over this fraction of a shard's documents sum faster as dense rows than as postings.
_COMMON_TERM_FRACTION = 1 / 8
_PIECE_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, bm25 DOUBLE, ids BINARY"
)


class CorpusStatistics(NamedTuple):
    """Corpus-wide BM25 statistics. ``holders`` is the document frequency of each token id."""

    n_documents: int
    n_tokens: int
    holders: np.ndarray


class Bm25Shard:
    """An inverted index over one shard's documents, each an array of token ids."""

    def __init__(self, documents: list[np.ndarray], stats: CorpusStatistics):
        terms, term_freqs = zip(
            *(np.unique(ids, return_counts=True) for ids in documents)
        )
        self._n_terms = get_lengths(terms)
        self._first_terms = get_start_offsets(self._n_terms)
        self._terms = np.concatenate(terms)
        term_freqs = np.concatenate(term_freqs)
        doc_indices = get_sequence_indices(self._n_terms)

        idf = np.log1p(
            (stats.n_documents - stats.holders + 0.5) / (stats.holders + 0.5)
        )
        relative_lengths = get_lengths(documents) * (stats.n_documents / stats.n_tokens)
        length_norms = _K1 * (1 - _B + _B * relative_lengths)
        weights = (
            idf[self._terms]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norms[doc_indices])
        )

        term_order = np.argsort(self._terms, kind="stable")
        self._posted_documents = doc_indices[term_order]
        self._posted_weights = weights[term_order]
        self._n_postings = np.bincount(self._terms)
        self._first_postings = get_start_offsets(self._n_postings)

        self._is_common = self._n_postings > _COMMON_TERM_FRACTION * len(documents)
        self._row_numbers = get_start_offsets(self._is_common)
        self._rows = np.zeros((self._is_common.sum(), len(documents)))
        common_idx = np.flatnonzero(self._is_common[self._terms])
        self._rows[
            self._row_numbers[self._terms[common_idx]], doc_indices[common_idx]
        ] = weights[common_idx]

    def scores(self, seed_idx: int) -> np.ndarray:
        """Score every document with BM25, using the terms of document ``seed_idx`` as the query."""
        query = self._terms[self._first_terms[seed_idx] :][: self._n_terms[seed_idx]]
        common_terms = query[self._is_common[query]]
        rare_terms = query[~self._is_common[query]]
        postings = expand_ranges(
            self._first_postings[rare_terms], self._n_postings[rare_terms]
        )
        doc_indices = self._posted_documents[postings]
        weights = self._posted_weights[postings]
        common_scores = self._rows[self._row_numbers[common_terms]].sum(axis=0)
        return common_scores + np.bincount(doc_indices, weights, len(self._n_terms))


class Piece(NamedTuple):
    """A slice of a document's tokens, with its position in a sequence and its retrieval score."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int
    bm25: float


def fill_sequences(
    index: Bm25Shard, lengths: list[int], sequence_tokens: int
) -> Iterator[Piece]:
    """Greedily pack a shard's documents. Ties, including zero scores, go to the first document."""
    is_packed = np.zeros(len(lengths), bool)
    scores = np.zeros(len(lengths))
    seed_idx = None
    n_packed_tokens = 0
    for _ in lengths:
        if seed_idx is not None:
            scores = np.where(is_packed, -1.0, index.scores(seed_idx))
            seed_idx = None
        doc_idx, start = int(scores.argmax()), 0
        while start < lengths[doc_idx]:
            sequence_idx, offset = divmod(n_packed_tokens, sequence_tokens)
            length = min(lengths[doc_idx] - start, sequence_tokens - offset)
            if offset == 0:
                seed_idx = doc_idx
            yield Piece(
                doc_idx,
                start,
                length,
                sequence_idx,
                offset,
                scores[doc_idx] * (offset > 0),
            )
            start = start + length
            n_packed_tokens = n_packed_tokens + length
        is_packed[doc_idx], scores[doc_idx] = True, -1.0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    A document consists of its token ids followed by ``eos_token_id``, ``doc_tokens`` in total. A
    piece covers ``length`` tokens from ``start`` and is placed at ``offset`` in ``sequence_id``.
    ``ids`` holds the tokens as little-endian 32-bit integers, and ``bm25`` is the piece's score
    against the sequence's seed, or 0 for the seed itself.

    A null or empty text yields only the EOS token, and a long text spans multiple sequences. Every
    row is packed once, regardless of its id. Ties go to the earlier document. Empty input returns
    no rows. The tokenizer file is read only on the driver.
    """
    encoder = WordEncoder(Path(tokenizer_path).read_text("utf-8"))
    id_type = encoder.id_type
    encoded = _encode(docs, encoder, eos_token_id)
    stats = _count_terms(encoded, id_type, encoder.vocabulary_size)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in DOC_KEY])
        documents = [np.frombuffer(ids, id_type) for ids in shard["ids"].to_pylist()]
        lengths = get_lengths(documents)
        index = Bm25Shard(documents, stats)
        pieces = list(fill_sequences(index, lengths.tolist(), sequence_tokens))
        ids = (
            documents[piece.document][piece.start :][: piece.length] for piece in pieces
        )
        columns = Piece(*map(np.array, zip(*pieces)))
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(columns.document),
                "start": columns.start,
                "length": columns.length,
                "doc_tokens": lengths[columns.document],
                "sequence_id": shard["shard"][0].as_py() << 32 | columns.sequence,
                "offset": columns.offset,
                "bm25": columns.bm25,
                "ids": [token_ids.astype("<u4").tobytes() for token_ids in ids],
            }
        )

    sharded = _assign_shards(encoded, stats.n_tokens, shard_tokens)
    return (
        repartition_for_fanout(sharded, ["shard"])
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECE_SCHEMA)
    )


def _encode(docs: DataFrame, encoder: WordEncoder, eos_token_id: int) -> DataFrame:
    """Materialize each row's token ``ids``, token count and ``topic`` (a shingle MinHash)."""
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    eos_bytes = np.array([eos_token_id], encoder.id_type).tobytes()

    def encode_batch(texts: list[bytes]) -> Columns:
        id_buffers = [ids + eos_bytes for ids in broadcast_encoder.value.encode(texts)]
        min_hashes = [
            mix64(read_uint64_windows(ids)[:: len(eos_bytes)]).view(np.int64).min()
            for ids in id_buffers
        ]
        return {
            "ids": id_buffers,
            "n_tokens": get_lengths(id_buffers) // len(eos_bytes),
            "topic": min_hashes,
        }

    texts = docs.select(
        F.col("doc_id").cast("bigint"), *doc_key_columns(), text_bytes()
    )
    schema = "ids BINARY, n_tokens BIGINT, topic BIGINT"
    encoded = map_texts(texts, encode_batch, schema, _ENCODING_CHUNK_BYTES)
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def _count_terms(
    encoded: DataFrame, id_type: np.dtype, vocabulary_size: int
) -> CorpusStatistics:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(vocabulary_size, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                # Fancy indexing increments a repeated token id only once per document.
                doc_freqs[np.frombuffer(ids.as_buffer(), id_type).astype(np.intp)] += 1
        terms = np.flatnonzero(doc_freqs)
        yield {"term": terms, "holders": doc_freqs[terms]}

    partial_counts = map_chunks(
        encoded.select("ids"), count_doc_freqs, "term BIGINT, holders BIGINT"
    )
    terms, totals = partial_counts.groupBy("term").sum("holders").toArrow().columns
    doc_freqs = np.zeros(vocabulary_size)
    doc_freqs[terms.to_numpy()] = totals.to_numpy()
    n_documents, n_tokens = encoded.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    return CorpusStatistics(n_documents, n_tokens, doc_freqs)


def _assign_shards(encoded: DataFrame, n_tokens: int, shard_tokens: int) -> DataFrame:
    """Hash-partition topics into shards, salting any topic larger than an eighth of a shard."""
    n_salts = F.ceil(8 * F.sum("n_tokens") / shard_tokens).alias("n_parts")
    skewed_topics = materialize(
        encoded.groupBy("topic").agg(n_salts).filter("n_parts > 1")
    )
    salt = F.pmod(F.xxhash64("row"), F.col("n_parts"))
    shard = F.pmod(F.xxhash64("topic", salt), F.lit(n_tokens // shard_tokens + 1))
    with_salt_counts = encoded.join(skewed_topics, "topic", "left")
    return with_salt_counts.select(shard.alias("shard"), "doc_id", *DOC_KEY, "ids")


def checksum_pieces(pieces: DataFrame) -> DataFrame:
    """Replace the token ids in the output of `pack_documents` with a CRC32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "bm25",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in sequences of `SEQUENCE_TOKENS` tokens."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return checksum_pieces(
        pack_documents(read_documents(spark, data_dir), tokenizer_path)
    )
