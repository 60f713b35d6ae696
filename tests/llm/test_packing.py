"""Tests that packing preserves all token IDs, fills sequences, and groups related documents."""

import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from pactsync.llm.encoding import WordEncoder
from pactsync.llm.packing import (
    TOKENIZER_FILE,
    Bm25Shard,
    CorpusStatistics,
    pack_documents,
    checksum_pieces,
)
from pactsync.llm.token_counts import resolve_tokenizer_path
from tests.llm.samples import (
    SYLLABLES,
    make_df,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(TOKENIZER_FILE)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def test_encoder_matches_reference_tokenizer(path, medium_dir):
    rng = random.Random(1)
    fragments = [*" \n\t\x0b\x1c\x85\xa0'sA.1ÉΣİß\u0301日😀\0", "'re"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    alphabets = [fragments, [*map(chr, range(256)), *" " * 40], "aaab "]
    texts = [
        "".join(rng.choices(a, k=rng.randint(0, 60)))
        for a in alphabets
        for _ in range(500)
    ]
    texts += (
        pq.read_table(f"{medium_dir}/documents.parquet")["text"].drop_null().to_pylist()
    )
    encoder = WordEncoder(Path(path).read_text("utf-8"))
    encoded = encoder.encode([text.encode() for text in texts])
    assert [encoder.encode([text.encode()])[0] for text in texts[:100]] == encoded[:100]
    actual = [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded]
    assert actual == reference_token_ids(path, texts)


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(
            Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
        )


def test_index_scores_match_bm25_formula():
    rng = random.Random(2)
    documents = [rng.choices(range(25), k=rng.randint(1, 40)) for _ in range(30)]
    doc_freqs = np.array([sum(term in ids for ids in documents) for term in range(25)])
    total_tokens = sum(map(len, documents))
    index = Bm25Shard(
        list(map(np.array, documents)), CorpusStatistics(30, total_tokens, doc_freqs)
    )

    def bm25_weight(term, ids):
        idf = math.log(1 + (30 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        tf = ids.count(term)
        return (
            idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(ids) * 30 / total_tokens))
        )

    expected = [
        sum(bm25_weight(term, ids) for term in set(documents[7])) for ids in documents
    ]
    assert index.scores(7) == pytest.approx(expected)


def test_bm25_uses_all_terms_of_long_seed_document():
    documents = [np.arange(201), *(np.array([term, 200]) for term in range(200))]
    index = Bm25Shard(
        documents, CorpusStatistics(201, 601, np.array([2] * 200 + [201]))
    )
    idf = math.log1p(199.5 / 2.5) + math.log1p(0.5 / 201.5)
    expected = idf * 2.2 / (1 + 1.2 * (0.25 + 0.75 * 2 * 201 / 601))
    assert index.scores(0)[1:] == pytest.approx([expected] * 200)


def test_packs_each_token_exactly_once_without_gaps(spark, path):
    rng = random.Random(3)
    rows = [
        (n, generate_text(rng, rng.randint(1, 200))) for n in range(100)
    ] + make_edge_case_documents()
    rows += [(200, generate_text(rng, 100))] * 300
    pieces_df = pack_documents(
        make_df(spark, rows), path, sequence_tokens=256, shard_tokens=30_000
    )
    pieces = pieces_df.collect()

    encoded = [
        [*ids, 1] for ids in reference_token_ids(path, [text or "" for _, text in rows])
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == Counter(
        (doc_id, len(ids), position, token)
        for (doc_id, _), ids in zip(rows, encoded)
        for position, token in enumerate(ids)
    )
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and 4 * piece.length == len(piece.ids) > 0
        )
        lengths[piece.sequence_id] += piece.length
    shard_ids = {sequence_id >> 32 for sequence_id in lengths}
    assert max(lengths.values()) == 256
    assert sum(length < 256 for length in lengths.values()) <= len(shard_ids)
    assert len({piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 200}) > 2
    checksums = Counter(row.ids_crc32 for row in checksum_pieces(pieces_df).collect())
    assert checksums == Counter(zlib.crc32(piece.ids) for piece in pieces)


def test_groups_documents_by_topic(spark, path):
    rng = random.Random(4)
    topic_words = [generate_text(rng, 30, SYLLABLES[n::4]).split() for n in range(4)]
    rows = [(n, " ".join(rng.choices(topic_words[n % 4], k=20))) for n in range(400)]
    topics_by_sequence = defaultdict(set)
    for piece in pack_documents(
        make_df(spark, rows), path, sequence_tokens=256
    ).collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 4)
    assert np.mean([len(topics) == 1 for topics in topics_by_sequence.values()]) > 0.9
