"""Test sketch order sensitivity, and check alignment and duplicate classes against brute force."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from pactsync import workspace
from pactsync.llm.alignment import banded_distance
from pactsync.llm.near_dedup import (
    OrderMinHash,
    _is_similar,
    drop_near_duplicates,
    hash_words,
    near_duplicate_classes,
)
from tests.llm.samples import (
    to_multiset,
    apply_random_edits,
    make_df,
    sorted_distinct_documents,
    make_edge_case_documents,
    generate_text,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]


def test_banded_distance_matches_full_edit_distance():
    rng = random.Random(1)
    for _ in range(600):
        left = rng.choices(
            range(rng.randint(1, 4)), k=rng.choice([0, 1, 5, 12, 12, 12, 90])
        )
        right = [
            item for item in left for _ in range(rng.choices([0, 1, 2], [1, 12, 1])[0])
        ]
        right = rng.choice([right, right[::-1], [*right, 0], [7] * 3])
        max_distance = rng.randint(0, 20)
        distance = edit_distance(left, right)
        actual = banded_distance(
            np.array(left, np.uint64), np.array(right, np.uint64), max_distance
        )
        assert actual == (distance if distance <= max_distance else None)


def sketch_similarity(left, right):
    sketch = OrderMinHash(n_sketches=400).sketches
    return np.mean(
        sketch(hash_words(left.encode())) == sketch(hash_words(right.encode()))
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    rng = random.Random(2)
    passages = [generate_text(rng, 200) for _ in range(10)]
    text = " ".join(passages)
    assert sketch_similarity(text, apply_random_edits(rng, text, 10)) > 0.7
    assert sketch_similarity(text, " ".join(reversed(passages))) < 0.1
    assert sketch_similarity(passages[0], " ".join([passages[0]] * 5)) < 0.1


def test_near_duplicates_with_scattered_edits_share_a_bucket():
    rng = random.Random(8)
    sketch = OrderMinHash().sketches
    for _ in range(200):
        word_hashes = hash_words(generate_text(rng, 300).encode())
        edited_hashes = word_hashes.copy()
        edited_hashes[rng.sample(range(300), 36)] = 0
        assert (sketch(word_hashes) == sketch(edited_hashes)).any()


def test_hashes_every_word_of_repetitive_text():
    assert len(hash_words(b"ba ko " * 400)) == 800


def brute_force(rows, documents, is_candidate_pair):
    words = {
        document: (document[1] or "").lower().encode().split() for document in documents
    }
    class_labels = {document: index for index, document in enumerate(documents)}
    for left, right in combinations(documents, 2):
        shorter, longer = sorted([words[left], words[right]], key=len)
        if 5 * sum((Counter(shorter) & Counter(longer)).values()) < 4 * len(longer):
            continue
        if is_candidate_pair(left, right) and 5 * edit_distance(shorter, longer) <= len(
            longer
        ):
            min_label, max_label = sorted([class_labels[left], class_labels[right]])
            class_labels = {
                document: min_label if label == max_label else label
                for document, label in class_labels.items()
            }
    class_sizes = Counter(class_labels[row] for row in rows)
    return Counter(
        (
            row[0],
            documents[class_labels[row]][0],
            class_sizes[class_labels[row]],
            documents[class_labels[row]] == row,
        )
        for row in rows
    )


def collect_duplicate_classes(docs, **kwargs):
    result = near_duplicate_classes(docs, **kwargs)
    return to_multiset(result.select("doc_id", "class_id", "class_size", "kept"))


def test_duplicate_classes_match_brute_force(spark):
    rng = random.Random(3)
    base_texts = [generate_text(rng, rng.randint(60, 120)) for _ in range(8)]
    shared_passage = generate_text(rng, 60)
    texts = [
        apply_random_edits(rng, rng.choice(base_texts), rng.randint(0, 2))
        for _ in range(50)
    ]
    texts += [f"{shared_passage} {generate_text(rng, 30)}" for _ in range(20)] + [
        base_texts[0].upper()
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs = make_df(spark, rows)
    assert collect_duplicate_classes(docs) == brute_force(
        rows, sorted_distinct_documents(docs), lambda *_: True
    )


def test_repetitive_texts_are_compared_in_full(spark, monkeypatch):
    monkeypatch.setattr("pactsync.llm.near_dedup._TILE_WORDS", 2000)
    rng = random.Random(6)
    # The repeated text and the padding are synthetic test data.
    repeated_text = " ".join([generate_text(rng, 6)] * 50)
    body = generate_text(rng, 40)
    padding = " buy now" * 80
    texts = [
        repeated_text,
        apply_random_edits(rng, repeated_text, 8),
        body + padding,
        body + 3 * padding,
    ]
    texts += [
        generate_text(rng, n_words) + padding
        for n_words in (5, 8, 10, 12, 41, 42, 45, 60)
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows, rows, lambda *_: True)
    assert {(1, 0, 2, False), (3, 3, 1, True), (11, 11, 1, True)} <= set(expected)
    assert collect_duplicate_classes(make_df(spark, rows)) == expected


def test_bounded_similarity_check_matches_full_edit_distance():
    rng = random.Random(7)
    for _ in range(2000):
        prefix, suffix, *middles = (
            rng.choices("abcd", k=rng.randint(0, 9)) for _ in range(4)
        )
        texts = [prefix + middle + suffix for middle in middles]
        word_hashes = (hash_words(" ".join(text).encode()) for text in texts)
        expected = 5 * edit_distance(*texts) <= max(map(len, texts))
        assert _is_similar(*word_hashes, Fraction(1, 5)) == expected


def test_finds_all_matches_when_first_text_in_bucket_is_dissimilar(spark):
    rng = random.Random(4)
    sketcher = OrderMinHash(kmer_words=1, kmers_per_sketch=1, n_sketches=1)
    words = generate_text(rng, 20).split()
    base_texts = [" ".join(rng.sample(words, len(words))) for _ in range(6)]
    rows = [
        (n, apply_random_edits(rng, rng.choice(base_texts), rng.randint(0, 5)))
        for n in range(70)
    ]

    def share_bucket(*documents):
        return (
            len(
                {
                    sketcher.sketches(hash_words(text.encode()))[0]
                    for _, text in documents
                }
            )
            == 1
        )

    expected = brute_force(rows, rows, share_bucket)
    assert len({class_id for _, class_id, size, _ in expected if size > 2}) > 3
    assert (
        collect_duplicate_classes(make_df(spark, rows), sketcher=sketcher) == expected
    )


def test_keeps_one_row_per_duplicate_class(spark):
    rng = random.Random(5)
    long_text = generate_text(rng, 30_000)
    docs = make_df(
        spark,
        [
            (3, long_text),
            (2, apply_random_edits(rng, long_text, 100)),
            (5, "a b"),
            (5, "a b"),
        ],
    )
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.columns == docs.columns
    assert sorted(row.doc_id for row in deduped_docs.collect()) == [2, 5]


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_classes(make_df(spark, []), 1.5)


def test_does_not_materialize_all_pairs_of_padded_texts_near_threshold(
    spark, monkeypatch
):
    stage_row_counts = []
    sketcher = OrderMinHash(n_sketches=8)

    def write_and_count(*args, original_write=workspace._write_stage):
        staged_df = original_write(*args)
        stage_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(workspace, "_write_stage", write_and_count)
    monkeypatch.setattr("pactsync.llm.near_dedup._TILE_WORDS", 50_000)
    # Synthetic data: 11 of each text's 51 words are unique, one more than the threshold allows.
    unique_words = [[f"w{n}x{position}" for position in range(11)] for n in range(200)]
    unique_words[150][3], unique_words[199][8] = (
        unique_words[120][3],
        unique_words[150][8],
    )
    docs = make_df(
        spark,
        [
            (n, " ".join(words) + " buy now" * 20)
            for n, words in enumerate(unique_words)
        ],
    )
    expected = [(n, n, 1, True) for n in range(200) if n not in (120, 150, 199)]
    expected += [(120, 120, 3, True), (150, 120, 3, False), (199, 120, 3, False)]
    assert collect_duplicate_classes(docs, sketcher=sketcher) == Counter(expected)
    assert max(stage_row_counts) <= 2 * sketcher.n_sketches * len(unique_words)
