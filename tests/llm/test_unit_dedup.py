"""Tests for line, paragraph and sentence deduplication, including offsets in the original text."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pactsync.llm.unit_dedup import hash_units, remove_repeated_units, repeated_units
from tests.llm.samples import (
    to_multiset,
    make_df,
    sorted_distinct_documents,
    make_edge_case_documents,
    generate_text,
)


def test_line_dedup_matches_set_based_reference(spark):
    rng = random.Random(1)
    lines = [generate_text(rng, rng.randint(0, 3)) for _ in range(150)]
    transforms = [str, str.upper, " {}!".format, lambda line: line.replace(" ", ",\t")]
    variants = [transform(line) for line in lines for transform in transforms]
    texts = ["\n".join(rng.choices(variants, k=6)) for _ in range(60)]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    docs_df = make_df(spark, rows)

    seen, expected = set(), {}
    for doc_id, text in sorted_distinct_documents(docs_df):
        expected[doc_id, text] = ""
        for line in re.findall(r"[^\n]*\n?", text or ""):
            words = tuple(re.sub(r"[!-/:-@\[-`{-~]", " ", line).casefold().split())
            expected[doc_id, text] += "" if words and words in seen else line
            seen.add(words)
    deduped_df = remove_repeated_units(docs_df, ["line"], min_words=1)
    assert to_multiset(deduped_df.select("doc_id", "text")) == Counter(
        (row[0], expected[row]) for row in rows
    )


def test_removes_inline_duplicate_passage_and_keeps_short_duplicates(spark):
    rng = random.Random(2)
    passage = "".join(f"{generate_text(rng, 9)}. " for _ in range(6))
    prefix = f"Yes.\n{generate_text(rng, 30)}é. "
    suffix = f"{generate_text(rng, 30)}. Yes."
    rows = [
        (1, f"Yes.\n{passage}\n{generate_text(rng, 30)}"),
        (2, prefix + passage + suffix),
        (3, None),
    ]
    start = len(prefix.encode())
    end = len((prefix + passage).encode())
    assert set(
        to_multiset(remove_repeated_units(make_df(spark, rows)).drop("n_bytes"))
    ) == {
        (1, (), rows[0][1]),
        (2, ((start, end),), prefix + suffix),
        (3, (), ""),
    }


def deduplicate_texts(spark, texts):
    deduped_df = remove_repeated_units(make_df(spark, enumerate(texts)))
    return [row.text for row in deduped_df.orderBy("doc_id").collect()]


def test_removes_duplicate_short_lines_and_trailing_sentences(spark):
    rng = random.Random(3)
    shared = f"{generate_text(rng, 5)}\n"
    unique = [f"{generate_text(rng, 30)}\n" for _ in range(5)]
    suffix = f"{generate_text(rng, 8)}. {generate_text(rng, 2)}."
    texts = [
        unique[0] + shared + unique[1] + suffix,
        unique[2] + shared + unique[3] + suffix,
        unique[4] + shared,
    ]
    assert deduplicate_texts(spark, texts) == [
        texts[0],
        unique[2] + unique[3],
        unique[4],
    ]


def test_removes_interior_of_long_duplicate_without_sentence_boundaries(spark):
    rng = random.Random(4)
    passages = [
        " ".join(f"é{size}x{n}" for n in range(size)) for size in range(50, 150)
    ]
    contexts = [
        (f"{generate_text(rng, 9)} ", f" {generate_text(rng, 9)}") for _ in passages
    ]
    duplicates = [passage.join(context) for passage, context in zip(passages, contexts)]
    *deduped, repeated_word_text = deduplicate_texts(
        spark, [*passages, *duplicates, "la " * 200]
    )
    assert (
        deduped[: len(passages)] == passages
        and 0 < len(repeated_word_text.split()) < 50
    )
    for passage, (prefix, suffix), text in zip(
        passages, contexts, deduped[len(passages) :]
    ):
        assert text.startswith(prefix) and text.endswith(suffix)
        assert not set(passage.split()[24:-24]) & set(text.split())


def test_different_unit_types_over_same_words_are_not_duplicates(spark):
    rng = random.Random(5)
    texts = ["".join(f"... {generate_text(rng, 25)}\n" for _ in range(60))]
    assert deduplicate_texts(spark, texts) == texts


def test_splits_words_on_all_unicode_whitespace():
    spaces = [
        char for char in map(chr, range(0x3001)) if char.isspace() and char != "\n"
    ]
    texts = [f"ẞ{space}b{space}\nc{space}d".encode() for space in spaces]
    assert {tuple(hash_units(text, ["line"], 2).values()) for text in texts} == {
        tuple(hash_units(b"ss b\nc d", ["line"], 2).values())
    }


def test_keeps_paragraph_from_best_ranked_document(spark):
    docs_df = make_df(spark, [(n, f"own {n}\n\none two\nthree") for n in range(1, 5)])
    rank = F.expr("CASE doc_id WHEN 1 THEN NULL WHEN 2 THEN 7 ELSE 5 END")
    duplicates_df = repeated_units(docs_df, ["paragraph"], min_words=2, rank=rank)
    assert set(
        to_multiset(
            duplicates_df.select("doc_rank", "start", "end", "original.doc_rank")
        )
    ) == {(doc_id, 7, 20, 3) for doc_id in (1, 2, 4)}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_units(make_df(spark, [])).isEmpty()


def test_rejects_unknown_unit_type(spark):
    with pytest.raises(ValueError, match="paragraph"):
        repeated_units(make_df(spark, []), ["page"])
