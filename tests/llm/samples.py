"""Synthetic documents for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.corpus import DOC_KEY, doc_key_columns

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc doc_rank doc_tag id kept start row score n_words lines words rank a.b".split()
)
SYLLABLES = "ba be bo da de di ka ko la le li ma mi mo na ne no ra re ri sa so ta te ti vé zü".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[index], generate_text(rng, 1)]]
        )
    return " ".join(words)


def make_edge_case_documents(long_words: int = 20_000) -> list[Document]:
    """Return nulls, blanks, duplicate rows and ids, special characters and one long line.

    Positive ids start at 9000.
    """
    rng = random.Random(0)
    duplicate_row_text = generate_text(rng, 60)
    shared_text = generate_text(rng, 60)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\n"),
        (None, None),
        (None, shared_text),
        (9003, shared_text),
        (9004, duplicate_row_text),
        (9004, duplicate_row_text),
        (9005, generate_text(rng, 60)),
        (9005, generate_text(rng, 70)),
        (9006, "ÉCOLE 日本語 😀\x00\x0b\x1f\xa0<s> <|endoftext|> é it's 12,5"),
        (9007, generate_text(rng, long_words)),
        (-9008, "x"),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to test for name collisions."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {id_column: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return spark.createDataFrame(table).select("*", *extra_columns)


def sorted_distinct_documents(docs: DataFrame) -> list[Document]:
    """Collect the distinct documents in ascending document key order."""
    sorted_docs = (
        docs.select("doc_id", "text", *doc_key_columns()).distinct().orderBy(*DOC_KEY)
    )
    return [(row.doc_id, row.text) for row in sorted_docs.collect()]


def to_multiset(df: DataFrame) -> Counter:
    """Count the occurrences of each row, converting arrays and structs to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(map(to_hashable, df.collect()))
