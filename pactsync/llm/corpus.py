"""Keys, ordering and fold assignment for the documents table.

IDs may be null or duplicated, so documents are identified by `DOC_KEY`: the ID (nulls last) and a
hash of the ID and text. "Earlier" always means a smaller key. Rows with the same ID and text are
treated as duplicates of one document and get the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.sources.tables import read_table

DOCUMENTS_TABLE = "documents"
BENCHMARK_TABLE = "benchmark"
DOC_KEY = ["doc_rank", "doc_tag"]
DOC_KEY_SCHEMA = "doc_rank BIGINT, doc_tag BIGINT"

_MAX_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, data_dir, DOCUMENTS_TABLE)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")


def doc_key_columns() -> list[Column]:
    """Derive the `DOC_KEY` columns from ``doc_id`` and ``text``. They are never null."""
    doc_id = F.col("doc_id").cast("bigint")
    return [
        F.coalesce(doc_id, F.lit(_MAX_RANK)).alias("doc_rank"),
        F.xxhash64(doc_id, "text").alias("doc_tag"),
    ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % n_folds`` equals ``fold``. False for a null ID."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    return assigned_fold.eqNullSafe(fold)


def join_doc_results(
    docs: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to the materialized ``results_df``, which has one row per `DOC_KEY`.

    The columns of ``docs`` are nested in a ``doc`` struct to avoid name collisions.
    """
    keyed_df = docs.select(F.struct("*").alias("doc"), *doc_key_columns())
    return keyed_df.join(hint_shuffle_hash(results_df), DOC_KEY, how)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df`` as the build side to avoid sorting the other side."""
    return df.hint("shuffle_hash")
