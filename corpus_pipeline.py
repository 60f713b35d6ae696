"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back as
the next stage's ``docs``. Every stage except the last preserves the ``documents`` table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm import decontamination, line_dedup, near_dedup, packing, quality
from pactsync.llm.corpus import BENCHMARK_TABLE, read_documents
from pactsync.llm.token_counts import resolve_tokenizer_path
from pactsync.sources.tables import read_table
from pactsync.workspace import materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents with no lines remaining."""
    deduped_df = line_dedup.drop_similar_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return near_dedup.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, BENCHMARK_TABLE)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of the remaining documents into training sequences."""
    pieces_df = packing.pack_documents(
        docs, resolve_tokenizer_path(packing.TOKENIZER_FILE)
    )
    return packing.checksum_pieces(pieces_df)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final output is kept in storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialized(stage)(spark, docs, sf_dir)
    return docs
