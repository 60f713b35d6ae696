"""Tests for chunk size limits and cleanup of staging data after CLI jobs."""

from pathlib import Path

from pactsync.llm.__main__ import main
from pactsync.llm.corpus import read_documents, text_bytes
from pactsync.llm.tasks import map_texts
from pactsync.workspace import shared_folder
from tests.llm.samples import make_df


def test_chunk_exceeds_size_limit_by_at_most_one_text(spark):
    sizes = [30] * 50 + [0] * 500 + [5000, 30]
    texts_df = make_df(spark, enumerate("x" * size for size in sizes)).select(
        "doc_id", text_bytes()
    )

    def measure_chunk(chunk):
        bytes_before_last = sum(len(text) + 1 for text in chunk[:-1])
        return {
            "size": list(map(len, chunk)),
            "before_last": [bytes_before_last] * len(chunk),
        }

    rows = map_texts(
        texts_df, measure_chunk, "size INT, before_last INT", chunk_bytes=100
    ).collect()
    assert [row[:2] for row in rows] == list(enumerate(sizes))
    assert 50 < max(row.before_last for row in rows) < 100


def test_cli_job_cleans_up_staging_directories(spark, small_dir, tmp_path):
    shared_dir = Path(shared_folder(spark))
    existing_staging_dirs = set(shared_dir.glob("pactsync/stage-*"))
    main(["quality_verdicts", small_dir, f"{tmp_path}/verdicts"])
    assert set(shared_dir.glob("pactsync/stage-*")) == existing_staging_dirs
    output_df = spark.read.parquet(f"{tmp_path}/verdicts")
    assert output_df.count() == read_documents(spark, small_dir).count()
