"""Tests that each pipeline stage drops exactly the expected documents."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pactsync.workspace import materialize
from tests.llm.samples import make_df, make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Create a data directory with 30 clean documents, edge cases, and one test case per stage."""
    rng = random.Random(1)
    clean_texts = [
        "\n".join(generate_text(rng, 40) for _ in range(3)) for _ in range(30)
    ]
    leaked_text = generate_text(rng, 15)
    rows = [
        *enumerate(clean_texts),
        (100, generate_text(rng, 90).replace(" ", "### ")),
        (101, clean_texts[1]),
        (102, clean_texts[2].replace("\n", " ")),
        (103, f"{generate_text(rng, 40)} {leaked_text} {generate_text(rng, 40)}"),
        (104, clean_texts[4].split("\n")[0] + "\n" + generate_text(rng, 70)),
        *make_edge_case_documents(),
    ]
    data_dir = str(tmp_path_factory.mktemp("planted"))
    docs_df = make_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, [(1, leaked_text), (None, None)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return data_dir


def test_each_stage_drops_expected_documents(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    input_dtypes = docs_df.dtypes
    dropped_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("n_chars != length(text)").isEmpty()
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize(stage(spark, docs_df, planted))
        dropped_by_stage[name] = input_ids - {row.doc_id for row in docs_df.collect()}
    assert dropped_by_stage == {
        "quality_rules": {100, 9000, 9001, 9002, 9006, -9008},
        "line_dedup": {101, None},
        "near_dedup": {102},
        "decontamination": {103},
        "packing": set(),
    }


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], "item_id").write.parquet(f"{tmp_path}/benchmark.parquet")
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
