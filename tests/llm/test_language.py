"""Test language identification on held-out texts and rejection of unknown languages."""

import random

import pytest
from pyspark.sql import functions as F

from pactsync.llm.corpus import read_documents
from pactsync.llm.language import document_languages, fit_centroids, identify_languages
from tests.llm.samples import (
    SYLLABLES,
    to_multiset,
    make_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic languages. The second is written in two scripts.
SCRIPTS = {
    "aa": [SYLLABLES],
    "bb": ["ыш жу щи фо цэ".split(), "ωψ φυ ξη θα γο".split()],
}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 40, syllables), lang)
        for lang, scripts in SCRIPTS.items()
        for syllables in scripts
        for _ in range(60)
    ]
    rows += [rows[0]] * 200 + [(None, "aa"), ("unlabelled", None), ("123", "cc")]
    return spark.createDataFrame(rows, "text STRING, lang STRING")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_centroids(labelled, sample_per_language=50)


def test_classifies_held_out_documents(spark, medium_dir):
    docs = read_documents(spark, medium_dir)
    held_out = (
        document_languages(spark, medium_dir).filter("held_out").join(docs, "doc_id")
    )
    accuracy, rejection_rate, held_out_fraction = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "avg(int(rejected))", f"count(*) / {docs.count()}"
    ).first()
    assert accuracy > 0.97 and rejection_rate < 0.03 and 0.2 < held_out_fraction < 0.3


def test_fits_separate_centroid_per_script(labelled, model):
    single_centroid_model = fit_centroids(
        labelled, sample_per_language=50, centroids_per_language=1
    )
    for syllables in SCRIPTS["bb"]:
        text = generate_text(random.Random(2), 200, syllables).upper().encode()
        lang, score, rejected = model.classify(text)
        assert (lang, rejected) == ("bb", False)
        assert single_centroid_model.classify(text)[1] < 0.8 < score <= 1


def test_rejects_unknown_language(model):
    lang, _, rejected = model.classify(b"which quick whizzy fjords glyph up")
    assert rejected and lang in SCRIPTS


def test_model_is_independent_of_row_order(labelled, model):
    shuffled_model = fit_centroids(
        labelled.repartition(5, F.rand(1)), sample_per_language=50
    )
    assert shuffled_model.languages == model.languages
    assert (shuffled_model.centroids == model.centroids).all()


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = make_edge_case_documents()
    predictions = identify_languages(make_df(spark, rows), model).collect()
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(predictions, rows):
        assert (row.lang_pred == "und") == (not (text or "").strip())
        assert 0 <= row.score <= 1


def test_predicts_undetermined_with_empty_training_set(spark):
    empty_df = make_df(spark, []).withColumn("lang", F.lit("aa"))
    model = fit_centroids(empty_df)
    assert identify_languages(empty_df, model).isEmpty()
    assert set(to_multiset(identify_languages(make_df(spark, [(1, "a")]), model))) == {
        (1, "und", 0.0, True)
    }
