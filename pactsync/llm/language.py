"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed byte n-grams. Document
frequencies are computed over all training documents. Centroids are fitted with spherical k-means on
a bounded sample of each language, one task per language. Prediction is a scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.llm.corpus import in_fold, read_documents, text_bytes
from pactsync.llm.tasks import Columns, map_texts, map_chunks
from pactsync.operators.joins import broadcast_if_small
from pactsync.workspace import materialize

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 2000
CENTROIDS_PER_LANGUAGE = 4
# Keeps the broadcast model within 128 MB.
MAX_CENTROIDS = 1024

_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
# Odd hash multiplier for each n-gram length.
_NGRAM_HASHES = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_NON_LETTERS = bytes(code for code in range(128) if not chr(code).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))

_KMEANS_ITERATIONS = 8
# Smaller clusters are more likely to be mislabeled texts than a variant of the language.
_MIN_CLUSTER_SHARE = 0.1
# A centroid's rejection threshold is a fraction of a low quantile of its members' similarities.
_OUTER_QUANTILE, _ACCEPTED_SHARE = 0.05, 0.5

Vector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: bytes) -> Vector:
    """Return the hashed n-gram features and counts of a UTF-8 text (empty if it has no letters)."""
    decoded = text.decode(errors="replace")
    if not any(map(str.isalpha, decoded)):
        return np.empty(0, np.intp), np.empty(0, np.int64)
    words = decoded.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    padded = b" " + b" ".join(words) + b" \0\0"
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
    hashes = [
        (ngrams[: len(ngrams) + 2 - size] & np.uint32(256**size - 1))
        * np.uint32(multiplier)
        for size, multiplier in _NGRAM_HASHES.items()
    ]
    features, counts = np.unique(
        np.concatenate(hashes) >> 32 - _FEATURE_BITS, return_counts=True
    )
    return features.astype(np.intp), counts


def compute_tfidf(text: bytes, idf: np.ndarray) -> Vector:
    """Return a text's feature indices and their L2-normalized TF-IDF weights."""
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


@dataclass(frozen=True)
class CentroidModel:
    """Centroids stored as matrix columns, each with a language and a minimum cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    min_cosines: list[float]

    def classify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the nearest centroid's language, its cosine similarity and a rejection flag."""
        features, weights = compute_tfidf(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = weights @ self.centroids.take(features, axis=0)
        nearest = int(cosines.argmax())
        cosine = min(float(cosines[nearest]), 1.0)
        return self.languages[nearest], cosine, cosine < self.min_cosines[nearest]


def fit_centroids(
    labeled_docs: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> CentroidModel:
    """Fit a model on the ``text`` and ``lang`` columns, skipping rows where either is null.

    Each language's centroids are fitted on up to ``sample_per_language`` distinct texts with the
    smallest hashes, so the sample does not depend on row order or duplicates.
    """
    train_df = labeled_docs.select("lang", "text").dropna()
    train_df = train_df.select(F.col("lang").cast("string"), text_bytes())
    idf = _compute_idf(train_df)

    def vectorize(texts: list[bytes]) -> Columns:
        features, weights = zip(*(compute_tfidf(text, idf) for text in texts))
        return {
            "features": [ids.astype(np.int16) for ids in features],
            "weights": list(weights),
        }

    def fit_language(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("draw")
        pairs = zip(sample["features"].to_numpy(), sample["weights"].to_numpy())
        centroids, min_cosines = _spherical_kmeans(list(pairs), centroids_per_language)
        languages = [sample["lang"][0].as_py()] * len(centroids)
        return pa.table(
            {"lang": languages, "centroid": centroids, "min_cosine": min_cosines}
        )

    sample = _sample_texts(train_df, sample_per_language)
    vectors = map_texts(
        sample, vectorize, "features ARRAY<SMALLINT>, weights ARRAY<FLOAT>"
    )
    fitted = (
        vectors.filter("size(features) > 0")
        .groupBy("lang")
        .applyInArrow(
            fit_language, "lang STRING, centroid ARRAY<FLOAT>, min_cosine DOUBLE"
        )
        .orderBy("lang", "min_cosine")
        .limit(MAX_CENTROIDS + 1)
        .toArrow()
    )
    if fitted.num_rows > MAX_CENTROIDS:
        raise ValueError(
            f"More than {MAX_CENTROIDS} centroids; lower centroids_per_language"
        )
    matrix = (
        fitted["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _FEATURES)
    )
    return CentroidModel(
        idf,
        matrix.T.copy(),
        fitted["lang"].to_pylist(),
        fitted["min_cosine"].to_pylist(),
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra last element holds the total document count.
        doc_freqs = np.zeros(_FEATURES + 1, np.int64)
        for chunk in chunks:
            doc_freqs[-1] += chunk.num_rows
            for text in chunk["text"].to_pylist():
                doc_freqs[count_ngrams(text)[0]] += 1
        features = np.flatnonzero(doc_freqs)
        yield {"feature": features, "holders": doc_freqs[features]}

    partial_df = map_chunks(
        docs.select("text"), count_doc_freqs, "feature BIGINT, holders BIGINT"
    )
    features, totals = partial_df.groupBy("feature").sum("holders").toArrow().columns
    doc_freqs = np.zeros(_FEATURES + 1)
    doc_freqs[features.to_numpy()] = totals.to_numpy()
    return (1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))).astype(np.float32)


def _sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample the distinct texts with the smallest hashes for each language.

    Rows are prefiltered with a conservative hash cutoff based on an approximate distinct count, so
    only about twice the sample size is shuffled.
    """
    hashed = docs.withColumn("draw", F.shiftrightunsigned(F.xxhash64("text"), 1))
    fraction = (2 * sample_size + 100) / F.approx_count_distinct("draw")
    cutoffs = materialize(
        hashed.groupBy("lang").agg((fraction * 2.0**63).alias("limit"))
    )
    candidates = (
        hashed.join(broadcast_if_small(cutoffs), "lang")
        .filter("draw <= limit")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("place", rank).filter(F.col("place") <= sample_size)


def _spherical_kmeans(
    vectors: list[Vector], k: int
) -> tuple[list[np.ndarray], list[float]]:
    """Return cluster centroids and their similarity thresholds, dropping undersized clusters."""
    labels = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((k, _FEATURES), np.float32)
        for cluster, (features, weights) in zip(labels, vectors):
            sums[cluster][features] += weights
        sizes = np.bincount(labels, minlength=k)
        sums = sums[sizes >= min(_MIN_CLUSTER_SHARE * len(vectors), sizes.max())]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()
        cosines = np.array(
            [w @ centroids.take(features, axis=0) for features, w in vectors]
        )
        labels = cosines.argmax(axis=1)
    nonempty = np.unique(labels)
    quantiles = [
        np.quantile(cosines[labels == n, n], _OUTER_QUANTILE) for n in nonempty
    ]
    return list(centroids.T[nonempty]), [
        _ACCEPTED_SHARE * float(cosine) for cosine in quantiles
    ]


def identify_languages(docs: DataFrame, model: CentroidModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` per row.

    ``rejected`` flags texts that score below the nearest centroid's threshold, such as those in an
    unknown language; ``lang_pred`` still holds that centroid's language. Null texts and texts with
    no letters are `UNDETERMINED` with score 0, as are all texts if the model is empty. Texts are
    never truncated, and ties are broken alphabetically by language. Each input row produces one
    output row regardless of its ID.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[bytes]) -> Columns:
        predictions = zip(*map(broadcast_model.value.classify, texts))
        return dict(zip(("lang_pred", "score", "rejected"), map(list, predictions)))

    schema = "lang_pred STRING, score DOUBLE, rejected BOOLEAN"
    return map_texts(docs.select("doc_id", text_bytes()), predict_batch, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    predictions = identify_languages(docs, fit_centroids(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
