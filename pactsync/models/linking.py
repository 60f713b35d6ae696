"""Record linkage: match report rows to contracts by description, supplier and amount, not by key.

Both sides are converted to hashed features, such as a (supplier, amount) pair. A report row's rarest
features act as blocking keys to select candidates, which are then compared on all features.
Contracts are deduplicated by descriptive fields and report rows by features, so a common feature
never cross-joins a group of duplicates. A logistic regression trained on the matching keys learns
the weight of each feature group.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import ARRIVAL_ORDER, DESCRIPTIVE_FIELDS, KEY_COLUMNS
from pactsync.functions.numbers import parse_amount
from pactsync.functions.text import null_if_empty, plain_words
from pactsync.operators.cleaning import normalize_nulls
from pactsync.operators.joins import (
    lookup_join,
    force_shuffle_join,
    repartition_for_fanout,
)
from pactsync.operators.merge import get_latest_per_key
from pactsync.plans.reports import clean_report, contracts_per_key
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables
from pactsync.workspace import materialize

# Word n-gram sizes, used to match truncated or edited descriptions.
PHRASE_WORDS = {"phrase": 2, "long_phrase": 4}
# Fields that must match in each group. A group starting with a phrase has one feature per n-gram.
FEATURE_GROUPS = (
    ("description", "supplier", "amount"),
    ("description", "supplier", "rough_amount"),
    ("description", "supplier"),
    ("description", "amount"),
    ("supplier", "amount"),
    ("description",),
    ("amount",),
    ("phrase", "supplier"),
    ("long_phrase", "supplier"),
)
# A feature is a blocking key if it is at most this many times as frequent as the row's rarest.
RARITY_RATIO = 3
# Prepositions and company suffixes, which reports often omit or spell inconsistently.
STOP_WORDS = (
    "a",
    "da",
    "das",
    "de",
    "do",
    "dos",
    "e",
    "em",
    "ltda",
    "me",
    "na",
    "no",
    "s",
    "sa",
)
NUM_FOLDS = 2
MIN_SCORE = 0.1


def link_keys(
    rows: DataFrame, contracts: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the contract that best matches each reported key's latest valid row.

    The candidate is null if the best ``score`` is below ``min_score``. Reported and stored keys are
    compared only to label the training examples, and each key is scored out of fold, by a model
    trained on the other folds.
    """
    reported = materialize(_build_key_features(rows, contracts))
    stored = materialize(_build_contract_features(contracts))
    known = materialize(_match_known_features(reported, stored))
    evidence = materialize(_compute_candidate_evidence(known, reported, stored))
    true_keys = contracts.select("id", F.struct(*KEY_COLUMNS).alias("stored_key"))
    candidates = materialize(
        reported.drop("by_kind")
        .join(known.select("key_no", "signature"), "key_no")
        .join(evidence.join(true_keys, "id"), "signature")
        .withColumn(
            "label",
            F.struct(*KEY_COLUMNS).eqNullSafe(F.col("stored_key")).cast("double"),
        )
        .drop("stored_key")
    )
    fold_scores = [
        _train(candidates.filter(f"has_match AND fold != {fold}"))
        for fold in range(NUM_FOLDS)
    ]
    score = F.array(*fold_scores)[F.col("fold")].alias("score")
    scored = candidates.select(
        *KEY_COLUMNS, score, "overlap", F.col("id").alias("candidate_id")
    )
    best = get_latest_per_key(scored, KEY_COLUMNS, ["score", "overlap"]).filter(
        F.col("score") >= min_score
    )
    return reported.join(best, list(KEY_COLUMNS), "left").select(
        *KEY_COLUMNS, "has_match", "candidate_id", "score"
    )


def link_report_keys_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a contract for every reported key, primarily to resolve unmatched keys."""
    return link_keys(*read_tables(spark, data_dir, ROWS, CONTRACTS))


def _build_key_features(rows: DataFrame, contracts: DataFrame) -> DataFrame:
    """Build features for each key's latest valid row, with ``has_match``, ``fold`` and ``key_no``."""
    extra_columns = [*ARRIVAL_ORDER, *DESCRIPTIVE_FIELDS]
    latest = get_latest_per_key(
        clean_report(rows, extra_columns).select(*KEY_COLUMNS, *extra_columns),
        KEY_COLUMNS,
        ARRIVAL_ORDER,
    )
    matched = latest.join(contracts_per_key(contracts), list(KEY_COLUMNS), "left")
    normalized = _normalize_descriptive_fields(
        normalize_nulls(matched, ["txt_obj", "nom_forn"]).select(
            *KEY_COLUMNS,
            F.isnotnull("contracts").alias("has_match"),
            F.pmod(F.hash(*DESCRIPTIVE_FIELDS), NUM_FOLDS).alias("fold"),
            F.col("txt_obj").alias("objeto"),
            F.col("nom_forn").alias("fornecedor"),
            parse_amount("val_cotc").alias("valor"),
        )
    )
    features = _with_features(normalized, *KEY_COLUMNS, "has_match", "fold")
    return features.withColumn("key_no", F.monotonically_increasing_id())


def _normalize_descriptive_fields(df: DataFrame) -> DataFrame:
    """Replace ``objeto``, ``fornecedor`` and ``valor`` with normalized forms for fuzzy matching."""

    def normalize_text(name: str) -> Column:
        words = F.filter(plain_words(F.col(name)), lambda word: ~word.isin(*STOP_WORDS))
        return null_if_empty(F.array_join(words, " "))

    normalized_columns = {
        "description": normalize_text("objeto"),
        "supplier": normalize_text("fornecedor"),
        "amount": F.col("valor").try_cast("decimal(15,2)"),
        "rough_amount": F.round(F.log2("valor")),
    }
    return df.withColumns(normalized_columns).drop("objeto", "fornecedor", "valor")


def _with_features(normalized: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns and ``by_kind``, which has one hash array per feature group."""
    tokenized = normalized.withColumn("words", F.split("description", " "))
    return tokenized.select(
        *keep, F.array(*map(_hash_features, FEATURE_GROUPS)).alias("by_kind")
    )


def _hash_features(kind: Sequence[str]) -> Column:
    """Return a row's hashes for one feature group, or an empty array if any field is null."""
    fields = [field for field in kind if field not in PHRASE_WORDS]
    fields_hash = F.xxhash64(F.lit(" ".join(kind)), *fields)
    hashes = F.array(fields_hash)
    if ngram_size := PHRASE_WORDS.get(kind[0]):
        end_words = F.slice("words", ngram_size, F.array_size("words"))
        ngrams = F.transform(
            end_words, lambda _, i: F.xxhash64(F.slice("words", i + 1, ngram_size))
        )
        hashes = F.transform(
            F.array_distinct(ngrams), lambda ngram: F.xxhash64(ngram, fields_hash)
        )
    return F.coalesce(
        F.when(reduce(operator.and_, map(F.isnotnull, fields)), hashes), F.array()
    )


def _build_contract_features(contracts: DataFrame) -> DataFrame:
    """Build features per group of duplicate contracts, with its lowest ``id`` and ``copies`` count."""
    normalized = _normalize_descriptive_fields(
        repartition_for_fanout(
            contracts.select("id", "objeto", "fornecedor", "valor"), ["id"]
        )
    )
    deduplicated = normalized.groupBy(*normalized.drop("id").columns).agg(
        F.expr("min(id) AS id"), F.expr("count(*) AS copies")
    )
    return _with_features(repartition_for_fanout(deduplicated, ["id"]), "id", "copies")


def _build_postings(stored: DataFrame) -> DataFrame:
    return stored.select("id", F.explode(F.flatten("by_kind")).alias("clue"))


def _match_known_features(reported: DataFrame, stored: DataFrame) -> DataFrame:
    """Per ``key_no``, return a ``signature`` of its features found in contracts, and the rarest ones.

    A feature unique to one contract resolves directly to that contract's ID in ``sole_holders``.
    Only the remaining ``rare_clues`` need a second lookup.
    """
    frequencies = (
        _build_postings(stored)
        .groupBy("clue")
        .agg(
            F.expr("count(*) AS holders"),
            F.expr("IF(count(*) = 1, min(id), NULL) AS sole_holder"),
        )
    )
    features = reported.selectExpr(
        "key_no", "explode_outer(by_kind) AS clues"
    ).selectExpr("key_no", "size(clues) AS of_kind", "explode(clues) AS clue")
    matched = lookup_join(features, force_shuffle_join(frequencies), ["clue"], "inner")
    rare_features_sql = f"filter(shared, clue -> clue.holders <= {RARITY_RATIO} * fewest).clue AS rare_clues"
    # The join spreads a key's features across partitions, so map-side aggregation saves nothing.
    return (
        repartition_for_fanout(matched, ["key_no"])
        .groupBy("key_no")
        .agg(
            F.expr("bit_xor(xxhash64(clue, of_kind)) AS signature"),
            F.expr("min(holders) AS fewest"),
            F.expr("collect_set(sole_holder) AS sole_holders"),
            F.expr(
                "collect_list(IF(holders > 1, struct(holders, clue), NULL)) AS shared"
            ),
        )
        .selectExpr("key_no", "signature", "sole_holders", rare_features_sql)
    )


def _feature_overlap_ratio(number: int) -> Column:
    """Return the fraction of ``wanted`` features in group ``number`` that are also in ``by_kind``."""
    reported = f"wanted[{number}]"
    stored = f"by_kind[{number}]"
    if FEATURE_GROUPS[number][0] not in PHRASE_WORDS:
        return F.expr(f"double(arrays_overlap({reported}, {stored}))")
    intersection = f"array_intersect({reported}, {stored})"
    return F.expr(
        f"aggregate({intersection}, 0D, (total, clue) -> total + 1 / size({reported}))"
    )


def _compute_candidate_evidence(
    known: DataFrame, reported: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each signature's candidates, with ``evidence`` from 0 to 1 per feature group.

    Evidence is a candidate's feature overlap ratio divided by the number of contracts with the same
    ratios. Those contracts are indistinguishable, so the lowest ID represents them.
    """
    first_keys = known.groupBy("signature").agg(F.expr("min(key_no) AS key_no"))
    deduplicated = materialize(
        known.join(first_keys.select("key_no"), "key_no", "left_semi")
    )
    pairs = (
        deduplicated.selectExpr("key_no", "signature", "explode(rare_clues) AS clue")
        .join(force_shuffle_join(_build_postings(stored)), "clue")
        .select("key_no", "signature", "id")
        .union(deduplicated.selectExpr("key_no", "signature", "explode(sole_holders)"))
        .distinct()
    )
    reported_features = reported.selectExpr("key_no", "by_kind AS wanted")
    return (
        lookup_join(pairs.join(stored, "id"), reported_features, ["key_no"], "inner")
        .groupBy(
            "signature",
            F.array(*map(_feature_overlap_ratio, range(len(FEATURE_GROUPS)))).alias(
                "shares"
            ),
        )
        .agg(F.expr("min(id) AS id"), F.expr("sum(copies) AS ties"))
        .selectExpr(
            "signature",
            "id",
            "transform(shares, share -> round(share / ties, 1)) AS evidence",
            "aggregate(shares, 0D, (total, share) -> total + share) AS overlap",
        )
    )


def _train(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over ``evidence``.

    Evidence is rounded to tenths, so the many duplicate examples collapse into count-weighted rows.
    """
    weighted = examples.groupBy("evidence", "label").agg(
        F.expr("double(count(*)) AS weight")
    )
    # Two pseudo-examples (no evidence and full evidence) keep the model usable without training data.
    prior = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        f"array_repeat(double(id), {len(FEATURE_GROUPS)}) AS evidence",
        "double(id) AS label",
        "1D AS weight",
    )
    training = weighted.union(prior).withColumn("features", array_to_vector("evidence"))
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.001, maxIter=15, tol=0.001
    )
    model = estimator.fit(training)
    terms = (
        F.col("evidence")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, model.intercept)))
