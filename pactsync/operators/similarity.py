"""An exact similarity join for strings at Levenshtein distance 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pactsync.operators.joins import force_shuffle_join, repartition_for_fanout
from pactsync.workspace import materialize


def one_edit_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_text: str,
    right_text: str,
) -> DataFrame:
    """Join rows with equal ``keys`` whose strings differ by one insertion, deletion or substitution.

    Both sides must be unique on keys and text. Matching strings share the prefix and suffix around
    the edit, so a hash of those is the join key. Variants carry only a row ID and the strings are
    joined back for candidate pairs, so shuffle size grows linearly with string length.
    """
    left = materialize(left.withColumn("_left", F.monotonically_increasing_id()))
    right = materialize(right.withColumn("_right", F.monotonically_increasing_id()))
    right_variants = force_shuffle_join(
        _explode_deletion_variants(right, "_right", keys, right_text)
    )
    pairs = (
        _explode_deletion_variants(left, "_left", keys, left_text)
        .join(right_variants, "_gap")
        .drop("_gap")
        .distinct()
    )
    return (
        pairs.join(left, "_left")
        .join(right, ["_right", *keys])
        .filter(F.levenshtein(left_text, right_text, 1) == 1)
        .drop("_left", "_right")
    )


def _explode_deletion_variants(
    df: DataFrame, id_column: str, keys: Sequence[str], text_column: str
) -> DataFrame:
    """Emit a hash of the keys, prefix and suffix for each split that deletes at most one character."""
    # An even `_cut` splits between two characters; an odd one deletes a character.
    prefix = f"left({text_column}, _cut DIV 2)"
    suffix = f"substr({text_column}, (_cut + 1) DIV 2 + 1)"
    return (
        repartition_for_fanout(df.dropna(subset=list(keys)), [id_column])
        .withColumn("_cut", F.explode(F.sequence(F.lit(0), 2 * F.length(text_column))))
        .select(
            id_column, F.xxhash64(*keys, F.expr(prefix), F.expr(suffix)).alias("_gap")
        )
    )
