"""Skew-tolerant equi-joins and related helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactsync.workspace import materialize

MAX_BROADCAST_ROWS = 10_000
# Cap the `might_contain` bitmap at 8 MB, since it is sent to every task.
_MAX_BITMAP_LONGS = 1 << 20


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``keys``, to a lookup with one or a few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. A lookup just grouped by the join keys does not: Spark reuses its partitioning,
    so a hot key in ``df`` ends up in one task. Adding a key hash to the join keys forces a separate
    shuffle of the lookup. That shuffle is cheap and also provides the runtime size statistics Spark
    uses to decide whether to broadcast it.
    """
    # Equal numbers of different types hash differently, so cast both sides to the same type.
    cast_keys = (
        F.col(field.name).try_cast(field.dataType)
        for field in lookup.select(*keys).schema
    )
    key_hash = F.xxhash64(*cast_keys).alias("_key_hash")
    joined = df.select("*", key_hash).join(
        lookup.select("*", key_hash), ["_key_hash", *keys], how
    )
    return joined.drop("_key_hash")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows with unique ``keys`` across all shuffle partitions before a fan-out.

    AQE sizes tasks by input bytes, not by the number of rows they produce.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for exploded rows, since Spark only knows their pre-explode size."""
    return df.hint("merge")


def might_contain(df: DataFrame, key: str) -> Column:
    """Return a Bloom-filter predicate that is true for every row whose ``key`` is in ``df``.

    It checks a single hash against a bitmap, dropping most unmatched rows before a join's shuffle.
    The false positive rate is low up to a million keys and rises beyond that.
    """
    n_longs = min(df.count() + 1, _MAX_BITMAP_LONGS)
    word_index = f"int(pmod(shiftright(xxhash64({key}), 6), {n_longs}))"
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    zero_words = df.sparkSession.range(n_longs).selectExpr("int(id)", "0L")
    bits = df.selectExpr(f"{word_index} AS cell", f"{bit_mask} AS bits").union(
        zero_words
    )
    words = bits.groupBy("cell").agg(F.bit_or("bits").alias("bits"))
    bitmap = materialize(
        words.selectExpr("sort_array(collect_list(struct(*))).bits AS bits")
    )
    return F.get(bitmap.scalar(), F.expr(word_index)).bitwiseAND(F.expr(bit_mask)) != 0
