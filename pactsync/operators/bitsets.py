"""Exact integer sets, stored as one bit ``mask`` per ``block`` of 64 consecutive values.

For dense values, such as a delivery's line numbers, one row is shuffled or stored instead
of 64.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactsync.operators.joins import lookup_join


def to_masks(
    df: DataFrame, keys: Sequence[str], column: str, **aggregates: Column
) -> DataFrame:
    """Encode each key's ``column`` values as bitmasks, with optional per-block ``aggregates``."""
    return df.groupBy(*keys, _block(column)).agg(
        F.bit_or(_bit_mask(column)).alias("mask"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )


def merge_masks(masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the union of each key's bitsets."""
    return masks.groupBy(*keys, "block").agg(F.bit_or("mask").alias("mask"))


def drop_members(
    df: DataFrame, masks: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Drop rows whose ``column`` value is in their key's bitset."""
    joined = lookup_join(df.select("*", _block(column)), masks, [*keys, "block"])
    return joined.filter(
        F.zeroifnull("mask").bitwiseAND(_bit_mask(column)) == 0
    ).select(*df.columns)


def count_numbers(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each key's ``row_count`` and the ``distinct_count`` of its ``column`` values."""
    blocks = to_masks(df, keys, column, row_count=F.count("*"))
    return blocks.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        F.sum(F.zeroifnull(F.bit_count("mask"))).alias("distinct_count"),
    )


def _block(column: str) -> Column:
    return F.shiftright(column, 6).alias("block")


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int({column} & 63))")
