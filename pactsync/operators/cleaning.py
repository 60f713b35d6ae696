"""Row-level cleaning transformations that require no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactsync.functions.text import MISSING_TOKENS, is_missing
from pactsync.operators.schema import quoted


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens, including float NaN, with null in the given columns."""

    def null_if_missing(value: Column) -> Column:
        return F.when(~is_missing(value.cast("string"), tokens), value)

    return df.withColumns(
        {name: null_if_missing(F.col(quoted(name))) for name in columns}
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.dropna(subset=list(columns))


def drop_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null or an empty string."""
    return df.filter(F.col(column) != "")


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating costly expressions in later filters.

    Catalyst's predicate pushdown inlines projected expressions into the filter, so a parser would
    run once per reference. Wrapping them in a single-row generator blocks that pushdown.
    """
    other_columns = (quoted(name) for name in df.columns if name not in columns)
    return df.select(
        *other_columns, F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )
