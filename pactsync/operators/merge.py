"""Deduplicate a feed to one update per key and merge the updates into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactsync.operators.joins import lookup_join
from pactsync.operators.schema import validate_column_names, quoted

# Flag columns that `merge_with_flags` adds to the target rows.
MATCHED = "_matched"
CHANGED = "_changed"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's last row in ascending ``order``, with optional per-key ``aggregates``.

    Uses an aggregate instead of a window, so each task shuffles one row per key regardless of
    skew. Ties are broken by the remaining columns, never by storage order.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    grouped = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_columns)).alias("_last"),
        *(agg.alias(name) for name, agg in aggregates.items()),
    )
    return grouped.select(*keys, "_last.*", *aggregates)


def merge_with_flags(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    set_columns: Sequence[str],
    version_column: str | None = None,
    overwrite_with_null: bool = True,
) -> DataFrame:
    """Apply updates as in `update_matched` and append the `MATCHED` and `CHANGED` flag columns.

    ``version_column`` names one of the ``set_columns`` that must never decrease: a target row with
    a higher version than its update is treated as unmatched. If ``overwrite_with_null`` is false,
    a null in an update preserves the existing value.
    """
    set_names = [name.lower() for name in set_columns]
    validate_column_names([name.lower() for name in target.columns], set_names)
    update = F.col("_update")
    matched = update.isNotNull()
    if version_column:
        matched &= F.coalesce(
            update[version_column] >= F.col(version_column), F.lit(True)
        )

    columns, changed = [], F.lit(False)
    for field in target.schema:
        value = old = F.col(quoted(field.name))
        if field.name.lower() in set_names:
            new = update[field.name].cast(field.dataType)
            value = F.when(
                matched, new if overwrite_with_null else F.coalesce(new, old)
            ).otherwise(old)
            changed |= ~value.eqNullSafe(old)
        columns.append(value.alias(field.name))

    joined = lookup_join(
        target, updates.select(*keys, F.struct(*set_columns).alias("_update")), keys
    )
    return joined.select(*columns, matched.alias(MATCHED), changed.alias(CHANGED))


def update_matched(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    set_columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``set_columns`` on every target row that matches an update on ``keys``.

    ``updates`` must have one row per key. Null update values overwrite existing values, null keys
    never match, and no rows are inserted or deleted.
    """
    return merge_with_flags(target, updates, keys, set_columns).drop(MATCHED, CHANGED)


def unmatched(updates: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the updates with no matching key in the target."""
    return updates.join(target.select(*keys).distinct(), list(keys), "left_anti")
