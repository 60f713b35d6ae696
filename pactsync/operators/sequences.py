"""Skew-tolerant window operations that avoid processing a whole key in one task.

A plain window sorts all rows of a key in one partition. Here ``span`` splits each key into buckets,
such as hours. Rows are sorted within their bucket, and only one or two rows per bucket are combined
by key. ``span`` must be non-decreasing with respect to ``order``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactsync.workspace import materialize

Aggregate = Callable[[str], Column]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: Column,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the lag and lead of ``columns`` within each key.

    They are null for a key's first and last row respectively. ``order`` must be unique within a key.
    """
    values = F.struct(*columns)
    span_window = Window.partitionBy(*keys, "_span").orderBy(*order)
    neighbours = {
        "previous": F.lag(values).over(span_window),
        "next": F.lead(values).over(span_window),
    }
    return (
        df.withColumn("_span", span)
        .withColumns(neighbours)
        # Move each bucket's first and last rows to a shared null bucket to lag/lead across buckets.
        .withColumn(
            "_span", F.expr("IF(previous IS NULL OR next IS NULL, NULL, _span)")
        )
        .withColumns(
            {
                name: F.coalesce(name, neighbour)
                for name, neighbour in neighbours.items()
            }
        )
        .drop("_span")
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: Column,
    **aggregates: Aggregate,
) -> DataFrame:
    """Replace each named column with its running aggregate per key, including the current row.

    The aggregates must be able to combine their own partial results, like ``F.sum``, ``F.min`` and
    ``F.max``: each bucket is seeded with one extra row that aggregates all preceding buckets.
    """
    bucketed = materialize(df).withColumn("_span", span)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_span")
        .agg(*(agg(name).alias(name) for name, agg in aggregates.items()))
        .withColumns(
            {name: agg(name).over(preceding_window) for name, agg in aggregates.items()}
        )
        .dropna("all", subset=list(aggregates))
    )
    running_window = (
        Window.partitionBy(*keys, "_span")
        .orderBy(F.asc_nulls_first("_is_row"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        bucketed.withColumn("_is_row", F.lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(
            {name: agg(name).over(running_window) for name, agg in aggregates.items()}
        )
        .filter("_is_row")
        .drop("_span", "_is_row")
    )


def number_changes(
    df: DataFrame, keys: Sequence[str], order: str, span: Column, columns: Sequence[str]
) -> DataFrame:
    """Return each key's first row and every row whose ``columns`` differ from the previous row.

    Adds a 1-based ``number`` and ``until``, the next change's ``order`` value. ``order`` must be
    unique within a key. Changes are first numbered within their bucket. Each bucket's first row then
    gets the offset and next change from the other buckets, and these propagate to the remaining rows.
    """
    values = F.struct(*columns)
    span_window = Window.partitionBy(*keys, "_span").orderBy(order)
    full_span_window = span_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_changes = materialize(
        df.select(*keys, order, *columns, span.alias("_span"))
        .withColumn("_differs", ~F.lag(values).over(span_window).eqNullSafe(values))
        .filter("_differs")
        .withColumns(
            {
                "_place": F.row_number().over(span_window),
                "until": F.lead(order).over(span_window),
                "_places": F.count("*").over(full_span_window),
                "_last": F.last(values).over(full_span_window),
            }
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("_span")
    change_count = F.col("_places") - (~F.col("_differs")).cast("int")
    first_change = f"IF(_differs, {order}, until)"
    first_rows = (
        span_changes.filter("_place = 1")
        .withColumn("_differs", ~F.lag("_last").over(key_window).eqNullSafe(values))
        .withColumn("_offset", F.sum(change_count).over(key_window) - F.col("_places"))
        .withColumn(
            "_next", F.expr(f"lead({first_change}) IGNORE NULLS").over(key_window)
        )
    )
    return (
        first_rows.unionByName(
            span_changes.filter("_place > 1"), allowMissingColumns=True
        )
        .select(
            *keys,
            order,
            *columns,
            (F.first("_offset").over(full_span_window) + F.col("_place")).alias(
                "number"
            ),
            F.coalesce("until", F.first("_next").over(full_span_window)).alias("until"),
            "_differs",
        )
        .filter("_differs")
        .drop("_differs")
    )
