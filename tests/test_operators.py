"""Tests for the generic DataFrame operators against results computed in plain Python."""

import itertools
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pactsync.operators.bitsets import count_numbers, drop_members, to_masks
from pactsync.operators.cleaning import (
    compute_once,
    drop_blank,
    drop_missing,
    normalize_nulls,
)
from pactsync.operators.graph import connected_components, find_roots
from pactsync.operators.merge import get_latest_per_key, unmatched, update_matched
from pactsync.operators.schema import (
    ensure_columns,
    normalize_headers,
    require_columns,
    select_mapped,
    with_optional_column,
)
from pactsync.operators.sequences import with_neighbours, with_running_aggregates
from pactsync.operators.similarity import one_edit_join
from tests.support import to_multiset


def test_headers_are_trimmed_lowercased_and_mapped(spark):
    raw_df = spark.createDataFrame(
        [(7, "x", "y")], ["\xa0Nr.Termo ", "SITUAÇÃO", "Other"]
    )
    normalized_df = require_columns(
        normalize_headers(raw_df), ["nr.termo"], optional=["absent"]
    )
    mapped_df = select_mapped(normalized_df, {"nr.termo": "code"}, keep=["situação"])
    assert [row.asDict() for row in mapped_df.collect()] == [
        {"code": "7", "situação": "x"}
    ]


def test_adds_missing_columns_and_preserves_existing_ones(spark):
    df = spark.createDataFrame([(1, 6)], "id INT, Status INT")
    evolved_df = ensure_columns(df, StructType.fromDDL("start DATE, status STRING"))
    assert evolved_df.dtypes == [("id", "int"), ("Status", "int"), ("start", "date")]
    assert to_multiset(
        with_optional_column(evolved_df, "note", "string")
    ) == to_multiset([(1, 6, None, None)])


def test_drops_rows_with_missing_or_blank_values(spark):
    rows = [
        ("a", "1"),
        ("", "1"),
        (None, "1"),
        ("b", "N/A"),
        ("c", None),
        ("d", "N/A "),
    ]
    df = normalize_nulls(
        spark.createDataFrame(rows, "code STRING, year STRING"), ["year"]
    )
    assert to_multiset(drop_blank(drop_missing(df, ["year"]), "code")) == to_multiset(
        [("a", "1"), ("d", "N/A ")]
    )


def test_converts_nan_to_null_in_float_column(spark):
    df = spark.createDataFrame([(float("nan"),), (1.5,)], ["val.cotc"])
    assert to_multiset(normalize_nulls(df, ["val.cotc"])) == to_multiset(
        [(None,), (1.5,)]
    )


def test_filter_does_not_reevaluate_computed_column(spark):
    df = compute_once(spark.range(3), {"id": F.md5(F.col("id").cast("string"))})
    filtered_df = df.filter("id > '0' AND id < 'z'")
    assert filtered_df.columns == ["id"]
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("md5") == 1
    )


KEYS = st.sampled_from(["a", "A", "a ", "", None])
VALUES = st.sampled_from(["x", "y", "", None])


@given(
    stored=st.lists(st.tuples(KEYS, VALUES), min_size=8, max_size=12),
    feed=st.lists(st.tuples(KEYS, VALUES), max_size=12),
    partitions=st.integers(1, 5),
)
def test_merge_matches_applying_updates_sequentially(spark, stored, feed, partitions):
    schema = "key STRING, value STRING, position INT"
    target_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(stored)], schema
    )
    updates_df = spark.createDataFrame(
        [(*row, n) for n, row in enumerate(feed)], schema
    )
    latest_df = get_latest_per_key(
        updates_df.repartition(partitions), ["key"], ["position"]
    )

    latest_values = {key: value for key, value in feed if key is not None}
    expected = to_multiset(
        (key, latest_values.get(key, value), n) for n, (key, value) in enumerate(stored)
    )
    merged_df = update_matched(target_df, latest_df, ["key"], ["value"])
    assert to_multiset(merged_df) == expected
    assert (
        to_multiset(update_matched(merged_df, latest_df, ["key"], ["value"]))
        == expected
    )

    target_keys = {key for key, _ in stored if key is not None}
    unmatched_df = unmatched(latest_df, target_df, ["key"]).select("key")
    assert to_multiset(unmatched_df) == to_multiset(
        (key,) for key in dict(feed) if key not in target_keys
    )


def test_merge_preserves_target_schema(spark):
    target_df = spark.createDataFrame(
        [(1, "x", "k")], "Status INT, `a.b` STRING, key STRING"
    )
    updates_df = spark.createDataFrame([("k", "06")], "key STRING, status STRING")
    merged_df = update_matched(target_df, updates_df, ["key"], ["status"])
    assert (merged_df.dtypes, to_multiset(merged_df)) == (
        target_df.dtypes,
        to_multiset([(6, "x", "k")]),
    )
    with pytest.raises(ValueError, match="absent: start"):
        update_matched(target_df, updates_df, ["key"], ["start"])


@pytest.mark.parametrize("year_type", ["SMALLINT", "INT", "DECIMAL(6, 2)", "DOUBLE"])
def test_join_keys_match_across_numeric_types(spark, year_type):
    target_df = spark.sql(f"SELECT CAST(2024 AS {year_type}) AS year, 'old' AS status")
    updates_df = spark.sql("SELECT 2024L AS year, 'new' AS status")
    merged_df = update_matched(target_df, updates_df, ["year"], ["status"])
    assert (merged_df.dtypes, to_multiset(merged_df)) == (
        target_df.dtypes,
        to_multiset([(2024, "new")]),
    )


def test_bitset_counts_are_exact_for_dense_and_sparse_values(spark):
    numbers = {
        "dense": [*range(-130, 130), *range(0, 200, 3)],
        "sparse": [-(2**63), 2**63 - 1, 2**32, 2**32, 0, 31, 63, None],
        None: [None],
    }
    rows = [(key, number) for key, values in numbers.items() for number in values]
    counts_df = count_numbers(
        spark.createDataFrame(rows, "key STRING, n BIGINT"), ["key"], "n"
    )
    assert to_multiset(counts_df) == to_multiset(
        (k, len(v), len(set(v) - {None})) for k, v in numbers.items()
    )


def test_drop_members_matches_set_difference(spark):
    rows = [
        (key, number)
        for key in "ab"
        for number in [*range(-70, 70), -(2**63), 2**63 - 1]
    ]
    members = random.Random(0).sample(rows, 150)
    df, members_df = (
        spark.createDataFrame(data, "key STRING, n BIGINT") for data in (rows, members)
    )
    remaining_df = drop_members(df, to_masks(members_df, ["key"], "n"), ["key"], "n")
    assert to_multiset(remaining_df) == to_multiset(set(rows) - set(members))


@pytest.fixture(scope="module")
def series():
    rng = random.Random(0)
    times_by_key = {
        "hot": rng.sample(range(300), 200),
        "cold": [3, 250],
        "lone": [7],
        None: [1, 2, 99],
    }
    return {
        key: [(time, rng.choice([None, -1, 2, 5])) for time in sorted(times)]
        for key, times in times_by_key.items()
    }


def make_series_df(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    return spark.createDataFrame(rows, "key STRING, time INT, value BIGINT")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_finds_previous_and_next_rows_across_buckets(spark, series, width):
    bucket = F.expr(f"time DIV {width}")
    result_df = with_neighbours(
        make_series_df(spark, series), ["key"], ["time"], bucket, ["time", "value"]
    )
    assert to_multiset(result_df) == to_multiset(
        (key, *point, prev_point, next_point)
        for key, points in series.items()
        for prev_point, point, next_point in zip(
            [None, *points], points, [*points[1:], None]
        )
    )


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_aggregates_accumulate_across_buckets(spark, series, width):
    df = make_series_df(spark, series).selectExpr(
        "key", "time", "value AS total", "value AS peak"
    )
    bucket = F.expr(f"time DIV {width}")
    result_df = with_running_aggregates(
        df, ["key"], ["time"], bucket, total=F.sum, peak=F.max
    )
    expected = []
    for key, points in series.items():
        for time, _ in points:
            seen = [value for ts, value in points if ts <= time and value is not None]
            expected.append(
                (key, time, sum(seen) if seen else None, max(seen, default=None))
            )
    assert to_multiset(result_df) == to_multiset(expected)


def test_find_roots_handles_deep_chains_branches_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 600)} | {n: 300 for n in range(1000, 1300)}
    parents |= {
        2000: 2000,
        2001: 2000,
        2010: 2011,
        2011: 2012,
        2012: 2010,
        2013: 2012,
        3000: None,
    }

    def walk_to_root(node):
        for depth in range(len(parents)):
            if parents[node] not in parents:
                return node, depth
            node = parents[node]
        return None, None

    nodes_df = spark.createDataFrame(parents.items(), "id BIGINT, parent BIGINT")
    assert to_multiset(find_roots(nodes_df)) == to_multiset(
        (node, *walk_to_root(node)) for node in parents
    )


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(range(200)))
    edges += itertools.pairwise(rng.sample(range(1000, 1200), 200))
    edges += [(2100, leaf) for leaf in range(2000, 2200)]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"))
    assert to_multiset(result_df) == to_multiset(
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    )


def test_one_edit_join_returns_each_pair_once(spark):
    alphabet = "aA\U0001f600"
    words = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(alphabet, repeat=n)
    ]

    def generate_edits(word):
        splits = [
            (word[:pos], word[pos + gap :])
            for pos in range(len(word) + 1)
            for gap in (0, 1)
        ]
        return {
            head + char + tail for head, tail in splits for char in [*alphabet, ""]
        } - {word}

    rows = [*((1, word) for word in words), (1, None), (None, "a")]
    left_df = spark.createDataFrame([*rows, (2, "a")], "key INT, left STRING")
    right_df = spark.createDataFrame([*rows, (None, "A")], "key INT, right STRING")
    assert to_multiset(
        one_edit_join(left_df, right_df, ["key"], "left", "right")
    ) == to_multiset(
        (1, word, other)
        for word in words
        for other in generate_edits(word) & set(words)
    )
