"""Remove lines that are near-duplicates of an earlier line, using an exact set similarity join.

Implements the prefix-filter join with length and positional filters (Xiao et al., "Efficient
Similarity Joins for Near Duplicate Detection", 2008) using only built-in Spark functions.

1. Compute corpus-wide word frequencies and sort each line's words from rarest to most common.
2. Group lines by two of their prefix words and drop exact duplicates, keeping the earliest.
3. Compare each line with a few early lines of its group (the leaders). This resolves most of a
   large group of near-duplicates without an all-pairs comparison.
4. Join the unresolved lines with all lines on their prefix words.

The filters only prune candidates. Every remaining pair is verified against the actual words.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.llm.corpus import (
    DOC_KEY,
    doc_key_columns,
    hint_shuffle_hash,
    read_documents,
    join_doc_results,
)
from pactsync.operators.cleaning import compute_once
from pactsync.operators.joins import lookup_join, might_contain, force_shuffle_join
from pactsync.workspace import materialize, materialized

THRESHOLD = 0.8
MIN_THRESHOLD = 0.1
# Words are counted in 2 ** RARITY_BITS hash buckets. The table (up to 8 MB) is sent to every task.
RARITY_BITS = 20

_LINE_KEY = [*DOC_KEY, "line_no"]
_PROFILE_COLUMNS = ["size", "low_bits", "high_bits"]
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_MAX_LEVEL = 127
_LEVEL_SHIFT = 56
# Spark interprets lambdas but compiles plain expressions, so a line's first words are unrolled.
_UNROLLED_WORD_EXPRS = [f"get(words, {n})" for n in range(64)]
_WORDS_PER_BATCH = 8
_REMAINING_WORDS_EXPR = f"slice(words, {len(_UNROLLED_WORD_EXPRS) + 1}, size(words))"
_LEADERS_PER_GROUP = 4
# A pair needs one extra prefix match per this many words in its shorter line.
_WORDS_PER_EXTRA_MATCH = 64
# The join runs in slices by word hash, so only one slice's shuffle data is on disk at a time.
_JOIN_SLICES = 2


def remove_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Return ``doc`` (the row as a struct), cleaned ``text``, ``n_lines`` and ``removed_lines``.

    Lines are split on ``\\n``. Words are split on spaces, tabs and carriage returns, then
    lowercased. A line is removed if its Jaccard similarity to any earlier input line is at least
    ``threshold``, even if that line is also removed. ``removed_lines`` is zero-based.

    Blank lines are kept, and a null text remains null and has no lines. Lines and texts are never
    truncated. Null and duplicate IDs are ordered by `DOC_KEY`; identical rows are not deduplicated
    against each other. Empty input produces no rows.
    """
    if not MIN_THRESHOLD <= threshold <= 1:
        raise ValueError(f"The threshold must lie between {MIN_THRESHOLD} and 1")
    duplicates = _find_duplicate_lines(
        docs.select(*doc_key_columns(), "text"), Fraction(str(threshold))
    )
    joined = join_doc_results(docs, duplicates).select(
        "doc",
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        F.coalesce(F.split("doc.text", "\n"), F.array()).alias("lines"),
    )
    retained_indices = F.array_except(
        F.transform("lines", lambda _, index: index), "removed_lines"
    )
    text = F.array_join(
        F.transform(retained_indices, lambda index: F.col("lines")[index]), "\n"
    )
    return joined.select(
        "doc",
        F.when(F.size("removed_lines") > 0, text)
        .otherwise(F.col("doc.text"))
        .alias("text"),
        F.size("lines").alias("n_lines"),
        "removed_lines",
    )


@materialized
def _find_duplicate_lines(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the line numbers that match an earlier line, with one row per affected document."""
    signatures = _materialize_signatures(texts, threshold)
    # Most groups contain a single line. False positives from this filter do not affect the result.
    in_group = might_contain(
        materialize(signatures.groupBy("group").count().filter("count > 1")), "group"
    )
    deduped = materialize(
        signatures.filter(in_group)
        .groupBy("group", *_DIGEST_COLUMNS, *_PROFILE_COLUMNS)
        .agg(F.min(F.struct(*_LINE_KEY, "id", "prefix")).alias("line"))
        .select("group", *_PROFILE_COLUMNS, "line.*"),
        dictionary=False,
    )
    leader_matches = _verified(texts, _pair_with_leaders(deduped, threshold), threshold)
    match_flags = hint_shuffle_hash(leader_matches.withColumn("settled", F.lit(True)))
    lines = (
        materialize(deduped.join(match_flags, _LINE_KEY, "left"), dictionary=False)
        .unionByName(signatures.filter(~in_group), allowMissingColumns=True)
        .fillna({"settled": False})
    )
    prefix_matches = _verified(texts, _pair_by_prefix(lines, threshold), threshold)
    exact_matches = (
        signatures.filter(in_group)
        .select(*_LINE_KEY)
        .join(hint_shuffle_hash(deduped), _LINE_KEY, "left_anti")
    )
    line_numbers = F.sort_array(F.collect_set("line_no")).alias("removed_lines")
    return (
        exact_matches.union(leader_matches)
        .union(prefix_matches)
        .groupBy(*DOC_KEY)
        .agg(line_numbers)
    )


def _has_words(line: Column) -> Column:
    # Fast path: nearly all lines start with a word, and a comparison is much cheaper than a regex.
    return (line >= "!") | line.rlike(r"[^ \t\r]")


def _tokenize(line: str) -> Column:
    """Lowercase and split a line on whitespace. A one-character split avoids the regex engine."""
    text = F.col(line)
    has_tab_or_cr = text.contains("\t") | text.contains("\r")
    normalized = F.when(has_tab_or_cr, F.regexp_replace(text, "[\t\r]", " ")).otherwise(
        text
    )
    return F.split(F.lower(normalized), " ")


def _word_set(line: str) -> Column:
    return F.array_remove(F.array_distinct(_tokenize(line)), "")


def _word_hashes(line: str) -> Column:
    """Return a 64-bit hash of each distinct word. Integers deduplicate faster than strings."""
    hashes = F.transform(_tokenize(line), lambda token: F.xxhash64(token))
    return F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))


def _bucket_index_sql(word: str) -> str:
    return f"shiftrightunsigned({word}, {64 - RARITY_BITS})"


def _sort_by_rarity() -> Column:
    """Sort the hashes in ``words`` after replacing each top byte with its level from ``rarity``."""
    # Spark sorts arrays of non-nullable elements without boxing.
    rank = f"coalesce(rarity[{_bucket_index_sql('word')}] ^ word, 0L)"
    return F.expr(f"sort_array(transform(words, word -> {rank}))")


def _parity_bits(sign_op: str) -> Column:
    """Build a 64-bit parity bitmap. Each hash in ``words`` with the given sign flips one bit."""

    def bit_sql(word: str) -> str:
        return f"IF({word} {sign_op} 0, shiftleft(1L, int({word} & 63)), 0L)"

    def batch_sql(start: int) -> str:
        bits = " ^ ".join(
            map(bit_sql, _UNROLLED_WORD_EXPRS[start : start + _WORDS_PER_BATCH])
        )
        return f"IF(size(words) > {start}, {bits}, 0L)"

    batches = map(batch_sql, range(0, len(_UNROLLED_WORD_EXPRS), _WORDS_PER_BATCH))
    tail_sql = f"aggregate({_REMAINING_WORDS_EXPR}, 0L, (bits, word) -> bits ^ {bit_sql('word')})"
    return F.expr(
        " ^ ".join(
            [*batches, f"IF(size(words) > {len(_UNROLLED_WORD_EXPRS)}, {tail_sql}, 0L)"]
        )
    )


def _build_rarity_table(lines: DataFrame) -> Column:
    """Build a lookup array with each hash bucket's frequency level in the top byte of its entry.

    The level grows logarithmically with the number of lines containing the bucket's words. It is
    stored XORed with the top byte of their hashes, so XORing with a word hash recovers the level.
    """
    # Each task emits a partial count per bucket it sees, so one task per core minimizes the shuffle.
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    words = (
        lines.select("words").coalesce(n_cores).select(F.explode("words").alias("word"))
    )
    bucket_counts = words.groupBy(
        F.expr(_bucket_index_sql("word")).alias("cell")
    ).count()
    entry_sql = f"shiftleft(cell, 8) + least(floor(3 * log2(count)), {_MAX_LEVEL})"
    # Each entry also backfills the empty buckets before it, which are never looked up.
    return (
        bucket_counts.selectExpr(f"sort_array(collect_list({entry_sql})) AS entries")
        .selectExpr(f"""flatten(transform(entries, (entry, n) -> array_repeat(
                shiftleft((entry & 255) ^ shiftright(entry, {RARITY_BITS}), {_LEVEL_SHIFT}),
                int(entry DIV 256 - coalesce(get(entries, n - 1) DIV 256, -1)))))""")
        .scalar()
    )


def _prefix_length(size: Column, min_overlap_ratio: Fraction) -> Column:
    """Return the prefix length that guarantees the required matches at the given overlap ratio."""
    diff_ratio = 1 - min_overlap_ratio
    return _int_divide(
        size * diff_ratio.numerator, diff_ratio.denominator
    ) + _required_matches(size)


def _required_matches(size: Column) -> Column:
    return 1 + _int_divide(size, _WORDS_PER_EXTRA_MATCH)


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _materialize_signatures(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the output of `_compute_signatures` for all non-blank lines."""
    exploded = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    # Wrap the digests in a struct so the cache does not waste time trying to compress them.
    digest = F.struct(
        F.xxhash64("line").alias(_DIGEST_COLUMNS[0]),
        F.hash("line").alias(_DIGEST_COLUMNS[1]),
    )
    # Spark also interprets a lambda's input expressions, so cache the word sets before adding more.
    lines = exploded.filter(_has_words(F.col("line"))).select(
        *_LINE_KEY, digest.alias("digest"), _word_hashes("line").alias("words")
    )
    # The cache copies whole arrays; Parquet encodes each element. Lost partitions are recomputed.
    try:
        lines.persist(StorageLevel.DISK_ONLY).count()
        return materialize(_compute_signatures(lines, threshold), dictionary=False)
    finally:
        lines.unpersist(blocking=True)


def _compute_signatures(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each line's key, profile, ``prefix`` of rarest words, digest and ``group``.

    The profile includes a 128-bit bitmap in which each word flips one bit, so the Hamming distance
    is a lower bound on the number of differing words. The group key hashes the two most frequent
    prefix words, which near-duplicates tend to share, unlike words from line-specific edits. The
    size counts distinct 64-bit hashes, so rank collisions can only add candidates.
    """
    size = F.size("words").cast("bigint")
    signatures = lines.withColumn("rarity", _build_rarity_table(lines)).select(
        *_LINE_KEY,
        "digest.*",
        size.alias("size"),
        _parity_bits("<").alias("low_bits"),
        _parity_bits(">=").alias("high_bits"),
        F.slice(
            _sort_by_rarity(), 1, _prefix_length(size, threshold).cast("int")
        ).alias("prefix"),
    )
    frequent_first = F.transform(
        "prefix", lambda word: word.bitwiseXOR(_MAX_LEVEL << _LEVEL_SHIFT)
    )
    group_key = F.xxhash64(F.slice(F.sort_array(frequent_first), 1, 2))
    line_id = F.monotonically_increasing_id()
    return signatures.withColumns({"group": group_key, "id": line_id})


def _place(side: str) -> Column:
    return F.struct(*(f"{side}.{name}" for name in _LINE_KEY))


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether lines ``x`` and ``y`` meet the Jaccard threshold given their word overlap."""
    numerator, denominator = threshold.as_integer_ratio()
    return (
        overlap * (numerator + denominator)
        >= (F.col("x.size") + F.col("y.size")) * numerator
    )


def _passes_profile_filters(threshold: Fraction) -> Column:
    """Check whether ``x`` and ``y`` pass the length filter and the bitmap bound on overlap."""
    hamming_sql = (
        "bit_count(x.low_bits ^ y.low_bits) + bit_count(x.high_bits ^ y.high_bits)"
    )
    max_overlap = F.expr(f"shiftright(x.size + y.size - ({hamming_sql}), 1)")
    return _meets_threshold(max_overlap, threshold) & _meets_threshold(
        F.least("x.size", "y.size"), threshold
    )


@materialized
def _pair_with_leaders(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs between each line and a few of the earliest lines in its group."""
    line = F.struct(*_LINE_KEY, *_PROFILE_COLUMNS)
    salt = F.pmod("doc_tag", F.lit(_LEADERS_PER_GROUP))
    leaders = (
        lines.groupBy("group", salt)
        .agg(F.min(line).alias("y"), F.count("*").alias("followers"))
        .filter("followers > 1")
        .select("group", "y")
    )
    return (
        lookup_join(lines.select("group", line.alias("x")), leaders, ["group"], "inner")
        .filter(_passes_profile_filters(threshold) & (_place("y") < _place("x")))
        .select(_place("y").alias("earlier"), _place("x").alias("later"))
    )


@materialized
def _pair_by_prefix(lines: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all candidate pairs that pass the filters and whose later line is not ``settled``.

    Unresolved lines probe the index. When both are unresolved, the shorter is indexed, which allows
    a shorter prefix. Known duplicates (``settled``) are only indexed, so they never pair together.
    """
    index_prefix_length = _prefix_length(F.col("size"), 2 * threshold / (1 + threshold))
    postings = lines.select("*", F.posexplode("prefix").alias("position", "word"))
    columns = [
        "word",
        "id",
        *_PROFILE_COLUMNS,
        (F.col("size") - F.col("position")).alias("rest"),
    ]
    probes = postings.filter("NOT settled").select(*columns)
    is_indexed = F.col("settled") | (F.col("position") < index_prefix_length)
    index = postings.filter(is_indexed).select(*columns, "settled")

    min_matches = _required_matches(F.least("x.size", "y.size"))
    positional_filter = _meets_threshold(
        F.least("x.rest", "y.rest") + min_matches - 1, threshold
    )
    order_filter = "y.size < x.size OR y.size = x.size AND y.id < x.id OR y.settled"
    # Evaluate the profile filters first, since they alone prune nearly every pair.
    join_condition = (
        F.expr("x.word = y.word")
        & _passes_profile_filters(threshold)
        & F.expr(order_filter)
        & positional_filter
    )

    def count_matches(slice_id: int) -> DataFrame:
        left, right = (
            df.filter(f"word % {_JOIN_SLICES} = {slice_id}") for df in (probes, index)
        )
        joined = left.alias("x").join(
            force_shuffle_join(right).alias("y"), join_condition
        )
        pairs = joined.select(
            F.expr("x.id AS x"), F.expr("y.id AS y"), min_matches.alias("needed")
        )
        return materialize(pairs.groupBy(*pairs.columns).count())

    line_keys = lines.select("id", F.struct(*_LINE_KEY), "settled")
    return (
        reduce(DataFrame.union, map(count_matches, range(_JOIN_SLICES)))
        .groupBy("x", "y", "needed")
        .agg(F.sum("count").alias("matches"))
        .filter("matches >= needed")
        .join(line_keys.toDF("x", "x_place", "x_settled"), "x")
        .join(line_keys.toDF("y", "y_place", "y_settled"), "y")
        .filter("NOT IF(x_place < y_place, y_settled, x_settled)")
        .selectExpr(
            "least(x_place, y_place) AS earlier", "greatest(x_place, y_place) AS later"
        )
    )


@materialized
def _verified(texts: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return the matching later line keys."""
    lookup = materialize(
        pairs.select(F.inline(F.array("earlier", "later")))
        .groupBy(*DOC_KEY)
        .agg(F.collect_set("line_no").alias("wanted"))
    )
    candidate_docs = texts.filter(might_contain(lookup, "doc_rank")).join(
        hint_shuffle_hash(lookup), DOC_KEY
    )
    extract_lines_sql = (
        "inline(transform(wanted, n -> struct(n AS line_no, lines[n] AS line)))"
    )
    lines = materialize(
        compute_once(candidate_docs, {"lines": F.split("text", "\n")})
        .selectExpr(*DOC_KEY, extract_lines_sql)
        .select(F.struct(*_LINE_KEY).alias("place"), "line")
        .distinct()
    )
    word_sets = (
        pairs.join(lines.toDF("later", "x"), "later")
        .join(lines.toDF("earlier", "y"), "earlier")
        .select("later", *(_word_set(side).alias(side) for side in "xy"))
    )
    overlaps = word_sets.select(
        "later",
        F.size(F.array_intersect("x", "y")).cast("bigint").alias("overlap"),
        *(
            F.struct(F.size(side).cast("bigint").alias("size")).alias(side)
            for side in "xy"
        ),
    )
    has_match = F.bool_or(_meets_threshold(F.col("overlap"), threshold)).alias(
        "similar"
    )
    return overlaps.groupBy("later").agg(has_match).filter("similar").select("later.*")


def drop_similar_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Deduplicate lines in ``text``, keeping all columns and dropping rows that become blank."""
    cleaned = remove_similar_lines(docs, threshold)
    should_keep = (F.size("removed_lines") == 0) | F.col("text").rlike(r"[^ \t\r\n]")
    retained = compute_once(cleaned, {"stays": should_keep}).filter("stays")
    return retained.select(
        F.col("doc").withField("text", F.col("text")).alias("doc")
    ).select("doc.*")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicates of earlier corpus lines removed."""
    return remove_similar_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc.doc_id",
        F.col("n_lines").cast("bigint"),
        F.size("removed_lines").cast("bigint").alias("n_removed"),
        F.array_join(F.col("removed_lines").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )
