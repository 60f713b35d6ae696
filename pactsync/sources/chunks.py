"""Split delimited files into record-aligned chunks so that a large file can be read in parallel.

In multiline mode, Spark's CSV reader assigns each file to a single task. This module reads only
small files whole. The lines of a large file are grouped into blocks, which is the only shuffle of
its text. Per-block summaries then identify the blocks that start inside a quoted field, and only
the records that span a block boundary are reassembled.

Each chunk has the columns ``piece`` (the file path), ``chunk`` (a sequence number in file order),
``text`` and ``has_header``. The text is the same whether a file is read whole or split.
"""

from __future__ import annotations

import codecs
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pactsync.functions import delimited
from pactsync.storage import Storage, literal_path

WHOLE_FILE_BYTES = 32 * 1024 * 1024
LINES_PER_BLOCK = 10_000

# Maps Python codec names to Spark charset names, for encodings with single-byte line breaks.
_ENCODINGS = {"iso8859-1": "ISO-8859-1", "utf-8": "UTF-8", "ascii": "US-ASCII"}
_FORMAT_SAMPLE_BYTES = 1024 * 1024
_BLOCK_KEY_COLUMNS = ["piece", "split", "block"]


class _TextFormat(NamedTuple):
    """A large file's line separator and whether it starts with a UTF-8 byte order mark (BOM)."""

    line_end: str
    has_mark: bool


def spark_encoding(name: str) -> str:
    """Return the Spark charset name for any common alias of Latin-1, UTF-8 or ASCII.

    Other encodings are rejected regardless of file size, since large files could not be split.
    """
    try:
        return _ENCODINGS[codecs.lookup(name).name.removesuffix("-sig")]
    except LookupError:
        raise ValueError(
            f"Reports must be in Latin-1, UTF-8 or ASCII, not {name}"
        ) from None


def decode_content(content: Column, encoding: str) -> Column:
    """Decode file content. A leading BOM is stripped for UTF-8 and treated as text otherwise."""
    text = F.decode(content, encoding)
    return F.regexp_replace(text, "\\A\ufeff", "") if encoding == "UTF-8" else text


def raise_file_error(reason: str) -> Column:
    """Return an expression that fails the job with the file path (``piece``) and ``reason``."""
    return F.raise_error(F.concat("piece", F.lit(f" {reason}")))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the non-empty files at ``path`` recursively. ``content`` is read only if it is used."""
    files = spark.read.load(literal_path(path), "binaryFile", recursiveFileLookup=True)
    return files.filter("length > 0")


def read_chunks(
    spark: SparkSession, path: str, delimiter: Column, encoding: str
) -> DataFrame:
    """Read all files at ``path`` recursively as chunks. Small files need no shuffle."""
    files = list_files(spark, path)
    is_small = F.col("length") <= WHOLE_FILE_BYTES
    small_file_chunks = files.filter(is_small).select(
        F.col("_metadata.file_path").alias("piece"),
        F.expr("0L AS chunk"),
        F.expr("true AS has_header"),
        decode_content(F.col("content"), encoding).alias("text"),
    )
    large_file_paths = [
        row["path"] for row in files.filter(~is_small).select("path").collect()
    ]
    large_file_chunks = (
        _align_blocks(
            _read_blocks(spark, paths, style, encoding), delimiter, style.line_end
        )
        for style, paths in _group_by_text_format(
            Storage(spark, path), large_file_paths
        ).items()
    )
    return reduce(DataFrame.unionByName, large_file_chunks, small_file_chunks)


def _group_by_text_format(
    storage: Storage, paths: list[str]
) -> dict[_TextFormat, list[str]]:
    """Group files by their detected line separator and BOM.

    Splitting on the other separator would yield the same text, but in fewer, longer lines.
    """

    def detect_text_format(path: str) -> _TextFormat:
        sample = storage.read_start(path, _FORMAT_SAMPLE_BYTES)
        line_end = "\r" if sample.count(b"\r") > 2 * sample.count(b"\n") else "\n"
        return _TextFormat(line_end, sample.startswith(codecs.BOM_UTF8))

    paths_by_format = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for path, style in zip(paths, pool.map(detect_text_format, paths)):
            paths_by_format[style].append(path)
    return paths_by_format


def _join_lines(line_end: str, *order: str) -> Column:
    """Return an aggregate that joins ``text`` values with ``line_end``, sorted by ``order``."""
    sorted_lines = F.sort_array(F.collect_list(F.struct(*order, "text")))
    return F.array_join(sorted_lines["text"], line_end).alias("text")


def _read_blocks(
    spark: SparkSession, paths: list[str], style: _TextFormat, encoding: str
) -> DataFrame:
    """Read files as blocks of lines, splitting on either CR or LF so the other is preserved."""
    lines = spark.read.text(list(map(literal_path, paths)), lineSep=style.line_end)
    numbered_lines = lines.select(
        F.col("_metadata.file_path").alias("piece"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        F.decode(F.col("value").cast("binary"), encoding).alias("text"),
    )
    # A non-nullable key stops joins from adding a null filter, so all consumers reuse one shuffle.
    block_id = F.expr(f"coalesce(line DIV {LINES_PER_BLOCK}, 0) AS block")
    blocks = numbered_lines.groupBy("piece", "split", block_id).agg(
        _join_lines(style.line_end, "line")
    )
    # Carry the BOM separately, since Spark's line reader strips it regardless of encoding.
    bom = codecs.BOM_UTF8 if style.has_mark else b""
    return blocks.withColumn("mark", decode_content(F.lit(bom), encoding))


def _summarize_quote_states(blocks: DataFrame, delimiter: Column) -> DataFrame:
    """Compute each block's final quote state for both possible initial states.

    Both are needed because a task cannot tell whether its block starts inside a quoted field.
    """
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), text)
    return blocks.select(
        *_BLOCK_KEY_COLUMNS,
        _has_text(text).alias("has_text"),
        delimited.has_unclosed_quote(text, delimiter).alias("open_from_outside"),
        delimited.has_unclosed_quote(quote_prefixed, delimiter).alias(
            "open_from_inside"
        ),
        (F.length(delimited.get_first_record(quote_prefixed, delimiter)) - 1).alias(
            "continued_length"
        ),
        F.length(text).alias("length"),
    )


def _has_text(text: Column) -> Column:
    return text.rlike(r"[^ \t\r\n]")


def _find_record_boundaries(summaries: DataFrame) -> DataFrame:
    """Resolve each block's quote states and the ``cut`` offset where a continued record ends.

    A block whose final state is independent of its initial state resets the quote state; any other
    preserves or toggles it. The state after a block is therefore the last reset value, inverted
    once per toggle since. A file that ends inside a quoted field is rejected here, before the
    unterminated record is reassembled.
    """
    file_window = Window.partitionBy("piece").orderBy("split", "block")
    cumulative_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_count = F.count_if(
        F.expr("open_from_outside AND NOT open_from_inside")
    ).over(cumulative_window)
    reset_state = F.expr(
        "IF(open_from_outside = open_from_inside, open_from_inside != flipped, NULL)"
    )
    last_reset_state = F.coalesce(
        F.last(reset_state, ignorenulls=True).over(cumulative_window), F.lit(False)
    )
    unclosed_at_eof = F.col("ends_open") & F.lead("block").over(file_window).isNull()
    return (
        summaries.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("ends_open", last_reset_state != F.col("flipped"))
        .withColumn("starts_open", F.lag("ends_open", default=False).over(file_window))
        .withColumn(
            "starts_record", F.expr("NOT starts_open OR continued_length < length")
        )
        .select(
            *_BLOCK_KEY_COLUMNS,
            "starts_open",
            "starts_record",
            F.when(unclosed_at_eof, raise_file_error("ends inside a quoted field"))
            .otherwise(F.col("ends_open"))
            .alias("ends_open"),
            F.expr("IF(starts_open, continued_length, 0) AS cut"),
            F.count_if("starts_record").over(preceding_window).alias("earlier_blocks"),
            (F.count_if("has_text").over(preceding_window) == 0).alias("has_header"),
        )
    )


def _align_blocks(blocks: DataFrame, delimiter: Column, line_end: str) -> DataFrame:
    """Emit one chunk for each block's complete records and one per record that spans blocks.

    Spanning records get even chunk numbers, and the blocks between them get odd ones.
    """
    boundaries = _find_record_boundaries(_summarize_quote_states(blocks, delimiter))
    last_record = F.try_element_at(
        delimited.split_records(F.col("rest"), delimiter), F.lit(-1)
    )
    split_blocks = (
        blocks.join(boundaries.hint("shuffle_hash"), _BLOCK_KEY_COLUMNS, "left")
        .withColumn(
            "rest", F.expr("IF(earlier_blocks = 0, mark, '') || substr(text, cut + 1)")
        )
        .withColumn("tail", F.when(F.expr("ends_open AND starts_record"), last_record))
        .withColumn(
            "body", F.expr("nvl2(tail, left(rest, length(rest) - length(tail)), rest)")
        )
    )
    body_chunks = split_blocks.selectExpr(
        "piece", "2 * earlier_blocks + 1 AS chunk", "has_header", "body AS text"
    )
    fragments = split_blocks.withColumn(
        "body_has_text", _has_text(F.col("body"))
    ).selectExpr(
        *_BLOCK_KEY_COLUMNS,
        """stack(2, 2 * earlier_blocks, false, IF(starts_open, left(text, cut), NULL),
                    2 * earlier_blocks + 2, has_header AND NOT body_has_text, tail)
           AS (chunk, has_header, text)""",
    )
    spanning_chunks = (
        fragments.filter("text IS NOT NULL")
        .groupBy("piece", "chunk")
        .agg(
            F.bool_or("has_header").alias("has_header"),
            _join_lines(line_end, "split", "block"),
        )
    )
    return body_chunks.unionByName(spanning_chunks)
