"""Parse downloaded report files stored as bytes in a table's ``content`` column.

Each row holds one complete file with its own header. Files are therefore decoded, validated and
split without a shuffle, and an invalid file is rejected before any of its records are emitted.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactsync.columns import STANDARD_LAYOUT
from pactsync.functions import delimited
from pactsync.functions.text import normalize_name
from pactsync.operators.cleaning import compute_once
from pactsync.operators.joins import broadcast_if_small, lookup_join

# The format in which reports are exported.
ENCODING = "ISO-8859-1"
DELIMITER = ";"
# Candidate delimiters for format detection, in priority order.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t", "pipe": "|"}
ACCEPTED = "ok"

# Maps each standard header name to the layout table column that overrides it.
LAYOUT_COLUMNS = dict(
    zip(
        STANDARD_LAYOUT.mapping,
        ("code_column", "year_column", "date_column", "status_column"),
    )
)

# SQL fragments over a file's ``layout`` (struct of expected header names) and actual ``names``.
_STANDARD_NAMES = (
    "struct(" + ", ".join(f"'{name}' AS {name}" for name in LAYOUT_COLUMNS) + ")"
)
_REQUIRED_NAMES = ", ".join(f"layout.{name}" for name in STANDARD_LAYOUT.required)
_STATUS_NAME = f"layout.{STANDARD_LAYOUT.status}"
_MISSING_NAMES = (
    f"filter(array({_REQUIRED_NAMES}), name -> NOT array_contains(names, name))"
)


def header_fields(text: Column, delimiter: Column) -> Column:
    """Return the header fields, unquoted but not normalized, or null if there is no header."""
    fields = delimited.split_fields(
        delimited.get_first_record(text, delimiter), delimiter
    )
    return F.transform(fields, delimited.unquote)


def header_names(text: Column, delimiter: Column) -> Column:
    """Return the trimmed, lowercase header names, or null if there is no header."""
    return F.transform(header_fields(text, delimiter), normalize_name)


def decode_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``text`` and ``delimiter``, assuming Latin-1 and semicolons."""
    decoded = {"text": F.decode("content", ENCODING), "delimiter": F.lit(DELIMITER)}
    return files.withColumns(decoded).drop("content")


def detect_formats(files: DataFrame) -> DataFrame:
    """Like `decode_files`, but detect ``file_encoding`` and ``file_delimiter`` for each file.

    Content that is valid UTF-8 and not pure ASCII is decoded as UTF-8. The first delimiter that
    yields all required header names is used; if none does, the file is rejected downstream.
    """
    as_utf8 = F.col("content").cast("string")
    is_utf8 = F.is_valid_utf8(as_utf8) & (F.length(as_utf8) < F.octet_length("content"))
    text = F.when(
        F.col("file_encoding") == "UTF-8", F.regexp_replace(as_utf8, "\\A\ufeff", "")
    )
    required = F.lit(list(STANDARD_LAYOUT.required))

    def try_delimiter(delimiter: Column) -> Column:
        missing = F.array_except(required, header_names(F.col("text"), delimiter))
        return F.when(F.size(missing) == 0, delimiter)

    detected_delimiter = F.aggregate(
        F.lit(list(DELIMITERS.values())),
        F.lit(None).cast("string"),
        lambda acc, candidate: F.coalesce(acc, try_delimiter(candidate)),
    )
    delimiter_names = F.map_from_arrays(
        F.lit(list(DELIMITERS.values())), F.lit(list(DELIMITERS))
    )
    return (
        files.withColumn("file_encoding", F.when(is_utf8, "UTF-8").otherwise(ENCODING))
        .withColumn("text", text.otherwise(F.decode("content", ENCODING)))
        .withColumn("delimiter", F.coalesce(detected_delimiter, F.lit(DELIMITER)))
        .withColumn("file_delimiter", delimiter_names[F.col("delimiter")])
        .drop("content")
    )


def with_layouts(files: DataFrame, layouts: DataFrame) -> DataFrame:
    """Look up each file's header names by ``layout_id``, defaulting to the standard layout."""
    names = F.struct(
        *(normalize_name(col).alias(name) for name, col in LAYOUT_COLUMNS.items())
    )
    layout_lookup = broadcast_if_small(
        layouts.select("layout_id", names.alias("layout"))
    )
    return lookup_join(files, layout_lookup, ["layout_id"]).withColumn(
        "layout", F.coalesce("layout", F.expr(_STANDARD_NAMES))
    )


def inspect_files(decoded: DataFrame) -> DataFrame:
    """Validate each file, adding ``names``, ``missing_columns``, ``has_status`` and ``verdict``.

    ``verdict`` is the first error found among ``no_header``, ``missing_columns``,
    ``ambiguous_columns``, ``open_quote`` and ``long_record``, or ``ok`` if the file is valid.
    """
    if "layout" not in decoded.columns:
        decoded = decoded.withColumn("layout", F.expr(_STANDARD_NAMES))
    with_headers = decoded.withColumn("names", _names())
    return compute_once(with_headers, {"verdict": _verdict()}).selectExpr(
        "*",
        f"array_join({_MISSING_NAMES}, ',') AS missing_columns",
        f"array_contains(names, {_STATUS_NAME}) IS TRUE AS has_status",
    )


def split_files(
    inspected: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[str] = tuple(LAYOUT_COLUMNS),
) -> DataFrame:
    """Explode accepted files into data records with ``keep_columns``, ``record_no`` and ``fields``.

    Fields are returned as raw strings under their standard names. A rejected or header-only file
    yields one row with a null ``record_no``, so a single pass accounts for all files.
    """

    def build_position_expr(name: str) -> str:
        header_name = f"layout.{name}" if name in LAYOUT_COLUMNS else f"'{name}'"
        return f"int(array_position(names, {header_name})) - 1 AS {name}"

    return (
        inspected.selectExpr("*", *map(build_position_expr, fields))
        .select(*keep_columns, *fields, "delimiter", _data_records())
        .withColumn("cells", _cells())
        .select(
            *keep_columns, F.expr("record_index + 1L AS record_no"), *map(_cell, fields)
        )
    )


def read_records(
    decoded: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[str] = tuple(LAYOUT_COLUMNS),
) -> DataFrame:
    """Return the data records of valid files, skipping rejected files."""
    return split_files(inspect_files(decoded), keep_columns, fields).filter(
        "record_no IS NOT NULL"
    )


# These expressions are cached because building each node takes several JVM calls.


@cache
def _names() -> Column:
    return F.coalesce(header_names(F.col("text"), F.col("delimiter")), F.array())


@cache
def _verdict() -> Column:
    text = F.col("text")
    delimiter = F.col("delimiter")
    mapped = f"array({_REQUIRED_NAMES}, {_STATUS_NAME})"
    has_duplicates = (
        f"exists({mapped}, name -> size(filter(names, other -> other = name)) > 1)"
    )
    return (
        F.when(F.expr("size(names) = 0"), "no_header")
        .when(F.expr(f"size({_MISSING_NAMES}) > 0"), "missing_columns")
        .when(F.expr(has_duplicates), "ambiguous_columns")
        .when(delimited.fits_width(text, F.size("names"), delimiter), ACCEPTED)
        .when(delimited.has_unclosed_quote(text, delimiter), "open_quote")
        .otherwise("long_record")
    )


@cache
def _data_records() -> Column:
    records = delimited.split_records(F.col("text"), F.col("delimiter"))
    data_records = F.slice(records, 2, F.octet_length("text"))
    accepted_records = F.when(F.col("verdict") == ACCEPTED, data_records)
    return F.posexplode_outer(accepted_records).alias("record_index", "record")


@cache
def _cells() -> Column:
    return delimited.split_fields(F.col("record"), F.col("delimiter"))


@cache
def _cell(name: str) -> Column:
    return delimited.get_field_value("cells", F.col(name)).alias(name)
