"""Emulate a single-node report loader that infers column types per file.

In such a loader, how a value is parsed depends on the other records in its file:

* If all codes or all statuses are numeric, ``007`` becomes ``7``, or ``7.0`` if any is missing.
  A missing code or status becomes the string ``nan``.
* The first date determines the format, and dates in other formats become null. An ISO date is
  parsed as year, day, month where possible. Only the years 1677 to 2262 are supported.
* If the first record has more fields than the header, all columns shift. A record with even more
  fields fails the whole file, as does a single non-integer year.

The refresh has none of these quirks. They are emulated to show what migrating to it will change.
Only simple formats are emulated. The loader's result for any other format is flagged as unknown.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pactsync.columns import (
    CONTRACT_CODE,
    FILE_ORDER,
    STANDARD_LAYOUT,
    START_DATE,
    STATUS,
    CONTRACT_YEAR,
)
from pactsync.functions import delimited
from pactsync.functions.dates import parse_date, parse_swapped_date
from pactsync.functions.numbers import parse_integer
from pactsync.functions.text import trim_whitespace, is_missing, normalize_name
from pactsync.sources.report_files import ACCEPTED, header_fields

# Only ASCII whitespace is ignored around a number.
_INTEGER_PATTERN = r"\A\s*+[+-]?0*\d{1,18}\s*+\z"
_NUMBER_PATTERN = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf|infinity)\s*+\z"
)
# The date range of a 64-bit nanosecond timestamp.
_DATE_RANGE = (dt.date(1677, 9, 22), dt.date(2262, 4, 11))
# Date formats that the refresh rejects. Nonstandard formats can be inferred as a file's format;
# lenient formats are accepted only when no format can be inferred from the file's first date.
_NONSTANDARD_DATE_FORMATS = ("d/M-yyyy", "yyyyMMdd")
_LENIENT_DATE_FORMATS = ("d/M/yy", "M/yyyy")
# Formats that are emulated: numbers that a float represents exactly and prints without an
# exponent; numeric dates with an optional simple time; and text that is not a date at all.
_PLAIN_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?!0*\.0000+[1-9])0*(?=[\d.]{1,14}\s*+\z)\d*+\.?\d*+\s*+\z"
)
_PLAIN_DATE_PATTERN = (
    r"\A(?:(?:\d{1,4}[/.-]\d\d?[/.-]\d{1,4}|\d\d?/\d{4}|\d{8})"
    r"(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d{1,6})?)?)?|(?!now\z|today\z)\D*+)\z"
)


def read_with_type_inference(inspected: DataFrame) -> DataFrame:
    """Return the records of files the loader can read, along with the values it would infer.

    The output has `FILE_ORDER`, the file's ``verdict``, the four raw fields, a ``guessed`` struct
    of inferred values, the column offset ``shift``, and any file-level ``failure``.
    ``unknown`` flags records whose inferred values depend on a format that is not emulated.
    """
    is_numeric_year = F.col(CONTRACT_YEAR).rlike(_NUMBER_PATTERN)
    inferred = F.struct(
        _infer_text(F.col(CONTRACT_CODE)).alias(CONTRACT_CODE),
        F.when(is_numeric_year, F.col("whole_year")).alias(CONTRACT_YEAR),
        _infer_date(F.col(START_DATE)).alias(START_DATE),
        F.when(F.col("has_status"), _infer_text(F.col(STATUS))).alias(STATUS),
    )
    has_invalid_year = _per_file(F.bool_or(F.isnull("whole_year") & is_numeric_year))
    failure = F.when(_per_file(F.bool_or("too_wide")), "wide_record").when(
        has_invalid_year, "odd_year"
    )
    result_columns = {"guessed": inferred, "failure": failure, "unknown": _is_unknown()}
    return (
        _with_parse_candidates(_split_records(inspected.filter(_is_readable())))
        .withColumns(result_columns)
        .select(
            *FILE_ORDER, "verdict", *STANDARD_LAYOUT.mapping, "shift", *result_columns
        )
    )


def _is_unknown() -> Column:
    """Flag records that depend on a format that is not emulated.

    An unknown number format matters only in an all-numeric column. An unknown format in a file's
    first date affects all of its records.
    """
    unknown_date = ~trim_whitespace(START_DATE).rlike(_PLAIN_DATE_PATTERN)
    unknown_first_date = _per_file(
        F.min_by(unknown_date, F.when(F.isnotnull(START_DATE), F.col("record_no")))
    )
    unknown_code, unknown_status = (
        _per_file(F.bool_and(text.rlike(_NUMBER_PATTERN)))
        & ~text.rlike(_PLAIN_NUMBER_PATTERN)
        for text in (F.col(CONTRACT_CODE), F.col(STATUS))
    )
    return (
        unknown_date | unknown_first_date | unknown_code | unknown_status
    ).eqNullSafe(True)


def _per_file(aggregate: Column) -> Column:
    # A file's records all come from a single row, so they fit in one window partition.
    return aggregate.over(Window.partitionBy("file_id"))


def _is_readable() -> Column:
    """Check if the loader can read a file. It uses the first of any identically named columns."""
    text = F.col("text")
    delimiter = F.col("delimiter")
    names = F.transform(
        F.array_distinct(header_fields(text, delimiter)), normalize_name
    )
    mapped = F.filter(names, lambda name: name.isin(*STANDARD_LAYOUT.mapping))
    is_parsable = (mapped == F.array_distinct(mapped)) & ~delimited.has_unclosed_quote(
        text, delimiter
    )
    verdict = F.col("verdict")
    return verdict.isin(ACCEPTED, "long_record") | (
        (verdict == "ambiguous_columns") & is_parsable
    )


def _split_records(files: DataFrame) -> DataFrame:
    """Explode files into records with raw fields and, under table column names, loader values."""
    mapping = STANDARD_LAYOUT.mapping
    delimiter = F.col("delimiter")
    width = F.size("names")
    first_width = F.size(delimited.split_fields(F.get("records", 1), delimiter))
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in mapping)
    )

    def get_raw_value(position: Column) -> Column:
        return delimited.get_field_value("cells", position)

    def get_loader_value(position: Column) -> Column:
        value = get_raw_value(position + F.col("shift"))
        return F.when((position >= 0) & ~is_missing(value), value)

    return (
        files.withColumn("records", delimited.split_records(F.col("text"), delimiter))
        .withColumns(
            {"positions": positions, "shift": F.greatest(first_width - width, F.lit(0))}
        )
        .withColumn("max_width", width + F.col("shift"))
        .select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .filter("record_no > 0")
        .withColumn("cells", delimited.split_fields(F.col("record"), delimiter))
        .withColumn("too_wide", F.size("cells") > F.col("max_width"))
        .withColumn("written", F.transform("positions", get_raw_value))
        .withColumn("seen", F.transform("positions", get_loader_value))
        .withColumns({name: F.col("written")[i] for i, name in enumerate(mapping)})
        .withColumns(
            {name: F.col("seen")[i] for i, name in enumerate(mapping.values())}
        )
    )


def _with_parse_candidates(records: DataFrame) -> DataFrame:
    """Add candidate parses of each record's year and date, ahead of file-level inference."""
    date = F.col(START_DATE)
    return records.withColumns(
        {
            "whole_year": parse_integer(F.col(CONTRACT_YEAR)),
            "normal_date": parse_date(date, _NONSTANDARD_DATE_FORMATS),
            "exchanged_date": parse_swapped_date(date),
            "date_shape": F.regexp_replace(
                F.regexp_replace(date, r"\d{1,3}", "9"), "[^!-~]+", " "
            ),
        }
    )


def _infer_text(text: Column) -> Column:
    all_integers = _per_file(
        F.bool_and(text.isNotNull() & text.rlike(_INTEGER_PATTERN))
    )
    all_numbers = _per_file(F.bool_and(text.rlike(_NUMBER_PATTERN)))
    as_float = F.call_function(
        "format_number", text.try_cast("double"), F.lit("0.0############")
    )
    return (
        F.when(text.isNull(), "nan")
        .when(all_integers, text.try_cast("bigint").cast("string"))
        .when(all_numbers, as_float)
        .otherwise(trim_whitespace(text))
    )


def _infer_date(text: Column) -> Column:
    parsed = F.col("normal_date")
    swapped = F.col("exchanged_date")
    # Whether this date, if it is the first in its file, swaps day and month for the whole file.
    swaps_day_month = (
        F.when(swapped.between(*_DATE_RANGE) & text.rlike(r"\A\D*+\d{4}-"), True)
        .when(parsed.between(*_DATE_RANGE), False)
        .when(swapped.between(*_DATE_RANGE), True)
    )
    record_format = F.struct("date_shape", swaps_day_month.alias("exchanges"))
    file_format = _per_file(
        F.min_by(record_format, F.when(text.isNotNull(), F.col("record_no")))
    )
    fallbacks = (
        F.try_to_date(trim_whitespace(text), fmt) for fmt in _LENIENT_DATE_FORMATS
    )
    date = (
        F.when(
            file_format["exchanges"].isNull(), F.coalesce(parsed, swapped, *fallbacks)
        )
        .when(file_format["date_shape"] != F.col("date_shape"), None)
        .when(file_format["exchanges"], swapped)
        .otherwise(parsed)
    )
    return F.when(date.between(*_DATE_RANGE), date)
