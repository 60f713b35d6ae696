"""Parse day-first dates in mixed formats.

Supports ``d/M/yyyy``, ``d-M-yyyy``, ``d.M.yyyy`` and ``yyyy-M-d``, each with an optional valid
time that is discarded. A single regex normalizes them to ISO order. This takes one pass per value
instead of one parse attempt per format, and is independent of time zone and parser settings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactsync.functions.text import PADDING_PATTERN, trim_whitespace, is_missing

_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_YEAR_LAST_PATTERN = rf"(?<d>\d\d?)(?<mark>[/.-])(?<m>\d\d?)\k<mark>(?<y>{_YEAR_PATTERN})(?: {_TIME_PATTERN})?"
_YEAR_FIRST_PATTERN = (
    rf"(?<Y>{_YEAR_PATTERN})-(?<M>\d\d?)-(?<D>\d\d?)(?:[ T]{_TIME_PATTERN})?"
)
# Capture groups of the unmatched format are empty. If neither format matches, all are empty.
_DATE_PATTERN = rf"(?s)\A(?:{PADDING_PATTERN}(?:{_YEAR_LAST_PATTERN}|{_YEAR_FIRST_PATTERN}){PADDING_PATTERN}\z|.*)"
_FIXED_WIDTH_PATTERN = rf"\A\d\d([/.-])\d\d\1{_YEAR_PATTERN}(?: {_TIME_PATTERN})?\z"
# Regex for each numeric token of a Spark datetime pattern.
_FORMAT_TOKEN_PATTERNS = {
    "d": r"\d\d?",
    "dd": r"\d\d",
    "M": r"\d\d?",
    "MM": r"\d\d",
    "yy": r"\d\d",
    "yyyy": _YEAR_PATTERN,
}


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse ``text`` as a day-first date, returning null if it is not a valid calendar date.

    ``extra_formats`` are Spark datetime patterns to try after the built-in formats. Patterns with
    only a numeric day, month and year, such as ``d/M/yy``, also accept a trailing time.
    """
    date = _reorder_date_parts(text, "${y}${Y}-${m}${M}-${d}${D}", day_at=1, month_at=4)
    return F.coalesce(
        date, *(_parse_with_format(trim_whitespace(text), fmt) for fmt in extra_formats)
    )


def _parse_with_format(text: Column, fmt: str) -> Column:
    tokens = [match[0] for match in re.finditer(r"(.)\1*", fmt)]
    if all(token in _FORMAT_TOKEN_PATTERNS or token in "/.-" for token in tokens):
        pattern = "".join(
            _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
        )
        text = F.regexp_extract(text, rf"\A({pattern})(?: {_TIME_PATTERN})?\z", 1)
    return F.try_to_date(text, fmt)


def parse_month_first_date(text: Column) -> Column:
    """Parse like `parse_date`, but swap day and month in year-last formats."""
    return _reorder_date_parts(text, "${y}${Y}-${d}${M}-${m}${D}", day_at=4, month_at=1)


def parse_swapped_date(text: Column) -> Column:
    """Parse like `parse_date`, but swap day and month in every format."""
    return _reorder_date_parts(text, "${y}${Y}-${d}${D}-${m}${M}", day_at=4, month_at=1)


def _reorder_date_parts(
    text: Column, replacement: str, day_at: int, month_at: int
) -> Column:
    """Normalize to ISO order and parse. Most dates are fixed-width and take a substr fast path."""
    sliced = F.concat_ws(
        "-", text.substr(7, 4), text.substr(month_at, 2), text.substr(day_at, 2)
    )
    rewritten = F.regexp_replace(text, _DATE_PATTERN, replacement)
    return F.try_to_date(
        F.when(text.rlike(_FIXED_WIDTH_PATTERN), sliced).otherwise(rewritten)
    )


def date_form(text: Column, parsed_date: Column) -> Column:
    """Classify the date format of ``text``, given its ``parsed_date``."""
    return (
        F.when(is_missing(text), "missing")
        .when(parsed_date.isNull(), "invalid")
        .when(text.contains("/"), "slash")
        .when(~text.contains("-"), "dot")
        .when(text.rlike(r"\d{4}-"), "iso")
        .otherwise("dash")
    )


def truncate_to_month(col_name: str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return F.trunc(F.col(col_name).cast("date"), "month")


def to_epoch_hour(col_name: str) -> Column:
    """Convert a timezone-naive timestamp to whole hours since 1970-01-01."""
    return F.unix_date(F.col(col_name).cast("date")).cast("bigint") * 24 + F.hour(
        col_name
    )
