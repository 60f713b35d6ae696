"""Parse delimited text stored in a column, where Spark's file readers cannot be used.

Records end at LF, CRLF or CR, and lines containing only spaces and tabs are skipped. A field that
starts with a quote may contain delimiters, line breaks and doubled quotes. Text after the closing
quote is appended to the field, and quotes anywhere else are literal.

The regex templates use ``;`` as a placeholder for each row's delimiter, which can be any single
punctuation character or a tab. No quantifier backtracks, so matching takes linear time and
constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactsync.functions.text import null_if_empty

_QUOTED_CONTENT_PATTERN = r'(?:[^"]+|"")*+'
_UNQUOTED_PATTERN = r"(?>[^;\r\n]*)"
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+{_UNQUOTED_PATTERN}'
_CLOSED_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!")){_UNQUOTED_PATTERN}'
# Matches unquoted text, a quoted section at the start of a field, or a literal quote elsewhere.
_RECORD_PART_PATTERN = rf'[^"\r\n]+|(?<![^;\r\n])"{_QUOTED_CONTENT_PATTERN}"?|"'
_NEXT_RECORD_PATTERN = (
    rf"\G(?:[ \t]*+[\r\n])*+(?![ \t]*+\z)((?:{_RECORD_PART_PATTERN})++)"
)
_ALL_QUOTES_CLOSED_PATTERN = (
    rf"\A{_CLOSED_FIELD_PATTERN}(?:[;\r\n]{_CLOSED_FIELD_PATTERN})*+\z"
)
# %d is replaced with the number of delimiters in the header.
_VALID_RECORD_PATTERN = (
    rf'{_CLOSED_FIELD_PATTERN}(?:;{_CLOSED_FIELD_PATTERN}){{0,%d}}+(?:;(?:"")?+)*+'
)
_ALL_RECORDS_VALID_PATTERN = (
    rf"\A(?:(?:[ \t]*+|{_VALID_RECORD_PATTERN})(?:[\r\n]++|\z))*+\z"
)
# Matches a quote and its text, then half of a doubled quote or the closing quote and remainder.
_UNQUOTE_PATTERN = r'(?s)"([^"]*+)(?:(?="")|"?)((?="")"|.*)'
_EMPTY_FIELDS = ["", '""']


def _build_pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit(";"), F.concat(F.lit("\\"), delimiter))


def split_records(text: Column, delimiter: Column) -> Column:
    """Split ``text`` into an ordered array of raw records, including the header."""
    return F.regexp_extract_all(
        text, _build_pattern(_NEXT_RECORD_PATTERN, delimiter), 1
    )


def get_first_record(text: Column, delimiter: Column) -> Column:
    """Return the raw text of the first record, or null if there is none."""
    pattern = _build_pattern(_NEXT_RECORD_PATTERN, delimiter)
    return null_if_empty(F.call_function("regexp_extract", text, pattern, F.lit(1)))


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields, keeping quotes so `unquote` only runs on the fields needed."""
    quoted = F.regexp_extract_all(
        F.concat(delimiter, record), _build_pattern(f";({_FIELD_PATTERN})", delimiter)
    )
    return F.when(record.contains('"'), quoted).otherwise(
        F.split(record, _build_pattern(";", delimiter))
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    return F.when(
        field.startswith('"'), F.regexp_replace(field, _UNQUOTE_PATTERN, "$1$2")
    ).otherwise(field)


def has_extra_fields(fields: Column | str, num_columns: int) -> Column:
    """Check whether any field after the first ``num_columns`` is non-empty."""
    extra_fields = F.slice(fields, num_columns + 1, F.size(fields))
    return (F.size(fields) > num_columns) & (
        F.size(F.array_except(extra_fields, F.lit(_EMPTY_FIELDS))) > 0
    )


def get_field_value(fields: Column | str, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if it is empty or missing."""
    field = F.get(fields, index)
    return F.when(~field.isin(_EMPTY_FIELDS), unquote(field))


def has_unclosed_quote(text: Column, delimiter: Column) -> Column:
    """Whether ``text`` stops inside a quoted field."""
    return ~F.regexp_like(text, _build_pattern(_ALL_QUOTES_CLOSED_PATTERN, delimiter))


def fits_width(text: Column, num_columns: Column, delimiter: Column) -> Column:
    """Check that all quotes are closed and no record has a value beyond ``num_columns`` fields."""
    pattern = F.printf(
        _build_pattern(_ALL_RECORDS_VALID_PATTERN, delimiter),
        F.greatest(num_columns - 1, F.lit(0)),
    )
    return F.regexp_like(text, pattern)
