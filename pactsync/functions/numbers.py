"""Parse the number formats used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pactsync.functions.text import trim_whitespace

_ZERO_PATTERN = r"\A[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?\z"
# A 64-bit integer has at most 19 significant digits, which decimal(38,19) holds without rounding.
_SHORT_NUMBER_PATTERN = r"\A[+-]?[0.]*+(?:\d\.?){1,19}+[0.]*+(?:[eE][+-]?0*\d{1,5})?\z"
_AMOUNT_PATTERN = r"\A[+-]?(?:\d{1,3}(?:\.\d{3})++|\d++)(?:,\d++)?\z"


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a bigint, returning null unless it is an in-range integer.

    ``2024``, ``2024.0``, ``+2024`` and ``2.024e3`` all parse to 2024. Values are never rounded.
    """
    as_bigint = text.try_cast("bigint")
    # Fast path: most values are four-digit years, which can be detected without a regex.
    has_four_digits = (F.octet_length(text) == 4) & (as_bigint >= 1000)
    trimmed = trim_whitespace(text)
    as_decimal = trimmed.try_cast("decimal(38,19)")
    is_integer = as_decimal.cast("string").rlike(r"\A-?[1-9]\d*+\.0++\z")
    return (
        F.when(has_four_digits, as_bigint)
        .when(trimmed.rlike(_ZERO_PATTERN), 0)
        .when(
            trimmed.rlike(_SHORT_NUMBER_PATTERN) & is_integer,
            as_decimal.try_cast("bigint"),
        )
    )


def parse_plain_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null for anything else."""
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text.try_cast("int"))


def parse_amount(text: Column | str) -> Column:
    """Parse an amount formatted like ``1.234,56`` as a decimal, returning null if invalid."""
    amount = trim_whitespace(text)
    return F.when(
        amount.rlike(_AMOUNT_PATTERN), F.translate(amount, ",.", ".")
    ).try_cast("decimal(15,2)")
