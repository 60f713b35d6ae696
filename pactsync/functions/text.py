"""Missing-value detection, whitespace trimming and text normalization for report fields."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers commonly written by spreadsheets and DataFrame exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# All Unicode whitespace (U+3000 is the highest). Spark's trim leaves tabs and non-breaking spaces.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())
# Regex matching zero or more WHITESPACE characters.
PADDING_PATTERN = r"[\p{Z}\t-\r\x1c-\x1f\x85]*+"

# Lowercase Latin-1 letters and their unaccented equivalents.
_ACCENTED = "".join(map(chr, range(0xE0, 0x100)))
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)


def is_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check whether the untrimmed text is null or exactly matches a missing-value token."""
    return text.isNull() | text.isin(*tokens)


def trim_whitespace(text: Column | str) -> Column:
    """Trim leading and trailing whitespace, preserving case, inner spaces and zeros."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_text(text: Column) -> Column:
    """Return trimmed text, or null if missing. Whitespace-only input becomes an empty string."""
    # Fast path: most values start and end in visible ASCII; checking is much cheaper than trimming.
    is_trimmed = text.between("!", "~") & text.substr(-1, 1).between("!", "~")
    return (
        F.when(is_missing(text), None)
        .when(is_trimmed, text)
        .otherwise(trim_whitespace(text))
    )


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def normalize_name(name: Column | str) -> Column:
    """Trim and lowercase a header name for column lookup."""
    return F.lower(trim_whitespace(name))


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 misdecoded as Latin-1, e.g. ``Pra\xc3\xa7a``. Other text is unchanged."""
    is_latin1 = text.rlike(r"\A[\x00-\xff]*+\z")
    as_utf8 = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.coalesce(F.when(is_latin1, as_utf8), text)


def plain_words(text: Column) -> Column:
    """Tokenize ``text`` into an ordered array of lowercase words without accents or punctuation."""
    normalized = F.translate(F.lower(fix_mojibake(text)), _ACCENTED, _UNACCENTED)
    return F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0)
