"""Tests for the column functions that parse text, integers, amounts and dates."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pactsync.functions.dates import (
    date_form,
    to_epoch_hour,
    parse_date,
    parse_month_first_date,
)
from pactsync.functions.numbers import parse_amount, parse_integer, parse_plain_int
from pactsync.functions.text import (
    MISSING_TOKENS,
    PADDING_PATTERN,
    WHITESPACE,
    parse_text,
    plain_words,
)
from tests import brute_force
from tests.support import configured

THIRD_OF_APRIL = dt.date(2024, 4, 3)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read_all(spark, request):
    """Yield a helper that applies a column function to strings, with ANSI mode on and off."""

    def apply(column_fn, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text STRING")
        return dict(df.select("text", column_fn(F.col("text"))).collect())

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply


def generate_mutations(seeds, alphabet, count=4000):
    """Yield fuzz inputs made by applying up to two random edits to a seed string."""
    rng = random.Random(0)
    for _ in range(count):
        text = rng.choice(seeds)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*alphabet, ""])
                + text[pos + rng.randrange(2) :]
            )
        yield text


def test_null_tokens_require_exact_match(read_all):
    expected = dict.fromkeys([*MISSING_TOKENS, None]) | {
        "N/A ": "N/A",
        "none": "none",
        "   ": "",
        "007": "007",
        "7.0": "7.0",
        "\t\xa0a  B\x85": "a  B",
    }
    assert read_all(parse_text, expected) == expected


def test_trims_same_whitespace_as_str_strip(read_all):
    chars = [chr(code_point) for code_point in range(0x3100)] + ["\ufeff", "\U0001f600"]
    texts = [text for char in chars for text in (f"{char}x", f"x{char}")]
    assert read_all(parse_text, texts) == {text: text.strip() for text in texts}
    padding = read_all(lambda text: text.rlike(rf"\A{PADDING_PATTERN}\z"), chars)
    assert {char for char, is_padding in padding.items() if is_padding} == set(
        WHITESPACE
    )


def test_parse_integer_is_lenient_but_never_rounds(read_all):
    valid = [
        "2024",
        "2024.0",
        "2024.",
        "+2024",
        "02024",
        "2.024e3",
        "20240E-1",
        " 2024\xa0",
    ]
    valid += ["0" * 60 + "2024", "2024." + "0" * 60, "0." + "0" * 40 + "2024e44"]
    invalid = [
        "2024.5",
        "2.024",
        "2024,0",
        "2024d",
        "inf",
        "1e30",
        "NaN",
        "",
        ".",
        "1.2.0",
        None,
    ]
    invalid += [
        "2024." + "0" * 30 + "1",
        "0." + "9" * 19,
        "1e-30",
        "1e-999999999",
        "1e999999999",
    ]
    invalid += ["9223372036854775808", "9223372036854775808.0", "\u0662\u0660", "20 24"]
    expected = dict.fromkeys(valid, 2024) | dict.fromkeys(invalid)
    expected |= {"24": 24, "-1": -1, ".5e1": 5, "-0.0": 0, "0e99999999999": 0}
    expected |= {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808": -(2**63)}
    assert read_all(parse_integer, expected) == expected


def test_parse_integer_matches_brute_force(read_all):
    seeds = ["2024", "20.0", "1.5e1", "-9223372036854775808", "100e-2", "0.0"]
    texts = set(generate_mutations(seeds, "0019.+-eE ,d"))
    texts = {text for text in texts if len(text.lower().partition("e")[2]) < 5}
    assert read_all(parse_integer, texts) == {
        text: brute_force.read_year(text) for text in texts
    }


def test_parse_date_accepts_day_first_and_iso_formats(read_all):
    valid = ["3/4/2024", "03/04/2024 10:20", "03-04-2024", "03.04.2024 0:00:59.123456"]
    valid += ["2024-04-03", "2024-4-3T23:59:59", "\xa03/4/2024\t"]
    invalid = [
        "29/02/2023",
        "04/13/2024",
        "03/04/24",
        "03/04/2024 24:00",
        "3/4-2024",
        "3 abr 2024",
    ]
    invalid += [
        "3/4/2024T10:20",
        "2024-04-03T10:20:30-03:00",
        "3/4/2024  1:00",
        "1/1/0000",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, THIRD_OF_APRIL) | dict.fromkeys(invalid)
    expected |= {"31/12/9999": dt.date.max, "1/1/0001": dt.date.min}
    assert read_all(parse_date, expected) == expected


def test_parse_date_matches_brute_force(read_all):
    seeds = [
        "29/02/2024",
        "1-12-1999 23:59:59.123456",
        "31.1.2000 9:05",
        "2100-02-28T00:00:00",
    ]
    texts = set(generate_mutations(seeds, "0123456789/-.: T\n"))
    assert read_all(parse_date, texts) == {
        text: brute_force.read_date(text) for text in texts
    }


def test_parse_date_accepts_extra_formats(read_all):
    expected = {"20240403": THIRD_OF_APRIL, "3/4/2024": THIRD_OF_APRIL, "soon": None}
    assert read_all(lambda text: parse_date(text, ["yyyyMMdd"]), expected) == expected


def test_month_first_parsing_does_not_affect_iso_dates(read_all):
    expected = {
        "4/3/2024": THIRD_OF_APRIL,
        "2024-04-03": THIRD_OF_APRIL,
        "13/4/2024": None,
    }
    assert read_all(parse_month_first_date, expected) == expected


def test_classifies_date_formats(read_all):
    expected = {
        "3/4/2024 1:00:00.5": "slash",
        "3-4-2024 1:00:00.5": "dash",
        "3.4.2024": "dot",
        " 2024-4-3": "iso",
        "31/2/2024": "invalid",
        " ": "invalid",
        "NA": "missing",
        None: "missing",
    }
    assert (
        read_all(lambda text: date_form(text, parse_date(text)), expected) == expected
    )


def test_epoch_hours_are_consecutive_across_dst_transition(spark):
    times = "array('2025-03-09 01:59', '2025-03-09 02:30', '2025-03-09 03:00')"
    times_df = spark.sql(
        f"SELECT explode(CAST({times} AS ARRAY<TIMESTAMP_NTZ>)) AS moment"
    )
    first, second, third = (
        row[0] for row in times_df.select(to_epoch_hour("moment")).collect()
    )
    assert (second - first, third - second) == (1, 1)


def test_parse_plain_int_accepts_only_digits_and_optional_sign(read_all):
    expected = {"06": 6, "-6": -6, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["6.0", " 6", "6\n", "2147483648", ""])
    assert read_all(parse_plain_int, expected) == expected


def test_parse_amount_uses_decimal_comma(read_all):
    expected = {
        "1.234,56": Decimal("1234.56"),
        " -7 ": Decimal(-7),
        "1234,5": Decimal("1234.5"),
    }
    expected |= dict.fromkeys(["-", "1,234.56", "1.23", "9" * 20, None])
    assert read_all(parse_amount, expected) == expected


def test_tokenization_normalizes_case_accents_and_mojibake(read_all):
    # The mojibake in the third variant is intentional.
    variants = ["Praça São João, 3", "PRACA SAO JOAO 3", "PraÃ§a SÃ£o JoÃ£o; 3"]
    variants += ["praça€são joão 3"]
    expected = dict.fromkeys(variants, ["praca", "sao", "joao", "3"])
    assert read_all(plain_words, variants) == expected
