"""From raw report text to typed updates: the steps that every job starts with."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pactsync.columns import (
    ARRIVAL_ORDER,
    CONTRACT_CODE,
    KEY_COLUMNS,
    STANDARD_LAYOUT,
    START_DATE,
    STATUS,
    VALUE_COLUMNS,
    CONTRACT_YEAR,
    Layout,
)
from pactsync.functions.dates import parse_date
from pactsync.functions.numbers import parse_integer
from pactsync.functions.text import parse_text
from pactsync.operators.cleaning import compute_once, drop_blank, drop_missing
from pactsync.operators.merge import get_latest_per_key, update_matched
from pactsync.operators.schema import (
    ensure_columns,
    normalize_headers,
    require_columns,
    select_mapped,
    with_optional_column,
)

# Whether a parsed row can update a contract. It is never null.
VALID_ROW_PREDICATE = f"({CONTRACT_CODE} IS NOT NULL AND {CONTRACT_CODE} != '' AND {CONTRACT_YEAR} IS NOT NULL AND {START_DATE} IS NOT NULL)"


def validate_report_schema(
    raw: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Normalise the column names, insist on the required ones and supply an absent status."""
    named = require_columns(
        normalize_headers(raw), layout.required, optional=[layout.status]
    )
    return with_optional_column(named, layout.status, "string")


def parse_report(
    raw: DataFrame, keep: Sequence[str] = (), layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Every row's code, year, date and status under the contract table's names, and ``keep``.

    A value that cannot be read becomes null; no row is dropped and none fails the job.
    """
    text = select_mapped(validate_report_schema(raw, layout), layout.mapping, keep)
    parsers = _parsers()
    # The status stays outside, so that jobs which ignore it do not even read it.
    required = {
        name: parsers[name] for name in (CONTRACT_CODE, CONTRACT_YEAR, START_DATE)
    }
    return compute_once(text, required).withColumn(STATUS, parsers[STATUS])


@cache
def _parsers() -> dict[str, Column]:
    """Built once, since each node of an expression costs several calls into the JVM."""
    parsers = {
        CONTRACT_CODE: parse_text,
        CONTRACT_YEAR: parse_integer,
        START_DATE: parse_date,
        STATUS: parse_text,
    }
    return {name: parse(F.col(name)) for name, parse in parsers.items()}


def clean_report(
    raw: DataFrame, keep: Sequence[str] = (), layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """The parsed rows that are usable: those with a non-empty code, a year and a date."""
    return drop_blank(
        drop_missing(parse_report(raw, keep, layout), [CONTRACT_YEAR, START_DATE]),
        CONTRACT_CODE,
    )


def nullify_invalid_keys(parsed: DataFrame) -> DataFrame:
    """Give all unusable rows the null key, so that a grouping by key counts them in passing."""
    return parsed.withColumns(
        {
            name: F.expr(f"IF({VALID_ROW_PREDICATE}, {name}, NULL)")
            for name in KEY_COLUMNS
        }
    )


def latest_updates(rows: DataFrame, **totals: Column) -> DataFrame:
    """The update that takes effect for each key: its last usable row in arrival order."""
    return get_latest_per_key(
        clean_report(rows, ARRIVAL_ORDER), KEY_COLUMNS, ARRIVAL_ORDER, **totals
    )


def last_known_status() -> Column:
    """An aggregate over parsed rows: the last status in arrival order that is not null."""
    return F.max(F.when(F.isnotnull(STATUS), F.struct(*ARRIVAL_ORDER, STATUS)))[STATUS]


def reported_keys(rows: DataFrame) -> DataFrame:
    """The distinct keys of the usable rows."""
    return clean_report(rows).select(*KEY_COLUMNS).distinct()


def contracts_per_key(contracts: DataFrame) -> DataFrame:
    """The keys of the contract table with the number of ``contracts`` that hold each."""
    return contracts.groupBy(*KEY_COLUMNS).agg(F.expr("count(*) AS contracts"))


def refreshed(
    rows: DataFrame, contracts: DataFrame, set_columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """The contract table as a refresh of ``set_columns`` would leave it. Nothing is written."""
    clean = clean_report(rows, ARRIVAL_ORDER).select(
        *KEY_COLUMNS, *ARRIVAL_ORDER, *set_columns
    )
    target = ensure_columns(contracts, [clean.schema[name] for name in set_columns])
    return update_matched(
        target,
        get_latest_per_key(clean, KEY_COLUMNS, ARRIVAL_ORDER),
        KEY_COLUMNS,
        set_columns,
    )
