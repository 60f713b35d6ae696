"""Pure-Python reference implementation of the parsing rules, used to verify the Spark code."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator, Mapping
from fractions import Fraction

from pactsync.functions.text import MISSING_TOKENS
from pactsync.sources.report_files import DELIMITERS

REQUIRED_COLUMNS = ["cod_cotc", "ano_cotc", "dt_inic_vig"]
USED_COLUMNS = [*REQUIRED_COLUMNS, "cod_situ_cotc_atu"]


def read_text(text: str | None) -> str | None:
    return None if text is None or text in MISSING_TOKENS else text.strip()


def read_year(text: str | None) -> int | None:
    text = (text or "").strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,4})?", text):
        return None
    number = Fraction(text)
    return (
        int(number) if number.denominator == 1 and -(2**63) <= number < 2**63 else None
    )


def read_date(text: str | None) -> dt.date | None:
    time_pattern = r"(?P<H>\d\d?):(?P<m>\d\d)(:(?P<s>\d\d)(\.\d{1,6})?)?"
    patterns = [
        rf"(?P<d>\d\d?)\{sep}(?P<M>\d\d?)\{sep}(?P<y>\d{{4}})( {time_pattern})?"
        for sep in "/-."
    ]
    patterns.append(rf"(?P<y>\d{{4}})-(?P<M>\d\d?)-(?P<d>\d\d?)([ T]{time_pattern})?")
    for pattern in patterns:
        if match := re.fullmatch(pattern, (text or "").strip(), re.ASCII):
            try:
                return dt.datetime(
                    *(int(match[group] or 0) for group in "yMdHms")
                ).date()
            except ValueError:
                return None
    return None


def read_delimited(text: str, delimiter: str = ";") -> tuple[list[list[str]], bool]:
    """Return the records parsed from ``text`` and whether it ends inside a quoted field."""
    records: list[list[str]] = []
    fields, raw_record, state = [""], "", "start"
    for char in text:
        if state == "quoted":
            if char == '"':
                state = "after_quote"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "after_quote" else ""
            state = "quoted"
        elif char == delimiter:
            fields.append("")
            state = "start"
        elif char in "\r\n":
            if raw_record.strip(" \t"):
                records.append(fields)
            fields, raw_record, state = [""], "", "start"
            continue
        else:
            fields[-1] += char
            state = "plain"
        raw_record += char
    if raw_record.strip(" \t"):
        records.append(fields)
    return records, state == "quoted"


def read_file(text: str, delimiter: str = ";") -> tuple[str, list[list[str | None]]]:
    """Return a file's validation status and, if valid, the `USED_COLUMNS` of each data record."""
    records, has_unclosed_quote = read_delimited(text, delimiter)
    if not records:
        return "no_header", []
    header = [name.strip().lower() for name in records[0]]
    if any(name not in header for name in REQUIRED_COLUMNS):
        return "missing_columns", []
    if any(header.count(name) > 1 for name in USED_COLUMNS):
        return "ambiguous_columns", []
    if has_unclosed_quote:
        return "open_quote", []
    if any(any(record[len(header) :]) for record in records):
        return "long_record", []
    record_dicts = (dict(zip(header, record)) for record in records[1:])
    return "ok", [
        [record.get(name) or None for name in USED_COLUMNS] for record in record_dicts
    ]


def recover_file(file: Mapping) -> Iterator[tuple]:
    """Detect a downloaded file's encoding and delimiter, and yield its valid records."""
    content = file["content"] or b""
    try:
        encoding, text = "UTF-8", content.decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "ISO-8859-1", content.decode("latin-1")
    encoding = "ISO-8859-1" if content.isascii() else encoding
    for delimiter_name, delimiter in DELIMITERS.items():
        validation_status, records = read_file(text, delimiter)
        if validation_status == "missing_columns":
            continue
        for record_no, (code, year, date, status) in enumerate(records, start=1):
            code, status = read_text(code), read_text(status)
            year, date = read_year(year), read_date(date)
            if code and year is not None and date:
                yield file[
                    "file_id"
                ], record_no, encoding, delimiter_name, code, year, date, status
        return
