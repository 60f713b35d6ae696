"""Generators for small edge-case tables with nulls, duplicates, ties, cycles and malformed text.

All data, including the corrupted files, is synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pactsync.columns import REPORT_FIELDS
from tests.support import NEW_YEAR, make_report_file

HOT_CODE = "HOT"
CODES = [
    "A1",
    "a1",
    "A1 ",
    "\xa0A1",
    "A2",
    "AA1",
    "1A",
    "007",
    "7",
    "7.0",
    "0",
    "Ç1",
    "C1",
    "B",
]
CODES += ["x;y", 'q"1', "l\r\nb", "c\rr", "N/A", "N/A ", "nan", "", " ", None]
CODES += ["A\U0001f600", "\u3000B"]
YEARS = [
    "2024",
    "2024",
    "2024",
    "2023",
    "2024.0",
    " 2022\t",
    "+2025",
    "2.024e3",
    "-1",
    "24",
]
YEARS += [
    "9223372036854775807",
    "-9223372036854775808",
    "2024.5",
    "1e30",
    "NA",
    "",
    " ",
    None,
]
DATES = [
    "03/04/2024",
    "3/4/2024 0:00",
    "13-04-2024",
    "01.02.2023 23:59:59.5",
    "2024-4-3T10:20",
]
DATES += [
    "31/12/9999",
    "01/01/1900",
    "\t5/5/2024\x85",
    "1/1/0001",
    "10/10/1582",
    "2025-01-02",
]
BAD_DATES = [
    "04/13/2024",
    "31/02/2024",
    "3/4/24",
    "3/4/2024 24:00",
    "1/1/0000",
    "null",
    " ",
    None,
]
STATUSES = [
    "ATIVO",
    "ATIVO",
    " ATIVO",
    "ativo",
    "EXECUÇÃO",
    "06",
    "6",
    "+6",
    " ",
    "",
    "N/A",
    None,
]
DESCRIPTIONS = ["Obra de praça", 'tubo de 6"', "a;b\nc", "c:\\obras\\", "#1"]
DESCRIPTIONS += ["long " * 3000, "", None]
STORED_YEARS = [2024, 2024, 2024, 2023, 2021, 2026, -(2**63), 2**63 - 1, None]
LAYOUTS = [
    (1, "cod_cotc", "ano_cotc", "dt_inic_vig", "cod_situ_cotc_atu"),
    (2, " Nr.Termo ", "EXERCÍCIO", "data de início", None),
    (3, "cod_cotc", "ano_cotc", "dt_inic_vig", "situação"),
]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate edge-case rows for all six tables, keyed by table name."""
    rng = random.Random(seed)
    # Cover tied timestamps, gaps of exactly 30 and 45 days, and the hour skipped by DST.
    timestamps = [
        NEW_YEAR + dt.timedelta(days=day) for day in (0, 15, 30, 45, 90, 91, 181, 300)
    ]
    timestamps += [
        timestamp + dt.timedelta(microseconds=1) for timestamp in timestamps[2:5]
    ]
    timestamps += [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 10)]
    timestamps += [dt.datetime(2025, 6, 30, 23, 59, 59, 999_999)]
    contracts = [_random_contract(rng, row_id, timestamps) for row_id in range(1, 71)]
    layout_columns = [
        "layout_id",
        "code_column",
        "year_column",
        "date_column",
        "status_column",
    ]
    return {
        "report_rows": _rows(rng, timestamps),
        "report_deliveries": [
            {
                "report_id": report_id,
                "id_unidade": rng.choice([1, 1, 1, 2, None]),
                "exported_at": rng.choice([*timestamps, None]),
            }
            for report_id in range(4, 45)
        ],
        "report_files": [
            _random_file(rng, file_id, timestamps) for file_id in range(1, 61)
        ],
        "report_layouts": [dict(zip(layout_columns, layout)) for layout in LAYOUTS],
        "tb_contratos": contracts,
        "tb_contratos_legado": contracts[:30] + contracts[:5],
    }


def _fields(rng: random.Random) -> list[str | None]:
    code, year = (
        (HOT_CODE, "2024") if rng.random() < 1 / 3 else map(rng.choice, (CODES, YEARS))
    )
    date = rng.choice(DATES if rng.random() < 0.9 else BAD_DATES)
    return [
        code,
        year,
        date,
        rng.choice(STATUSES),
        rng.choice(DESCRIPTIONS),
        "Firma",
        "1.000,50",
    ]


def _rows(rng: random.Random, timestamps: list[dt.datetime]) -> list[dict]:
    reports = [
        [_fields(rng) for _ in range(rng.choice([1, 2, 5, 25]))] for _ in range(32)
    ]
    reports += [*reports[:4], reports[0], reports[5][::-1], reports[6][:-1]]
    rows = []
    for report_id, lines in enumerate(reports, start=1):
        received_at = rng.choice(timestamps)
        for line_no, line in enumerate(lines, start=1):
            timestamp = received_at if rng.random() < 0.95 else rng.choice(timestamps)
            metadata = {
                "report_id": report_id,
                "line_no": line_no,
                "received_at": timestamp,
            }
            rows.append(metadata | dict(zip(REPORT_FIELDS, line)))
    rows += rng.sample(rows, len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _random_contract(
    rng: random.Random, row_id: int, timestamps: list[dt.datetime]
) -> dict:
    return {
        "id": row_id,
        "cod_contrato": HOT_CODE if rng.random() < 0.2 else rng.choice(CODES),
        "ano_contrato": rng.choice(STORED_YEARS),
        "id_unidade": rng.choice([1, 2, 3, None]),
        "id_anterior": rng.choice(
            [row_id - 1] * 6 + [row_id, row_id + 1, 1, 999, None]
        ),
        "num_processo": rng.choice(
            [f"P{row_id // 2}", f" P{row_id // 3}", "", " ", None]
        ),
        "modalidade": rng.choice(["PREGÃO", "DISPENSA", None]),
        "fornecedor": rng.choice(["Firma", "", None]),
        "objeto": rng.choice(DESCRIPTIONS),
        "valor": rng.choice([Decimal("1000.50"), Decimal(0), Decimal(-3), None]),
        "data_assinatura": rng.choice([dt.date(2024, 4, 1), dt.date(2023, 1, 1), None]),
        "criado_em": rng.choice([*timestamps, None]),
        "inicio_vigencia": rng.choice([dt.date(2024, 4, 3), dt.date(1900, 1, 1), None]),
        "cod_situ": rng.choice(["ATIVO", "nan", "06", "2147483648", " 6", "", None]),
    }


def _random_file(
    rng: random.Random, file_id: int, timestamps: list[dt.datetime]
) -> dict:
    layout_id, *header = rng.choice([LAYOUTS[0]] * 4 + LAYOUTS)
    header = [
        rng.choice([name, f" {name.upper()}"])
        for name in filter(None, [*header, "txt_obj"])
    ]
    column_order = rng.sample(range(len(header)), len(header) - (rng.random() < 0.2))
    column_order += column_order[:1] * (rng.random() < 0.1)
    delimiter = rng.choice(";;;;;;;;;,\t|")

    def format_csv_field(value: str | None) -> str:
        value = value or ""
        needs_quotes = (
            any(char in value for char in f"{delimiter}\r\n") or rng.random() < 0.1
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    text = rng.choice(["", "", "", "\n \t\n"])
    for record in [header, *(_fields(rng) for _ in range(rng.choice([0, 3, 12])))]:
        text += delimiter.join(
            format_csv_field(record[index]) for index in column_order
        )
        text += rng.choice(["\n", "\r\n", "\r", "\n\n", f"{delimiter}\n"])
    text += rng.choice(
        [""] * 8 + ["A1", f'A1{delimiter}"cut', f"{delimiter * 9}surplus"]
    )
    encoding = rng.choice(["latin-1"] * 6 + ["utf-8", "utf-8-sig"])
    return make_report_file(
        file_id,
        rng.choice([text.encode(encoding, "replace")] * 15 + [b"", b" \n", None]),
        id_unidade=rng.choice([1, 1, 2, None]),
        layout_id=rng.choice([layout_id] * 5 + [99, None]),
        received_at=rng.choice(timestamps),
    )
