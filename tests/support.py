"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pactsync.columns import REPORT_FIELDS
from pactsync.crosscheck import prepend_ctes

_NUMBER = pa.int64()
_TEXT = pa.string()
_DAY = pa.date32()
_MOMENT = pa.timestamp("us")
_AMOUNT_TYPE = pa.decimal128(15, 2)

SCHEMAS = {
    "report_rows": {
        "report_id": _NUMBER,
        "line_no": _NUMBER,
        "received_at": _MOMENT,
        **dict.fromkeys(REPORT_FIELDS, _TEXT),
    },
    "report_deliveries": {
        "report_id": _NUMBER,
        "id_unidade": _NUMBER,
        "exported_at": _MOMENT,
    },
    "report_files": {
        "file_id": _NUMBER,
        "file_name": _TEXT,
        "id_unidade": _NUMBER,
        "layout_id": _NUMBER,
        "received_at": _MOMENT,
        "content": pa.binary(),
    },
    "report_layouts": {
        "layout_id": _NUMBER,
        **dict.fromkeys(
            ["code_column", "year_column", "date_column", "status_column"], _TEXT
        ),
    },
    "tb_contratos": {
        "id": _NUMBER,
        "cod_contrato": _TEXT,
        **dict.fromkeys(["ano_contrato", "id_unidade", "id_anterior"], _NUMBER),
        **dict.fromkeys(["num_processo", "modalidade", "fornecedor", "objeto"], _TEXT),
        "valor": _AMOUNT_TYPE,
        "data_assinatura": _DAY,
        "criado_em": _MOMENT,
        "inicio_vigencia": _DAY,
        "cod_situ": _TEXT,
    },
    "tb_contratos_legado": {
        "cod_contrato": _TEXT,
        "ano_contrato": _NUMBER,
        "fornecedor": _TEXT,
        "objeto": _TEXT,
        "valor": _AMOUNT_TYPE,
    },
}

NEW_YEAR = dt.datetime(2025, 1, 1)
OLD_DATE = dt.date(1990, 1, 1)
HEADER = "COD_COTC;ANO_COTC;DT_INIC_VIG;COD_SITU_COTC_ATU"


def make_delivery(
    report_id: int, *lines: Sequence[str | None], day: float = 0
) -> list[dict]:
    """Build the rows of a delivery received ``day`` days after `NEW_YEAR`.

    Each line is a sequence of values in `REPORT_FIELDS` order.
    """
    received_at = NEW_YEAR + dt.timedelta(days=day)
    return [
        {"report_id": report_id, "line_no": line_no, "received_at": received_at}
        | dict(zip(REPORT_FIELDS, line))
        for line_no, line in enumerate(lines, start=1)
    ]


def make_contract(
    row_id: int, code: str | None, year: int | None = 2024, **overrides: object
) -> dict:
    """Build a contract row with start date `OLD_DATE` and status ``OLD`` by default."""
    row = {"id": row_id, "cod_contrato": code, "ano_contrato": year}
    return row | {"inicio_vigencia": OLD_DATE, "cod_situ": "OLD"} | overrides


def make_report_file(
    file_id: int, content: str | bytes | None, **overrides: object
) -> dict:
    """Build a ``report_files`` row received ``file_id`` days after `NEW_YEAR` by default.

    String content is encoded as Latin-1.
    """
    return {
        "file_id": file_id,
        "file_name": "report.csv",
        "received_at": NEW_YEAR + dt.timedelta(days=file_id),
        "content": content.encode("latin-1") if isinstance(content, str) else content,
    } | overrides


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of table ``name``, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(arrow_table(name, rows), spark_schema(name))


def spark_schema(name: str) -> str:
    types = {
        _NUMBER: "BIGINT",
        _DAY: "DATE",
        _MOMENT: "TIMESTAMP_NTZ",
        _AMOUNT_TYPE: "DECIMAL(15, 2)",
    }
    return ", ".join(
        f"{col} {types.get(dtype, dtype)}" for col, dtype in SCHEMAS[name].items()
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to 7 decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 7) if isinstance(v, float) else v for v in row) for row in rows
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB on the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], cursor.fetchall()


def query_steps(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query with the shared CTEs (such as ``clean``) prepended and return its rows."""
    return run_sql(prepend_ctes(sql), data_dir)[1]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    actual = to_multiset(df)
    expected = to_multiset(rows)
    assert (
        actual == expected
    ), f"{data_dir}: surplus {actual - expected}, absent {expected - actual}"


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan, excluding the initial AQE plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
