"""Read Parquet tables from a data directory, each a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pactsync.columns import REPORT_FIELDS
from pactsync.storage import literal_path

ROWS = "report_rows"
DELIVERIES = "report_deliveries"
FILES = "report_files"
LAYOUTS = "report_layouts"
CONTRACTS = "tb_contratos"
LEGACY_CONTRACTS = "tb_contratos_legado"

# Streaming reads need explicit schemas because the source directory may be empty at startup.
STREAM_SCHEMAS = {
    ROWS: "report_id BIGINT, line_no BIGINT, received_at TIMESTAMP_NTZ, "
    + ", ".join(f"{name} STRING" for name in REPORT_FIELDS),
    FILES: "file_id BIGINT, file_name STRING, received_at TIMESTAMP_NTZ, content BINARY",
    CONTRACTS: "id BIGINT, cod_contrato STRING, ano_contrato BIGINT, criado_em TIMESTAMP_NTZ",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from the data directory."""
    return spark.read.parquet(literal_path(table_path(data_dir, name)))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the data directory, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving Parquet files."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(
        table_path(literal_path(data_dir), f"{{{name}}}")
    )
