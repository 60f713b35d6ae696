"""Read a delimited report from a single file or a directory of part files with the same header."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.functions import delimited
from pactsync.operators.cleaning import compute_once
from pactsync.sources.chunks import (
    decode_content,
    list_files,
    read_chunks,
    raise_file_error,
    spark_encoding,
)
from pactsync.sources.report_files import (
    DELIMITER,
    ENCODING,
    header_fields,
    header_names,
)
from pactsync.storage import Storage, literal_path

log = logging.getLogger(__name__)

# Default report location: the environment variable for the download directory, its fallback
# value, and the file name of the exported report.
FOLDER_ENV_VAR = "PATH_DOWNLOAD"
DEFAULT_FOLDER = "archives"
DEFAULT_REPORT = "SCN009P.csv"

# Columns added by `read_report`. Sorting by them restores the original record order.
RECORD_ORDER = ("_piece", "_chunk", "_record")

# A header that ends within this many bytes is read without scanning the whole report.
_HEADER_SAMPLE_BYTES = 64 * 1024
# Unicode noncharacters, used as a delimiter that should never occur in the data.
_NO_DELIMITER = "\uffff\ufffe"


def locate_report(spark: SparkSession, path: str | None = None) -> str:
    """Return ``path`` or, if omitted, the default report in the ``PATH_DOWNLOAD`` directory.

    Paths are literal, not globs. A nonexistent path raises instead of falling back to the default.
    """
    path = report_path(path)
    if not Storage(spark, path).exists(path):
        raise FileNotFoundError(f"There is no report at {path}")
    return path


def report_path(path: str | None = None) -> str:
    """Resolve the path used by `locate_report`, without checking that it exists."""
    default_path = f"{os.environ.get(FOLDER_ENV_VAR, DEFAULT_FOLDER)}/{DEFAULT_REPORT}"
    return default_path if path is None else path


def read_report(
    spark: SparkSession,
    path: str | None = None,
    delimiter: str = DELIMITER,
    encoding: str = ENCODING,
    multiline: bool = True,
) -> DataFrame:
    """Read the report into string columns named after its header, plus `RECORD_ORDER`.

    Part files are ordered by name. Short records are padded with nulls. A value beyond the last
    header column, an unclosed quote or a part file with a mismatched header fails the job that
    evaluates the result. ``encoding`` must be Latin-1, UTF-8 or ASCII.

    If no field contains a line break, disable ``multiline`` to avoid a shuffle even on large files.
    """
    path = locate_report(spark, path)
    encoding = spark_encoding(encoding)
    separator = F.lit(delimiter)
    log.info("Reading the report %s", path)
    header = _read_header(spark, path, separator, encoding)
    if header is None:
        return spark.createDataFrame([], "_piece STRING, _chunk BIGINT, _record INT")
    if multiline:
        chunks = _check_headers(
            read_chunks(spark, path, separator, encoding), header, separator
        )
        records = _split_chunks(chunks, separator)
    else:
        records = _read_lines(spark, path, encoding)
    # The file path is shuffled with every record, so strip the parent directory to keep it short.
    parent_dir = Storage(spark, path).absolute(path).rpartition("/")[0]
    return _split_fields(records, len(header), separator).select(
        *(
            delimited.get_field_value("fields", i).alias(name)
            for i, name in enumerate(header)
        ),
        F.substr("piece", F.lit(len(parent_dir) + 1)).alias("_piece"),
        F.col("chunk").alias("_chunk"),
        "_record",
    )


def _read_header(
    spark: SparkSession, path: str, separator: Column, encoding: str
) -> list[str] | None:
    """Return the header fields of the first part file with a record, or None if there is none."""
    first_file = list_files(spark, path).agg(F.min("path")).first()[0]
    if first_file is None:
        return None
    sample = Storage(spark, path).read_start(first_file, _HEADER_SAMPLE_BYTES)
    complete_lines = sample[: max(sample.rfind(b"\n"), sample.rfind(b"\r"), 0)]
    record = delimited.get_first_record(
        decode_content(F.lit(complete_lines), encoding), separator
    )
    is_complete = ~delimited.has_unclosed_quote(record, separator)
    header_expr = F.when(is_complete, header_fields(record, separator))
    header = spark.range(1, numPartitions=1).select(header_expr).first()[0]
    if header is not None:
        return header
    header_chunks = read_chunks(spark, path, separator, encoding).filter("has_header")
    headers = header_chunks.select(
        "piece", header_fields(F.col("text"), separator).alias("fields")
    )
    return headers.agg(F.min_by("fields", F.expr("nvl2(fields, piece, NULL)"))).first()[
        0
    ]


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read one ``record`` per line, using Spark's CSV reader only to validate and drop headers."""
    reader = spark.read.options(
        header=True, enforceSchema=False, recursiveFileLookup=True
    )
    return reader.csv(
        literal_path(path), sep=_NO_DELIMITER, quote="", encoding=encoding
    ).select(
        F.concat("*").alias("record"),
        F.col("_metadata.file_path").alias("piece"),
        F.col("_metadata.file_block_start").alias("chunk"),
        F.monotonically_increasing_id().alias("_record"),
    )


def _check_headers(
    chunks: DataFrame, header: list[str], separator: Column
) -> DataFrame:
    names = header_names(F.col("text"), separator)
    is_mismatch = F.col("has_header") & (
        names != F.lit([name.strip().lower() for name in header])
    )
    header_error = raise_file_error("has another header than the first piece")
    return chunks.withColumn(
        "text", F.when(is_mismatch, header_error).otherwise(F.col("text"))
    )


def _split_chunks(chunks: DataFrame, separator: Column) -> DataFrame:
    """Explode chunks into one row per data ``record``, indexed within its chunk."""
    exploded = F.posexplode(delimited.split_records(F.col("text"), separator))
    records = chunks.select("*", exploded.alias("_record", "record"))
    return records.filter("_record > 0 OR NOT has_header")


def _split_fields(records: DataFrame, num_columns: int, separator: Column) -> DataFrame:
    record = F.col("record")
    has_unclosed_quote = record.contains('"') & delimited.has_unclosed_quote(
        record, separator
    )
    has_extra_fields = delimited.has_extra_fields("fields", num_columns)
    is_valid = (
        F.when(has_unclosed_quote, raise_file_error("ends inside a quoted field"))
        .when(
            has_extra_fields,
            raise_file_error("has a record with more fields than the header"),
        )
        .otherwise(True)
    )
    parsed = compute_once(
        records, {"fields": delimited.split_fields(record, separator)}
    )
    return parsed.filter(is_valid)
