"""Schema validation and column transformations. None of these triggers a Spark job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField


def quoted(name: str) -> str:
    """Quote a column name so Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def validate_column_names(
    names: Sequence[str], required: Sequence[str], optional: Sequence[str] = ()
) -> None:
    """Raise a ``ValueError`` listing any missing columns or, if none are missing, any duplicates."""
    missing = [name for name in required if name not in names]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")
    duplicates = [name for name in (*required, *optional) if names.count(name) > 1]
    if duplicates:
        raise ValueError(f"Columns are named more than once: {', '.join(duplicates)}")


def require_columns(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Return ``df`` if it has each required column once and each optional one at most once."""
    validate_column_names(df.columns, required, optional)
    return df


def with_optional_column(df: DataFrame, name: str, dtype: DataType | str) -> DataFrame:
    """Add ``name`` as a null column unless it already exists (case-insensitive)."""
    if name.lower() in (column.lower() for column in df.columns):
        return df
    return df.withColumn(name, F.lit(None).cast(dtype))


def ensure_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Append missing ``fields`` as null columns. Existing columns keep their types and values."""
    for field in fields:
        df = with_optional_column(df, field.name, field.dataType)
    return df


def select_mapped(
    df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the mapped columns, renamed and cast to string, followed by the ``keep`` columns."""
    renamed = (
        f"string({quoted(old)}) AS {quoted(new)}" for old, new in mapping.items()
    )
    return df.selectExpr(*renamed, *map(quoted, keep))
