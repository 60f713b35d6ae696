"""Spark catalog tables whose data and schema are replaced in a single catalog operation.

The catalog cannot atomically change both the location and the schema of a plain Parquet table. It
can atomically redefine a view, so `create_table` registers a view over the current files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from pactsync.storage import Storage, literal_path


def create_table(df: DataFrame, name: str, base_dir: str) -> None:
    """Write ``df`` under ``base_dir`` and register it as ``name``."""
    df.sparkSession.sql(
        f"CREATE VIEW {name} AS {_select_all(_write_files(df, base_dir))}"
    )


def replace_table(df: DataFrame, name: str, base_dir: str) -> None:
    """Atomically replace the contents of ``name`` with ``df``, which may read from that table.

    The data is written under ``base_dir``, then a single statement points the table at it. Old
    files are not deleted. That statement can add columns to a view from `create_table`. An
    external table must keep the same columns and be unpartitioned.
    """
    spark = df.sparkSession
    metadata = _describe(spark, name)
    if metadata.get("type") == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {_select_all(_write_files(df, base_dir))}")
        return
    if metadata.get("type") != "EXTERNAL" or metadata.get("partition_columns"):
        raise ValueError(f"{name} must be an external table without partitions")
    if df.columns != [column["name"] for column in metadata["columns"]]:
        raise ValueError(
            f"{name} cannot change rows and columns at once; use create_table first"
        )
    location = (
        _write_files(df, base_dir, metadata["provider"])
        .replace("\\", "\\\\")
        .replace("'", "\\'")
    )
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")


def _write_files(df: DataFrame, base_dir: str, file_format: str = "parquet") -> str:
    location = Storage(df.sparkSession, base_dir).absolute(
        f"{base_dir}/{uuid.uuid4().hex}"
    )
    df.write.format(file_format).save(location)
    return location


def _select_all(location: str) -> str:
    return f"SELECT * FROM parquet.`{literal_path(location).replace('`', '``')}`"


def _describe(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])
