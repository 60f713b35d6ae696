"""Infer which report columns hold the code, year, start date and status from their values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import CONTRACT_CODE, STATUS, CONTRACT_YEAR
from pactsync.functions import delimited
from pactsync.functions.dates import parse_date
from pactsync.functions.numbers import parse_integer
from pactsync.functions.text import parse_text
from pactsync.operators.cleaning import compute_once
from pactsync.operators.joins import lookup_join
from pactsync.sources.report_files import decode_files, header_names
from pactsync.sources.tables import CONTRACTS, FILES, read_tables

# In priority order: ties resolve to the role listed first.
ROLES = ("code", "year", "date", "status")


def count_values(decoded_files: DataFrame) -> DataFrame:
    """Count the occurrences (``fields``) of each trimmed ``value`` per ``column_name``.

    Files with an unterminated quote or a value beyond the last header column are skipped.
    """
    text = F.col("text")
    delimiter = F.col("delimiter")
    records = delimited.split_records(text, delimiter)
    well_formed_records = F.when(
        delimited.fits_width(text, F.size("names"), delimiter), records
    )
    cells = F.posexplode(delimited.split_fields(F.col("record"), delimiter))
    cell_counts = (
        decoded_files.withColumn("names", header_names(text, delimiter))
        .select(
            "names",
            "delimiter",
            F.posexplode_outer(well_formed_records).alias("record_no", "record"),
        )
        .filter("record_no > 0")
        .select("names", cells.alias("position", "cell"))
        .groupBy(F.get("names", "position").alias("column_name"), "cell")
        .agg(F.expr("count(*) AS fields"))
        .withColumn("cell", delimited.unquote(F.col("cell")))
    )
    value_counts = compute_once(cell_counts, {"value": parse_text(F.col("cell"))})
    return value_counts.filter("column_name != '' AND value != ''").drop("cell")


def suggest_roles(files: DataFrame, contracts: DataFrame) -> DataFrame:
    """Count each column's matches per role and suggest the best role if over half its values match."""
    value = F.col("value")
    parsed_columns = {
        CONTRACT_YEAR: parse_integer(value),
        "is_date": parse_date(value).isNotNull(),
    }
    value_counts = count_values(decode_files(files)).withColumns(parsed_columns)
    for role, target_column in {
        "code": CONTRACT_CODE,
        "status": STATUS,
        "year": CONTRACT_YEAR,
    }.items():
        join_key = target_column if target_column in parsed_columns else "value"
        known_values = contracts.selectExpr(
            f"{target_column} AS {join_key}", f"true AS is_{role}"
        ).distinct()
        value_counts = lookup_join(value_counts, known_values, [join_key])

    hits = F.array(*(f"{role}_hits" for role in ROLES))
    best_role = F.element_at(
        F.lit(list(ROLES)), F.array_position(hits, F.array_max(hits)).cast("int")
    )
    return (
        value_counts.groupBy("column_name")
        .agg(
            F.expr("sum(fields) AS value_count"),
            *(
                F.expr(f"sum(IF(is_{role}, fields, 0)) AS {role}_hits")
                for role in ROLES
            ),
        )
        .withColumn(
            "suggested_role",
            F.when(2 * F.array_max(hits) > F.col("value_count"), best_role),
        )
    )


def suggest_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a role for each column in the downloaded files, to help map a new report layout."""
    return suggest_roles(*read_tables(spark, data_dir, FILES, CONTRACTS))
