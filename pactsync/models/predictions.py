"""Predict a contract's status or start delay from similar contracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pactsync.columns import START_DATE, STATUS, CONTRACT_YEAR
from pactsync.functions.text import null_if_empty
from pactsync.models.peers import commonest, median, predict_from_peers
from pactsync.plans.reports import refreshed
from pactsync.sources.tables import CONTRACTS, ROWS, read_tables

MAX_PLAUSIBLE_DELAY_DAYS = 365
# Groups with less support than this fall back to the next coarser grouping.
MIN_STATUS_VOTES = 5
MIN_DELAY_PEERS = 20


def _plausible_delay() -> Column:
    delay = F.datediff(START_DATE, "data_assinatura")
    return F.when(delay.between(0, MAX_PLAUSIBLE_DELAY_DAYS), delay)


def _amount_bucket(buckets_per_magnitude: int) -> Column:
    return F.floor(F.log10("valor") * buckets_per_magnitude)


def suggest_statuses(contracts: DataFrame) -> DataFrame:
    """Return each contract's ``known_status`` and the mode among others of the same type and age.

    Status mostly reflects progress through the contract term, which correlates with tender type
    and amount. The signing date is the fallback for an implausible start date.
    """
    effective_start = F.coalesce(
        F.date_add("data_assinatura", _plausible_delay()), "data_assinatura", START_DATE
    )
    month = F.trunc(effective_start, "month")
    quarter = F.trunc(effective_start, "quarter")
    year = F.coalesce(F.year(effective_start), CONTRACT_YEAR)
    groupings = [
        ["modalidade", month, _amount_bucket(1)],
        ["modalidade", month],
        ["modalidade", quarter],
        ["modalidade", year],
        [year],
    ]
    predictions = predict_from_peers(
        contracts, null_if_empty(STATUS), groupings, commonest, MIN_STATUS_VOTES
    )
    return predictions.toDF("id", "known_status", "predicted_status")


def predict_contract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict statuses for refreshed contracts, to impute missing ones and cross-check the rest."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return suggest_statuses(refreshed(rows, contracts))


def suggest_delays(contracts: DataFrame) -> DataFrame:
    """Return each signed contract's ``known_delay`` and the median of its peers by type and amount."""
    groupings = [
        ["modalidade", _amount_bucket(4), F.year("data_assinatura")],
        ["modalidade", _amount_bucket(4)],
        ["modalidade", _amount_bucket(2)],
        ["modalidade", _amount_bucket(1)],
        ["modalidade"],
    ]
    signed = contracts.filter("data_assinatura IS NOT NULL")
    predictions = predict_from_peers(
        signed, _plausible_delay(), groupings, median, MIN_DELAY_PEERS
    )
    return predictions.selectExpr(
        "id", "label AS known_delay", "double(prediction) AS predicted_delay"
    )


def predict_start_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the days from signing to start, to impute missing or implausible start dates."""
    rows, contracts = read_tables(spark, data_dir, ROWS, CONTRACTS)
    return suggest_delays(refreshed(rows, contracts, [START_DATE]))
