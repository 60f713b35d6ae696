"""Shared fixtures: a local Spark session and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.odd_tables import make_edge_case_tables
from tests.support import write_tables

# Each example runs Spark jobs, so use few examples with many values in each.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # The tests run many tiny queries, so planning and compilation dominate the runtime.
        .config("spark.default.parallelism", "3")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        # Use a time zone with daylight saving time; results must not depend on it.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def scalable_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail any write or collect whose plan has a cross join, nested loop join or Python UDF."""
    dataframe_class = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_class.collect

    def check_plan(df: DataFrame) -> DataFrame:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
        return df

    def check_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        check_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
    monkeypatch.setattr(
        dataframe_class, "collect", lambda df: original_collect(check_plan(df))
    )


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
