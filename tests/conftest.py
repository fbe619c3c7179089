from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from plumbline.runtime.session import build_session
from tests.support.portfolios import make_baseline_portfolio, unruly


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        # This zone has a DST transition in the test weeks, to catch timezone-dependent results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session


@pytest.fixture
def stage_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Return the path to a sample dataset of 50 projects with realistic, dirty exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def traced_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small baseline dataset whose expected findings were all computed by hand."""
    return make_baseline_portfolio().write(tmp_path_factory.mktemp("traced"))


@pytest.fixture(scope="session")
def unruly_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write random projects with nulls, duplicates, ties, cycles and edge-case strings."""
    return unruly(seed=1).write(tmp_path_factory.mktemp("unruly"))
