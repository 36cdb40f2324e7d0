"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spindlecast import settings
from tests.awkward_fleet import write_edge_case_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("local")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    settings.tune_for_wide_tables(session)
    yield session
    session.stop()


@contextmanager
def configured(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def large_table_settings(heavy_rows: int, chunk_rows: int) -> dict[str, object]:
    """Return settings that force large-table plans on small inputs: split skewed keys and disable auto-broadcast."""
    return {
        settings.SKEW_THRESHOLD_ROWS_CONF: heavy_rows,
        settings.CHUNK_ROWS_CONF: chunk_rows,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }


@pytest.fixture(params=["small", "large"])
def both_plans(request, spark) -> Iterator[None]:
    """Run a small-input test twice: with the default query plans and with the plans for large, skewed tables."""
    with configured(
        spark,
        (
            large_table_settings(heavy_rows=4, chunk_rows=3)
            if request.param == "large"
            else {}
        ),
    ):
        yield


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_folder() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, tiny_folder) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(data_dir, models_from=Path(tiny_folder))
    return str(data_dir)
