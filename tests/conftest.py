"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from stayscope.schema import SUBSCRIBERS
from stayscope.session import CHECKPOINT_DIR_KEY
from tests.builders import (
    make_edge_case_tables,
    customer,
    make_training_extract,
    write_data_dir,
    write_parquet,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.001",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def many_slices(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def no_automatic_broadcast(spark: SparkSession) -> Iterator[None]:
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def barren_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write three subscribers with identical features and labels, leaving all other tables empty."""
    subscribers = [customer(customer_id, monthly_charges=0.5) for customer_id in "abc"]
    return write_data_dir(
        tmp_path_factory.mktemp("barren"), {"subscribers": subscribers}
    )


@pytest.fixture(scope="session")
def extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_parquet(
        tmp_path_factory.mktemp("extract") / "subscribers.parquet",
        make_training_extract(),
        SUBSCRIBERS,
    )


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")
