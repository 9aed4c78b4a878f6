"""Fixtures for the corpus operator tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stayscope.llm import postings
from stayscope.llm.bpe import resolve_tokenizer_path
from stayscope.llm.queries import BYTE_VOCABULARY


@pytest.fixture(autouse=True)
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Reduce the Arrow batch size so that tasks receive multiple batches, as they do with large inputs."""
    config_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(config_key, "40")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def several_hops(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower the fan-out to force a multi-stage shuffle into buckets, as with a large corpus."""
    monkeypatch.setattr(postings, "FAN_OUT", 3)


@pytest.fixture(scope="session")
def byte_vocabulary() -> str:
    return resolve_tokenizer_path(BYTE_VOCABULARY)
