"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from modelwatch.session import MAX_BROADCAST_BYTES, MIN_SLICE_ROWS
from modelwatch.sources.keyed import KeyedTable


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("modelwatch-tests")
        .config("spark.driver.memory", "8g")
        # Hundreds of distinct plans would overflow the default caches of generated code.
        # Each runs once on a few rows, so the optimising JIT compiler is not worth its overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:ReservedCodeCacheSize=1g -XX:TieredStopAtLevel=1",
        )
        # Every sort and aggregation zeroes a memory page, and the default page is far larger than the data.
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with daylight saving exposes any accidental conversion of timezone-naive timestamps.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """A dataset large enough for baselines of over 1,000 values and for training a useful forest."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    """A dataset with enough uploaded records to train a useful forest."""
    return data_folder("sf0.1")


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


class SimulatedCrash(Exception):
    """Raised to simulate a process crash partway through a job."""


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject a crash just before the first upsert into ``table`` and assert that the enclosed job fails."""
    original_upsert = KeyedTable.upsert

    def upsert_or_crash(self: KeyedTable, *args, **kwargs) -> None:
        if self.path.endswith(f"/{table}"):
            raise SimulatedCrash(f"stopped before {table}")
        original_upsert(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", upsert_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped before"
        ):
            yield


@contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def cluster_sized(spark: SparkSession):
    """Force large-input query plans on small data by disabling broadcasts and using tiny slices."""
    settings = {MAX_BROADCAST_BYTES: -1, MIN_SLICE_ROWS: 2}
    return session_settings(
        spark, {**settings, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(params=["small_input_plan", "large_input_plan"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the small-input and large-input plans, which must give the same result."""
    if request.param == "small_input_plan":
        yield
    else:
        with cluster_sized(spark):
            yield
