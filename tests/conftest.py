"""Shared fixtures for the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from starmill.session import build_session
from starmill.sources.warehouse import Warehouse
from tests.builders import make_edge_case_tables, write_tables

MAX_INJECTED_FAILURES = 15


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a shared session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "starmill-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the provided tables at scale factor 0.01."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    """Return an empty warehouse."""
    return Warehouse.scratch(spark)


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(set_conf: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so that small shuffles use all partitions, as large ones would."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def failing_executors(spark):
    """Simulate executor loss by dropping all shuffle output and cached blocks once per second."""
    stop_event, sc = Event(), spark.sparkContext

    def inject_failures():
        spark_env = sc._jvm.org.apache.spark.SparkEnv.get()
        for _ in range(MAX_INJECTED_FAILURES):
            if stop_event.wait(1):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(sc._jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    thread = Thread(target=inject_failures)
    thread.start()
    yield
    stop_event.set()
    thread.join()
