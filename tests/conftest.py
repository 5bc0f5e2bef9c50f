"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from railtempo.operators.ordered import MAX_GROUP_ROWS_SETTING
from railtempo.session import build_session
from railtempo.storage.lake import Lake
from tests.support.build import write_tables
from tests.support.odd_tables import generate_edge_case_tables

# Exercise the large-data code paths on small tables: disable automatic broadcast joins and split groups into blocks.
LARGE_DATA_CONF = {
    MAX_GROUP_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in conf}
    for name, value in conf.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny jobs, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "8",
        # Use neither UTC nor the trains' local time zone, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def dirty_dir() -> str:
    """Return the directory of sample tables with nulls, duplicate rows and duplicate keys, or skip if it is missing."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("there is no folder `odd` beside the samples")
    return path


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield the sample data directory with the default config, or the synthetic edge cases with `LARGE_DATA_CONF`."""
    with settings(spark, LARGE_DATA_CONF if request.param == "odd" else {}):
        yield request.getfixturevalue(f"{request.param}_dir")
