"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from installcast import settings
from installcast.session import build_session
from installcast.sources.tables import create_parameter_table
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.comparison")

# Config overrides that force small inputs through each execution path used for large or skewed data.
EXECUTION_CONFIGS = {
    "plain": {},
    "hot": {settings.HOT_KEY_ROWS: "2"},
    "hot-unbroadcast": {
        settings.HOT_KEY_ROWS: "2",
        settings.BROADCAST_BYTES: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    },
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "installcast tests",
        "local[4]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            # The shared session runs thousands of short jobs, each adding generated code to the code cache.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            # Results must not depend on the time zone, so test with one that observes daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that creates a DataFrame from a schema and rows."""
    return lambda schema, rows=(): create_parameter_table(spark, rows, schema)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=EXECUTION_CONFIGS)
def route(request, configure) -> str:
    """Run a test once per execution config."""
    configure(EXECUTION_CONFIGS[request.param])
    return request.param


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path to a dataset with enough installs to train a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("odd-tables"))
    write_edge_case_tables(tables_dir)
    return tables_dir
