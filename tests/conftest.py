"""Shared fixtures."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from feedgauge.session import build_session
from tests.awkward import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny queries, so compilation takes longer than execution.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Test data above this size is not inlined as a local relation and copied into every plan step.
        "spark.sql.execution.arrow.localRelationThreshold": "100k",
    }
    session = build_session("feedgauge-tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    warehouse_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_warehouse(warehouse_dir)
    return str(warehouse_dir)
