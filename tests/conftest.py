"""Shared fixtures for the Spark session, warehouse and input tables."""

import os

import pytest
from pyspark.sql import SparkSession

from doorstep.operators import skew
from doorstep.storage.warehouse import Warehouse
from tests.messy_tables import generate_messy_tables, write_tables

TIME_ZONE = "Australia/Sydney"

# The tests run thousands of tiny jobs, so compilation and per-job overhead dominate the runtime.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
LOW_OVERHEAD_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session in a time zone with daylight saving to expose time zone dependencies."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE} -Dderby.system.home={base_dir} {FAST_STARTUP_JVM_OPTIONS}",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.sql.shuffle.partitions": "8",
        **LOW_OVERHEAD_SPARK_CONF,
    }
    with SparkSession.builder.master("local[*]").config(
        map=settings
    ).getOrCreate() as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(autouse=True)
def small_keys_can_be_heavy(monkeypatch):
    """Lower the hot-key threshold so that small test tables exercise skew handling."""
    monkeypatch.setattr(skew, "MIN_HEAVY_ROWS", 20)


@pytest.fixture
def warehouse(spark):
    return Warehouse.isolated(spark)


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small", "messy", "empty"])
def data_dir(request):
    """Parametrize a test over realistic, edge-case and empty input tables."""
    return request.getfixturevalue(f"{request.param}_dir")
