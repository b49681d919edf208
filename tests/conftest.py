import os
from contextlib import ExitStack, contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from playlens.session import temporary_settings
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        # The tables are tiny, so query planning and compilation dominate the runtime.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.default.parallelism", "3")
        # Use a large UTC offset so tests catch dates derived in the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Context manager that drops all shuffle output and cached blocks before Parquet writes and on exit."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet

    def simulate_executor_loss():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def write_after_executor_loss(writer, path):
        simulate_executor_loss()
        original_write(writer, path)

    @contextmanager
    def inject_executor_loss():
        with monkeypatch.context() as patch:
            patch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
            yield
        simulate_executor_loss()

    return inject_executor_loss


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)
