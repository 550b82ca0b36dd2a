import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="eventlane-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("eventlane-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    """The smallest generated table folder."""
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture
def run_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="stream-", dir=os.path.dirname(root) if os.path.isabs(root) else None)
