import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tripframe import session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def tables(data_root) -> str:
    """The smallest table folder."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("tripframe-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "4g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripframe-tests-"))
    session.prepare(spark)
    session.ensure_checkpoint_dir(spark)
    yield spark
    spark.stop()
