import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodgeprep-tests-"))
    yield session


@pytest.fixture(params=["odd", "sf0.001"])
def folder(request):
    return os.path.join(DATA_DIR, request.param)


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="lodgeprep-test-")
