import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterline.session import create_spark_session
from tests.hostile import write_adversarial_tables, write_tables
from tests.sessions import LARGE_DATA_SETTINGS, new_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Full JIT optimisation is not worth its overhead on small test tables.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.sql.ui.explainMode": "simple",
        # As on a cluster, Python workers cannot import from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={scratch_dir}",
    }
    session = create_spark_session("meterline tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large(spark: SparkSession) -> SparkSession:
    """Return a session configured to exercise the code paths for large tables."""
    return new_session(spark, LARGE_DATA_SETTINGS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_adversarial_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, adversarial and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
