import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


def folder(name: str) -> str:
    """A data folder under TEST_DATA_DIR; the test is skipped when it is absent."""
    path = f"{data_root()}/{name}"
    if not os.path.isdir(path):
        pytest.skip(f"no {name} folder under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[4]")
        .appName("pricemart-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pricemart-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    from pricemart.plans.workdir import run_dir

    return run_dir(spark, "test")
