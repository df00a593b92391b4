import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tidepool.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]", shuffle_partitions=8,
        conf={"spark.log.level": "ERROR",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tidepool-test-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture
def tables(spark, tmp_path):
    """Write small DataFrames as ``<name>.parquet`` tables into a fresh folder."""

    def make(**frames):
        folder = str(tmp_path / "tables")
        for name, (rows, schema) in frames.items():
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(
                os.path.join(folder, f"{name}.parquet"))
        return folder

    return make
