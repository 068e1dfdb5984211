import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from glyphdraw.session import build_session

    session = build_session("local[4]", "glyphdraw-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def test_data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    folder = os.environ["TEST_DATA_DIR"]
    return folder


@pytest.fixture(scope="session")
def sf001(test_data_dir):
    return os.path.join(test_data_dir, "sf0.01")


@pytest.fixture
def data_dir(tmp_path):
    """An empty folder for tables a test builds."""
    return str(tmp_path)


def write_table(spark, folder, name, rows, schema):
    """Write ``rows`` as table ``name`` of ``folder``."""
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


ADDRESS_SCHEMA = (
    "zipcode int, prefecture_jp string, citymachi_jp string, machi_jp string, "
    "prefecture_en string, citymachi_en string, machi_en string, last_update date"
)
WEIGHTS_SCHEMA = "machi_jp_char string, frequency bigint, cumsum_frequency bigint"
