import os
import tempfile

import pytest

from reelcat.session import WAREHOUSE_CONF, build_session


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session("local[4]", "reelcat-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_warehouse(spark):
    """Point the warehouse at a new empty folder for one test."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set(WAREHOUSE_CONF, folder)
    yield folder
    spark.conf.unset(WAREHOUSE_CONF)
