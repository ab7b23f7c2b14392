import os
import tempfile

import pytest

from strata.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    conf = {"spark.sql.warehouse.dir": f"{scratch}/warehouse"}
    session = build_session("strata-tests", master="local[4]", shuffle_partitions=8, conf=conf)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def tiny(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_root):
    # Small copy of the tables with nulls, repeated rows and repeated keys.
    return f"{data_root}/odd"
