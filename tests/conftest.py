import os
import tempfile

import pytest

from wardscope.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("wardscope-tests", master="local[8]", extra_conf={
        "spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's written output."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
