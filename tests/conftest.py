import os
import tempfile

import pytest

from ticketlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="ticketlens-tests",
        master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ticketlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 of the input tables."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work_dir(spark):
    """A fresh folder for one test under the session's shared folder."""
    from ticketlens.session import new_run_dir
    return new_run_dir(spark, "test")
