import os
import tempfile

import pytest

from tierwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Tests own their session, so they also choose its checkpoint folder.
    ckpt = tempfile.mkdtemp(prefix="tierwise-test-ckpt-")
    session = build_session(
        master="local[8]", app_name="tierwise-tests", shuffle_partitions=8,
        extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "8g",
               "spark.sql.autoBroadcastJoinThreshold": "10485760"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tierwise-test-")
