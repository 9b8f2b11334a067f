import os
import tempfile

import pytest

from stockmart.session import build_session, fresh_workdir

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data(sf: str) -> str:
    return f"{DATA_DIR}/{sf}"


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="stockmart-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockmart-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def workdir(spark):
    return fresh_workdir(spark, "test")
