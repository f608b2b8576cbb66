import datetime as dt
import os
import tempfile

import pytest

from hourbank.session import build_session
from hourbank.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="hourbank-tests", shuffle_partitions=8)
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="hourbank-test-ck-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (required, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def tmp_dir():
    return tempfile.mkdtemp(prefix="hourbank-test-")


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def table(spark, name, rows):
    """A hand-made table with the declared schema of ``name``."""
    return spark.createDataFrame(rows, SCHEMAS[name])
