import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from curelens.session import build_session  # the package under test


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale, below TEST_DATA_DIR (required)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="curelens-tests-")
    session = build_session("local[8]", app_name="curelens-tests", shuffle_partitions=8,
                            spark__checkpoint__dir=os.path.join(work, "shared"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")
