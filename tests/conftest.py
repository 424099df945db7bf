import os
import tempfile

import pytest

from fareflow.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="fareflow-tests-")
    session = build_session(
        "local[4]",
        app_name="fareflow-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": os.path.join(work, "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
