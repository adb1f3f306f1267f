import os
import tempfile

import pytest

from jobvault.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="jobvault-test-ckpt-")
    s = build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=ckpt)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def work_dir():
    return tempfile.mkdtemp(prefix="jobvault-test-")
