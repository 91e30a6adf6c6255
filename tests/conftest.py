import os
import tempfile

import pytest

from rentscope.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = local_session(cores=4, shuffle_partitions=8, app="rentscope-tests",
                            checkpoint_dir=os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()
