import os
import tempfile

import pytest

from citeweave.session import build_session, ensure_checkpoint_dir


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    # Tests run without a cluster-provided checkpoint folder; use a fresh one.
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="citeweave-test-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="session")
def smallest():
    return data_dir("sf0.001")
