import os

import pytest

from retainly import get_session


@pytest.fixture(scope="session")
def spark():
    session = get_session("local[4]", shuffle_partitions=4, app="retainly-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return base
