import os

import pytest

from tallyflow.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints"))}
    session = local_session(cores="*", shuffle_partitions=8, extra=shared)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    from tests.compare import duck_connection
    return duck_connection(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from tests.compare import duck_connection
    return duck_connection(odd_dir)
