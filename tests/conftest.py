import os

import pytest

from fleetsnap.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session("local[*]", shuffle_partitions=8, checkpoint_dir=str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    from fleetsnap.session import work_dir
    return work_dir(spark, "test")
