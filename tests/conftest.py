import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from starmart.session import checkpoint_root, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="starmart-tests")
    checkpoint_root(session)
    yield session


@pytest.fixture()
def tmp_dir(spark):
    """A new folder below the session's checkpoint root."""
    from starmart.session import new_work_dir

    return new_work_dir(spark, "tests")
