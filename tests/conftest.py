import functools
import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def build_session(*args, **kwargs):
    from ledgerloom.session import build_session as build

    return build(*args, **kwargs)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="ledgerloom-tests")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    return alt if os.path.isdir(alt) else path


@pytest.fixture()
def scratch(spark):
    from ledgerloom.session import new_work_dir

    return new_work_dir(spark, "tests")


@pytest.fixture(scope="session")
def warehouses(spark):
    """Per data folder, one warehouse that tests of reports share, so the models are built once."""
    from ledgerloom.plans.build import SavingsWarehouse

    return functools.cache(lambda data_dir: SavingsWarehouse(spark, data_dir))
