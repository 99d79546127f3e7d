import os
from contextlib import contextmanager

import pytest

from clickloom.session import start_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.rows import write_inputs

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    # A fractional-hour UTC offset exposes results that depend on the session time zone.
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseTableGenerator(seed=7).tables()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, odd_tables):
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("empty"), brand_rules=[], category_rules=[]
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
