import os
from contextlib import contextmanager

import pytest

from platewise.corpus import Corpus
from platewise.session import get_session
from tests import samples
from tests.support import append_input_files


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("sample"), **samples.WORD_LISTS, **samples.ROWS_BY_TABLE
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return append_input_files(
        tmp_path_factory.mktemp("empty"),
        **samples.WORD_LISTS,
        **dict.fromkeys(samples.ROWS_BY_TABLE, []),
    )


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Corpus(spark, sample_dir)


@pytest.fixture(scope="session")
def small(spark, small_dir):
    return Corpus(spark, small_dir)


@pytest.fixture(params=["sample_dir", "small_dir"])
def data_dir(request):
    """Parametrize a test over the handwritten edge-case rows and the generated tables."""
    return request.getfixturevalue(request.param)
