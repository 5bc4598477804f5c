import os
from pathlib import Path

import pytest

from crosstally.session import RECOMMENDED_SETTINGS, build_session
from tests.support.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a data folder of small tables covering many edge cases."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def new_untuned(spark):
    """Return a factory for sessions that use Spark's defaults instead of the recommended settings."""

    def create_session():
        session = spark.newSession()
        for key in filter(session.conf.isModifiable, RECOMMENDED_SETTINGS):
            session.conf.unset(key)
        return session

    return create_session


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing and broadcast joins so that small inputs span several partitions, like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
