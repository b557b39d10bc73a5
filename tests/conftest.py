import os

import pytest

from gaugeworks.plans.pipeline import Pipeline
from gaugeworks.session import build_session
from gaugeworks.storage.warehouse import Warehouse
from tests import odd_data
from tests.builders import SourceFixture


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone has a DST transition on 2025-03-09, within the test data's range. It must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def setting(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_setting(key, value):
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    return odd_data.write(
        tmp_path_factory.mktemp("odd"), odd_data.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def odd_without_master(tmp_path_factory):
    return odd_data.write(
        tmp_path_factory.mktemp("unlisted"),
        {**odd_data.generate_tables(seed=2), "device_master": []},
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return odd_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.sandbox(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def pipeline(warehouse):
    return Pipeline(warehouse)


@pytest.fixture
def site(spark, tmp_path):
    return SourceFixture(spark, tmp_path / "site")
