from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starhouse.session import build_session
from tests.odd_data import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, override_settings, write_extract


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with override_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"))
