import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import made_up
from waypost.operators.skew import MIN_HOT_ROWS_SETTING
from waypost.session import build_session
from waypost.sources.workspace import scratch_scope

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with DST and a half-hour offset exposes any result that is not computed in UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
    # Low enough that the dummy plate in the synthetic tables is detected as a hot key.
    MIN_HOT_ROWS_SETTING: "50",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("waypost-tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark config values for one test and restore them on teardown."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_city() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def city() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic input tables with boundary values, ties, duplicates and malformed data."""
    return made_up.write_inputs(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_inputs(tmp_path_factory.mktemp("empty"))
