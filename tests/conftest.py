"""Spark session and data folder fixtures shared by all tests."""

import os

import pytest
from pyspark.sql import SparkSession

from orderloom.operators.lookup import HOT_KEY_ROWS_SETTING
from orderloom.session import get_session
from tests import hostile


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.maxMetadataStringLength": "400",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session("orderloom tests", settings)


@pytest.fixture(scope="session")
def crowded(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large tables: auto-broadcast is off and the hot key threshold is five rows.

    Its time zone has a half-hour offset and daylight saving time, neither of which should affect results.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_ROWS_SETTING, "5")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return hostile.write_input_tables(
        tmp_path_factory.mktemp("hostile"), hostile.generate_input_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return hostile.write_input_tables(tmp_path_factory.mktemp("empty"), {})
