import os

import pytest
from pyspark.sql import SparkSession

from shelfwatch import Tables, build_session, limits
from tests.networks import MessyNetwork


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark) -> SparkSession:
    """A session that forces the large-data code paths on small inputs, in a time zone with daylight saving time.

    It splits even short timelines, compacts the history of short logs and disables broadcast joins.
    """
    session = spark.newSession()
    session.conf.set(limits.MAX_ROWS_PER_KEY.setting, "12")
    session.conf.set(limits.MAX_HISTORY_ROWS.setting, "0")
    session.conf.set(limits.MAX_BROADCAST_ROWS.setting, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="session", params=["spark", "strained_spark"])
def either_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory) -> str:
    return MessyNetwork(seed=1).write(tmp_path_factory.mktemp("messy"))


@pytest.fixture(scope="session")
def messy(spark, messy_folder) -> Tables:
    return Tables.from_folder(spark, messy_folder)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
