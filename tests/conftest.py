from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from adtally.session import SMALL_DATA_SETTINGS, build_session
from tests.builders import make_edge_case_tables, write_dataset
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession. Its time zone is far from UTC because results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            **SMALL_DATA_SETTINGS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("odd"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the smallest sample, the edge-case dataset and the empty dataset."""
    return (
        sample_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(f"{request.param}_dir")
    )
