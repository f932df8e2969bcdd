import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import tables
from wearcast import settings
from wearcast.session import build_session

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"

SMALL_ROW_LIMITS = {
    settings.MIN_SLICE_ROWS: 8,
    settings.MAX_GROUP_ROWS: 40,
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            # Test tables are tiny, so JIT-optimising the generated code costs more than it saves.
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.driver.memory": "3g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def limits(spark):
    """Yield a function that overrides size limits in the Spark config for a single test."""
    overridden_keys = []

    def set_limits(overrides: dict[settings.Setting, int]) -> None:
        for setting, value in overrides.items():
            spark.conf.set(setting.key, value)
            overridden_keys.append(setting.key)

    yield set_limits
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def tight_limits(limits) -> None:
    """Lower the row limits so that a few hundred rows exercise the large-group code paths."""
    limits(SMALL_ROW_LIMITS)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write(tmp_path_factory.mktemp("awkward"), **tables.awkward())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    table_rows = {name: [] for name in tables.SCHEMAS} | {
        "stored_models": tables.stored_models()
    }
    return tables.write(tmp_path_factory.mktemp("empty"), **table_rows)
