from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from sluice.session import create_local_session, scoped_settings
from sluice.streaming.run import StreamSettings
from sluice.tables.catalog import create_database
from tests.awkward import write_awkward_datasets, write_empty_datasets

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a shared SparkSession, set to a time zone far from UTC to expose time zone assumptions."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = create_local_session(
        settings={
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample tables, with one subdirectory per scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def table_name(spark, tmp_path) -> str:
    """Create an isolated database for the test and return a qualified table name in it."""
    database = f"test_{uuid.uuid4().hex}"
    create_database(spark, database, str(tmp_path / "warehouse"))
    return f"{database}.rows"


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Disable auto-broadcast and lower AQE thresholds so small inputs get large-scale query plans."""
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    with scoped_settings(spark, thresholds):
        yield


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an empty landing directory."""
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture
def stream_settings(tmp_path) -> StreamSettings:
    return StreamSettings(str(tmp_path / "checkpoint"))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(spark, tmp_path_factory, request) -> str:
    """Return a directory with all datasets: the smallest sample, synthetic edge cases, or empty tables."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.001")
    dataset_dir = tmp_path_factory.mktemp(request.param)
    (write_awkward_datasets if request.param == "awkward" else write_empty_datasets)(
        dataset_dir
    )
    return str(dataset_dir)
