import os
from pathlib import Path

import pytest

from meterflow import settings
from tests import awkward
from tests.building import make_rate_card, make_meter, collect_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a session whose time zone has different DST transition dates from the meters' time zone."""
    session = settings.build_session(
        "meterflow-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "2",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:+UseTransparentHugePages",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Create a session with size-based broadcast joins disabled and a very low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(settings.BROADCAST_BYTES_KEY, "0")
    session.conf.set(settings.HOT_KEY_ROWS_KEY, "20")
    return session


@pytest.fixture(scope="session")
def small_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def worked(spark, tmp_path):
    """Provide a job runner that returns sorted, rounded rows. Inputs default to one meter and its rate card."""

    def run_job(job, options: dict | None = None, **tables) -> list[tuple]:
        data_dir = write_tables(
            tmp_path / "data",
            **{"meters": [make_meter()], "tariffs": [make_rate_card()]} | tables
        )
        rows = (
            row.values() for row in collect_rows(job(spark, data_dir, **options or {}))
        )
        rounded = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        return sorted(
            rounded, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_job
