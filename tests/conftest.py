from __future__ import annotations

import os
from pathlib import Path

import pytest

from impasto.runtime.session import open_session
from tests.support import awkward

# Generated datasets to test against, given as subdirectory names under TEST_DATA_DIR.
SCALES = os.environ.get("TEST_SCALES", "sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        # Allow one retry per task, since a cluster would retry failed tasks too.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = open_session("impasto-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", params=SCALES)
def generated_dir(request) -> Path:
    """Return the directory of a generated dataset large enough for statistical checks."""
    return Path(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Write a small edge-case dataset to a directory whose name needs escaping."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("tables") / "odd [rows]", **awkward.tables()
    )


@pytest.fixture(scope="session", params=[*SCALES, "awkward"])
def data_dir(request, awkward_dir) -> Path:
    """Parametrize a test over the generated and edge-case data directories."""
    return (
        awkward_dir
        if request.param == "awkward"
        else Path(os.environ["TEST_DATA_DIR"], request.param)
    )


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
