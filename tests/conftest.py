from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from placegrid.operators.containment import RegionIndex
from placegrid.operators.countries import index_countries
from placegrid.runtime import create_session, settings
from tests.rows import two_countries
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn600m -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "20",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data() -> Path:
    """Return the directory containing the sample tables at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data: Path) -> str:
    return str(data / "sf0.01")


@pytest.fixture(scope="session")
def countries(spark: SparkSession) -> RegionIndex:
    return index_countries(two_countries(spark))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-scale query plans by disabling broadcasts and shuffle partition coalescing."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both broadcast (small data) and shuffle (large data) query plans."""
    with settings(spark, LARGE_SCALE_CONF if request.param == "shuffled" else {}):
        yield


@pytest.fixture(
    params=["one grid, broadcast", "one grid, shuffled", "own grids, shuffled"]
)
def any_grid(
    request: pytest.FixtureRequest, spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Run a test with each region index strategy: a shared grid (broadcast or shuffled) and per-region grids."""
    if request.param.startswith("own grids"):
        monkeypatch.setattr(
            "placegrid.operators.containment.MAX_REGIONS_ON_ONE_GRID", -1
        )
    with settings(
        spark, LARGE_SCALE_CONF if request.param.endswith("shuffled") else {}
    ):
        yield
