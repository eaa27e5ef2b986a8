import os
from pathlib import Path
from uuid import uuid4

import pytest

from shelfmark.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.tables import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        # The tests run many tiny queries, so the optimizing JIT compiler would cost more than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:MetaspaceSize=512m -Xmn512m"
            " -XX:+UseTransparentHugePages"
        ),
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("shelfmark-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """The folder of the generated tables at a size that holds every kind of dirt."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the generated tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark, tmp_path_factory) -> str:
    """Create a folder of small random tables full of edge cases. Set ``ODD_SEED`` to generate different data."""
    return write_source(
        tmp_path_factory.mktemp("odd"),
        **EdgeCaseTableGenerator(int(os.environ.get("ODD_SEED", 1))).all(),
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["sample_tables", "odd_tables"])
def source(request) -> str:
    """Parametrize a test over the sample tables and the edge case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def namespace(spark, tmp_path) -> str:
    """Create an empty namespace in the session catalog."""
    name = f"test_{uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{tmp_path}/catalog'")
    return name
