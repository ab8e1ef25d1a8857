import os

import pytest

from tabaudit.session import get_session
from tabaudit.workspace import CHECKPOINT_SETTING
from tests.odd_tables import write_edge_case_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # Fail any test that runs an implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    # Let tests force sorts to spill, as they would on large data.
    "spark.shuffle.spill.numElementsForceSpillThreshold": "50000",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    # On tiny inputs the optimising JIT compiler costs more CPU than all the queries combined.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        SETTINGS | {CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_tables_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables():
    return _sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return _sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder, seed=7)
    return str(folder)


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that simulates large data: no broadcast joins, a low hot-key threshold and no coalescing."""
    session = spark.newSession()
    session.conf.set("spark.tabaudit.broadcastBytes", "-1")
    session.conf.set("spark.tabaudit.rowsPerTask", "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
