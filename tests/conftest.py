import os
from pathlib import Path

import pytest

from ordermart.session import build_session
from ordermart.sources.mart import Mart
from ordermart.sources.schemas import SCHEMAS
from ordermart.sources.storage import CHECKPOINT_SETTING
from tests.odd_rows import generate_edge_case_tables
from tests.support import Source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving time to expose time-zone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    """The folder that holds the sample sources sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_source(tmp_path_factory, data_dir):
    """Return the smallest dataset with edge-case rows in every table. Tests must not modify it."""
    source = Source(tmp_path_factory.mktemp("mixed"))
    for table_name in SCHEMAS:
        source.add_file(table_name, data_dir / "sf0.001" / f"{table_name}.parquet")
    return source.add(**generate_edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def large_source(data_dir):
    """Return a dataset large enough to evaluate models and estimates."""
    return Source(data_dir / "sf0.1")


@pytest.fixture
def source(tmp_path):
    """Return a source with empty tables for the test to populate."""
    return Source.empty(tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "mart")


@pytest.fixture
def mart(spark, target):
    return Mart(spark, target)
