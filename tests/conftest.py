import os
from pathlib import Path

import pytest

from starmart.runtime.session import build_session
from starmart.sources.store import TableStore
from tests.datasets import SMALL_SHOP, generate_dirty_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_out(spark):
    """A session with auto-broadcast and partition coalescing disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return session


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def shop_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("shop"), SMALL_SHOP)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_source(
        tmp_path_factory.mktemp("awkward"), generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})
