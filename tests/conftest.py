"""Shared fixtures for the local Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from sparecast.operators.groups import MAX_GROUP_ROWS_KEY
from sparecast.session import build_session
from tests.made_up import EdgeCaseTables, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.driver.memory": "3g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", conf)
    session._jvm.System.setProperty("derby.system.home", str(base_dir))
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def session_conf(spark):
    """Yield a function that sets Spark options for the duration of one test."""
    changed_keys = []

    def set_option(key: str, value: str | int) -> None:
        changed_keys.append(key)
        spark.conf.set(key, value)

    yield set_option
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_groups(session_conf):
    """Treat any key with more than seven rows as too large for one task."""
    session_conf(MAX_GROUP_ROWS_KEY, 7)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTables(seed=1).all()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))
