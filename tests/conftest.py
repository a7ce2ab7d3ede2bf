"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward import generate_edge_case_tables
from tests.builders import write_input_file
from touchline.session import build_session
from touchline.sources.layouts import MATCH_EVENTS
from touchline.sources.store import Store
from touchline.sources.tables import Table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with a half-hour offset and DST; no result may depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Directory of the sample tables at the medium scale factor."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_rows():
    """Synthetic rows for every input table, covering ties, boundary values and malformed text."""
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(awkward_rows, tmp_path_factory):
    """Data directory containing the edge-case rows."""
    directory = tmp_path_factory.mktemp("awkward")
    for table_name, rows in awkward_rows.items():
        write_input_file(directory, table_name, rows)
    return str(directory)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def inbox(tmp_path):
    """Path for an empty input data directory."""
    return str(tmp_path / "inbox")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them on teardown."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def store(spark, tmp_path):
    """An empty store."""
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def one_outage(monkeypatch):
    """Make the first append to the match events table fail."""
    original_append = Table.append
    pending_errors = [OSError("made-up outage")]

    def fail_first_append(table, *args):
        if table.layout == MATCH_EVENTS and pending_errors:
            raise pending_errors.pop()
        return original_append(table, *args)

    monkeypatch.setattr(Table, "append", fail_first_append)
