from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support import awkward_tables
from tests.support.tables import write_rows, write_tables
from tileloom.session import build_session
from tileloom.sources.tables import stream_table
from tileloom.workspace import Workspace


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="run the jobs on these table sets: 'awkward', 'empty', folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        defaults = (
            "awkward,sf0.01"
            if metafunc.definition.get_closest_marker("on_samples")
            else "awkward"
        )
        metafunc.parametrize(
            "data_dir",
            (metafunc.config.getoption("--tables") or defaults).split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a time zone far from UTC to expose time zone dependencies. Failed tasks retry once."""
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
    }
    session = build_session("local[4,2]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_dirs():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def data_dir(request):
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(request.getfixturevalue("sample_dirs") / request.param)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def workspace(spark, root):
    return Workspace(spark, root)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a table's input directory and returns a streaming DataFrame over it.

    Each file's modification time is one second later than the previous file's.
    """

    def append_batch(table_name, rows):
        input_dir = tmp_path / "inbox" / table_name
        file_index = len(list(input_dir.glob("*")))
        write_rows(input_dir / f"{file_index}.parquet", table_name, rows)
        os.utime(input_dir / f"{file_index}.parquet", (file_index + 1, file_index + 1))
        return stream_table(spark, str(input_dir), table_name)

    return append_batch
