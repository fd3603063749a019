import os

import pytest

from linkcorpus.runtime.session import settings
from tests.support import tables
from tests.support.sessions import local_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="which folder of TEST_DATA_DIR to read"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def sample_dir(request):
    """Return the directory containing the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables with nulls, duplicates, hot keys and malformed markup."""
    return tables.write_all_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_rows()
    )


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to simulate large tables on a cluster."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request):
    """Run on the sample tables, then on the edge-case tables with auto-broadcast disabled."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
