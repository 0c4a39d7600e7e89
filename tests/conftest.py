"""Fixtures shared by all tests."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from lodgeclime.registry import discover_queries
from lodgeclime.session import build_session
from tests.odd_tables import make_edge_case_tables
from tests.support import arrow_table, force_large_input_code_paths, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, for which the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Use an unusual time zone to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("lodgeclime-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


def sample_tables(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir():
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return sample_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["data_dir", "odd_dir"])
def either_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: spark.createDataFrame(arrow_table(rows, schema))


@pytest.fixture
def as_if_large(spark):
    with force_large_input_code_paths(spark):
        yield


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="module")
def query_result(request, spark, tables):
    """Yield a lookup of query results over the module's `tables`, for tests parametrized by `name`.

    Small jobs leave most cores idle, so the selected queries are submitted up front to a thread pool.
    """

    def run_query(name):
        return discover_queries()[name](spark, tables).toArrow()

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    query_names = [test.callspec.params["name"] for test in module_tests]
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
        yield lambda name: futures.pop(name).result()
        pool.shutdown(cancel_futures=True)
