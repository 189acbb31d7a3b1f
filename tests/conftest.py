from __future__ import annotations

import os
from contextlib import chdir

import duckdb
import pytest

from siftline.plans.documents import parsed_documents_table
from siftline.session import BROADCAST_BYTES, ROWS_PER_TASK, build_session
from tests.awkward import add_edge_case_rows
from tests.support import SourceTables, collect_by_key, open_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start Spark outside the repository, so that tasks cannot import the package from their working directory."""
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # Test queries are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(work_dir / "shared"),
    }
    with chdir(work_dir):
        session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_data_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return add_edge_case_rows(SourceTables(tmp_path_factory.mktemp("awkward")))


@pytest.fixture(params=["data_dir", "awkward_dir"], ids=["sample", "awkward"])
def any_dir(request) -> str:
    """Run the test against both the sample data and the edge-case data."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sql(data_dir) -> duckdb.DuckDBPyConnection:
    return open_tables(data_dir)


@pytest.fixture(scope="session")
def parsed_files(spark, data_dir) -> dict:
    """Return the sample PDFs with their parsed text, keyed by path."""
    return collect_by_key(parsed_documents_table(spark, data_dir))


@pytest.fixture
def tables(spark, tmp_path) -> SourceTables:
    """Provide an empty data directory for the test to populate."""
    return SourceTables(tmp_path / "data")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def no_broadcast(spark):
    """Simulate a very large input by disabling broadcast joins and treating repeated keys as skewed."""
    settings = {
        BROADCAST_BYTES: "-1",
        ROWS_PER_TASK: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    """Run the test with and without broadcast joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
