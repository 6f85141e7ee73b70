"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir
from pathlib import Path

import pytest

from starsift.jobs import discover_jobs
from starsift.session import build_session
from starsift.sources.store import TableStore
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        # Reduce per-query overhead, since the tests run the same small plans many times.
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
        # Allow more stage retries: some tests lose shuffle files far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
    }
    # Start outside the repository so Python workers cannot import this package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with about 6,000 reviews."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Write small tables of mostly edge-case values and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run_jobs(request, spark):
    """Return a runner for the jobs given by the ``name`` parameter of the module's selected tests.

    The jobs run concurrently because each spends most of its time waiting.
    """
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = {
        item.callspec.params["name"]
        for item in module_tests
        if "name" in item.fixturenames
    }
    jobs = {name: job for name, job in discover_jobs().items() if name in job_names}

    def run(data_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(4) as pool:
            return {
                name: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
                for name, job in jobs.items()
            }

    return run


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))
