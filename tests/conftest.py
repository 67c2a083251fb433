import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from inspect import signature
from pathlib import Path

import pytest

from tests.naive.common import Data
from tests.support import FinishedJob, write_project
from varloom.jobs.catalog import JOBS
from varloom.session import build_session

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "2m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.001",
        help="the folder under TEST_DATA_DIR whose tables the job tests use",
    )
    parser.addoption(
        "--odd-seed",
        type=int,
        default=1,
        help="the seed of the odd rows that are added to those tables",
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def project(request, data_root, tmp_path_factory) -> Data:
    """Return the test tables with edge-case rows added."""
    project_dir = tmp_path_factory.mktemp("project")
    write_project(
        data_root / request.config.getoption("scale"),
        project_dir,
        request.config.getoption("odd_seed"),
    )
    return Data(project_dir)


@pytest.fixture(scope="session")
def finished(request, spark, project, tmp_path_factory):
    """Yield a function that runs a job once on the test tables and caches its result and output directory.

    The small test tables leave most cores idle, so a full test run submits all jobs to a thread pool up front.
    """

    def run_job(name: str, output_dir: Path) -> FinishedJob:
        options = (
            {"out_dir": str(output_dir)}
            if "out_dir" in signature(JOBS[name]).parameters
            else {}
        )
        return FinishedJob(
            JOBS[name](spark, project.folder, **options).toArrow(), output_dir
        )

    pool = ThreadPoolExecutor(4)
    submit_job = cache(
        lambda name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
    )
    if sum("finished" in test.fixturenames for test in request.session.items) >= len(
        JOBS
    ):
        for name in JOBS:
            submit_job(name)
    yield lambda name: submit_job(name).result()
    pool.shutdown(cancel_futures=True)
