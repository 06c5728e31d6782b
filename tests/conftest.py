import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tellerlake.cli import all_jobs
from tellerlake.session import build_session
from tellerlake.sources.warehouse import Warehouse
from tests import odd_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a non-UTC zone with daylight saving to verify that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def supplied_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_data.write_folder(
        tmp_path_factory.mktemp("odd"), odd_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_data.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=["supplied", "odd", "empty"])
def data_dir(request):
    """Parametrize tests over the supplied, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def running_jobs(request, spark, data_dir):
    """Yield a future for each job the module tests. Concurrent runs are faster on small tables."""

    def run_job(name):
        return all_jobs()[name](spark, data_dir).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    job_names = [
        item.callspec.params["job"] for item in tests if "result" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_job, name) for name in dict.fromkeys(job_names)}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_jobs, job):
    """Return the output of the job named by the test's `job` parameter as an Arrow table."""
    return running_jobs[job].result()
