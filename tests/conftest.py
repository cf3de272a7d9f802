import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from garrigue.jobs import JOBS
from garrigue.operators.skew import HOT_KEY_ROWS_CONF_KEY
from garrigue.session import build_session
from tests.support import assert_scalable, intercept_writes, setting


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which whole jobs run",
    )
    parser.addoption(
        "--awkward-seed", type=int, default=1, help="which awkward tables to make up"
    )


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.python.unix.domain.socket.enabled": "true",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "Europe/Paris",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root):
    return str(data_root / request.config.getoption("--tables", "sf0.01"))


@pytest.fixture(scope="session")
def large_data_dir(data_root):
    """Return the path to a dataset large enough to measure model accuracy."""
    return str(data_root / "sf0.1")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def scratch_dir(tmp_path_factory, monkeypatch):
    """Replace the session's shared scratch directory with an empty temporary directory."""
    scratch_path = tmp_path_factory.mktemp("scratch")
    monkeypatch.setattr(
        "garrigue.session._configured_folder", lambda spark: str(scratch_path)
    )
    return scratch_path


@pytest.fixture(scope="module")
def run_jobs(request, spark):
    """Return a function that runs the jobs named in the module's test parameters.

    Jobs run concurrently because a single job leaves cores idle. The query plan of each result
    and of every intermediate table written must pass ``assert_scalable``.
    """

    def run_job(name, input_dir):
        result_df = JOBS[name](spark, input_dir)
        assert_scalable(result_df)
        return result_df.toArrow()

    def run_all(input_dir):
        tests = (
            item for item in request.session.items if item.module is request.module
        )
        job_names = [
            item.callspec.params["name"] for item in tests if hasattr(item, "callspec")
        ]
        with intercept_writes(spark, assert_scalable), ThreadPoolExecutor(4) as pool:
            return {name: pool.submit(run_job, name, input_dir) for name in job_names}

    return run_all


@pytest.fixture(params=["whole", "split"])
def either_path(request, spark):
    """Run a test twice: normally, and with a low hot-key threshold to force skew handling."""
    with setting(
        spark, HOT_KEY_ROWS_CONF_KEY, 3 if request.param == "split" else 10**6
    ):
        yield request.param
