"""Tests that every job handles empty input tables."""

import pytest

from garrigue.jobs import JOBS
from garrigue.sources.tables import SCHEMAS
from tests.support import write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, []))


@pytest.fixture(scope="module")
def runs(run_jobs, empty_dir):
    return run_jobs(empty_dir)


def test_empty_history_logs_warning(spark, empty_dir, caplog):
    JOBS["fire_dashboard_refresh"](spark, empty_dir)
    assert "history is empty" in caplog.text
