"""Fixtures shared by all tests."""

import pytest

from tallymill.session import build_session, session_settings
from tallymill.sources import versioned
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import arrow_table, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("tallymill-tests", "local[*,2]", settings)


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory taking a schema such as ``"id bigint, name string"`` and rows."""
    return lambda schema, rows: spark.createDataFrame(arrow_table(schema, rows))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins so that operators take their large-table code paths."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    """Run the test once with default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that simulates a new process by resetting the created-folder registry."""
    return lambda: monkeypatch.setattr(versioned, "_made_in_this_run", {})


@pytest.fixture
def count_jobs(spark):
    """Return a function that runs an action and counts the Spark jobs it triggers."""

    def run_and_count_jobs(action):
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        n_jobs_before = scheduler.numTotalJobs()
        action()
        return scheduler.numTotalJobs() - n_jobs_before

    return run_and_count_jobs


@pytest.fixture
def far_from_utc(spark):
    """Use a session time zone with a half-hour offset and DST. Results must not depend on it."""
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        yield


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sample_tables():
    return data_dir("sf0.01")


@pytest.fixture
def odd_tables(odd_folder, as_if_large, far_from_utc):
    """Combine edge-case data, a non-UTC time zone and the large-table code paths."""
    return odd_folder


@pytest.fixture(params=["sample_tables", "odd_tables", "empty_tables"])
def tables(request):
    """Parametrize the test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
