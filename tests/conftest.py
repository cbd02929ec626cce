import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests.support import write_shop
from tests.unruly import generate_dirty_tables
from tillwatch.plans import get_jobs
from tillwatch.session import start_session
from tillwatch.sources.output import Output


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sharded(spark: SparkSession) -> SparkSession:
    """Return a session that mimics large-data plans by disabling auto broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


def _get_sample_dir(name: str) -> str:
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(base_dir, name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def unruly_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("unruly"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(spark: SparkSession, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session", autouse=True)
def job_runs(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected ``runs_job`` tests' jobs in background threads, as one job on small data leaves cores idle."""

    def run_job(name: str, session: SparkSession, data_dir: str) -> pa.Table:
        return get_jobs()[name](session, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(4), {}
    for item in request.session.items:
        if item.get_closest_marker("runs_job"):
            name, data_fixture = (
                item.callspec.params["name"],
                item.callspec.params["data"],
            )
            session = request.getfixturevalue(
                "sharded" if data_fixture == "unruly_dir" else "spark"
            )
            if (name, data_fixture) not in futures:
                futures[name, data_fixture] = pool.submit(
                    run_job, name, session, request.getfixturevalue(data_fixture)
                )
    yield futures
    pool.shutdown(cancel_futures=True)
