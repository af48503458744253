"""Shared fixtures: a single Spark session and the extract directories used across tests."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from orderlake.jobs.warehouse import Warehouse
from orderlake.operators import sizes
from orderlake.session import build_session
from orderlake.sources.tables import Table
from tests.odd_extracts import generate_edge_case_extracts
from tests.support import (
    LARGE_DATA_CONF,
    data_dir,
    get_query_plan,
    settings,
    write_extracts,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Allow failed tasks one retry, since a cluster would retry them too.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            # A time zone with DST exposes shop-local timestamps that are treated as instants.
            "spark.sql.session.timeZone": "America/Chicago",
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.buffer.pageSize": "1m",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} -XX:+UseParallelGC",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def many_tasks(
    spark: SparkSession, no_broadcast: None, monkeypatch: pytest.MonkeyPatch
) -> int:
    """Force a task count above the default parallelism for any input, and return that count."""
    num_tasks = spark.sparkContext.defaultParallelism + 5
    monkeypatch.setattr(sizes, "TASK_BYTES", 1)
    monkeypatch.setattr(sizes, "MAX_TASKS", num_tasks)
    return num_tasks


@pytest.fixture
def written_plans(monkeypatch: pytest.MonkeyPatch) -> dict[str, str]:
    """Capture the query plan of the last batch written to each table, keyed by table path."""
    plans = {}
    original_write_batch = Table.write_batch

    def write_batch_spy(table, df, *args):
        plans[table.path] = get_query_plan(df)
        original_write_batch(table, df, *args)

    monkeypatch.setattr(Table, "write_batch", write_batch_spy)
    return plans


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case extracts with nulls, ties, duplicate rows and duplicate keys."""
    return write_extracts(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_extracts()
    )


@pytest.fixture(scope="session")
def gated_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write edge-case extracts whose initial state passes the quality checks, so builds proceed."""
    return write_extracts(
        tmp_path_factory.mktemp("gated"),
        **generate_edge_case_extracts(pass_checks=True),
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def scenes(
    spark: SparkSession, odd_dir: str, gated_dir: str, empty_dir: str
) -> dict[str, tuple[SparkSession, str]]:
    """Map each test scenario to its Spark session and extract directory."""
    large_data_session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        large_data_session.conf.set(key, value)
    return {
        "shop": (spark, data_dir("sf0.001")),
        "odd": (large_data_session, odd_dir),
        "gated": (spark, gated_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def comparisons(
    request: pytest.FixtureRequest, scenes: dict
) -> Iterator[dict[str, Future]]:
    """Submit the module's `compare` function with the parameters of each test using `comparison`.

    On small inputs, single-threaded planning dominates query time, so several run concurrently.
    """

    def run_comparison(scene: str, **params: object) -> None:
        request.module.compare(*scenes[scene], **params)

    with ThreadPoolExecutor(6) as pool:
        yield {
            test.nodeid: pool.submit(run_comparison, **test.callspec.params)
            for test in request.session.items
            if test.module is request.module and "comparison" in test.fixturenames
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def comparison(
    request: pytest.FixtureRequest, comparisons: dict[str, Future]
) -> Future:
    """Return the current test's comparison future. Calling `result()` re-raises any failure."""
    return comparisons[request.node.nodeid]
