from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_dataset
from tests.support import write_dataset
from tracklytics.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def started_cases():
    return {}


@pytest.fixture(scope="session")
def pool(spark):
    thread_pool = ThreadPoolExecutor(4)
    yield thread_pool
    thread_pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, spark, pool, started_cases):
    """Run the cases of a single-parameter test concurrently.

    ``result_of(case, run)`` returns ``run(session, case)``. Query planning dominates runtime on
    small data, so the first call submits all selected cases of the test to the thread pool, each
    with its own SparkSession.
    """
    test_func = request.function

    def get_result(case, run):
        if (test_func, case) not in started_cases:
            for item in request.session.items:
                if item.function is test_func:
                    (item_case,) = item.callspec.params.values()
                    started_cases[test_func, item_case] = pool.submit(
                        run, spark.newSession(), item_case
                    )
        return started_cases.pop((test_func, case)).result()

    return get_result


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))
