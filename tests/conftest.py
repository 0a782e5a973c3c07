import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from roomtide.session import session_builder
from tests.support import Collector


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("roomtide tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory that contains the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def collector(spark, tmp_path) -> Collector:
    return Collector(spark, tmp_path)


@pytest.fixture(scope="module")
def side_by_side(request):
    """Return a helper that runs a task concurrently for all selected cases of a test parametrized by `name`.

    A small job uses only one core, so this saves minutes. Each failure is reported by its own test case.
    """

    def run_concurrently(test, task) -> dict[str, Future]:
        selected_names = dict.fromkeys(
            item.callspec.params["name"]
            for item in request.session.items
            if item.obj is test
        )
        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(task, name) for name in selected_names}

    return run_concurrently
