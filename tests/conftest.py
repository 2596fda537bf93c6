import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

pytest.register_assert_rewrite("tests.comparison")

from payweir.primitives import joins
from payweir.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--slow", action="store_true", help="also train full-size models on sf0.1"
    )


def pytest_collection_modifyitems(config, items):
    for item in items:
        if item.get_closest_marker("slow") and not config.getoption("--slow"):
            item.add_marker(pytest.mark.skip(reason="needs --slow"))


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # With the default buffer sizes, allocation overhead dominates on small tables.
            "spark.buffer.pageSize": "2m",
            "spark.broadcast.blockSize": "512k",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Yield a session with a large UTC offset that forces large-scale code paths on small tables.

    Auto-broadcast joins and partition coalescing are disabled, and a few rows trigger key salting.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Australia/Lord_Howe")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 10)
        patch.setattr(joins, "CENSUS_ONE_IN", 2)
        yield session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="module")
def in_background(request):
    """Yield a helper that submits ``run_case(**params)`` for each selected case of a test.

    The helper returns futures keyed by case name. Spark scheduling latency dominates on tiny
    inputs, so several jobs can run concurrently.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:

        def submit_cases(test_func, run_case):
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            return {
                case.name: pool.submit(run_case, **case.callspec.params)
                for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
