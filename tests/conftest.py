from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from featureyard.session import build_session
from featureyard.workspace import Workspace
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # AQE would otherwise coalesce small test tables into one partition, hiding cross-partition bugs.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="module")
def run_ahead(request):
    """Yield a function that submits an action to a thread pool for each selected test case in the module.

    Small Spark jobs spend most of their time waiting, so this makes modules that run every job several times faster.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)

    def submit_all(action, *param_names: str) -> dict:
        case_args = [tuple(case[name] for name in param_names) for case in cases]
        return {args: pool.submit(action, *args) for args in case_args}

    yield submit_all
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    return InputTables(tmp_path / "data")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))
