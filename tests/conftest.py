from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from deskwatch.operators.timeline import SLICE_ROWS_SETTING
from deskwatch.session import build_session
from deskwatch.workspace import HadoopFileSystem
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler, whose overhead outweighs its benefit on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        # Use an unusual UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, seed=1)
    return str(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def small_slices(settings):
    """Lower the timeline slice size so that even small test inputs span multiple slices."""
    settings({SLICE_ROWS_SETTING: "3"})


@pytest.fixture(scope="session")
def crash():
    """Yield a function that injects a failure into a table's next write, "before" or "after" it commits."""
    original_publish = HadoopFileSystem.publish
    pending_failures = {}

    def publish_with_failure(
        fs: HadoopFileSystem, path: str, content: str | bytes
    ) -> None:
        failure_point = pending_failures.pop(Path(path).parents[1], None)
        if failure_point != "before":
            original_publish(fs, path, content)
        if failure_point:
            raise OSError(f"simulated crash {failure_point} publishing {path}")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopFileSystem, "publish", publish_with_failure)
        yield lambda failure_point, table_dir: pending_failures.update(
            {Path(table_dir): failure_point}
        )


@pytest.fixture(scope="session")
def all_at_once(request):
    """Return a function that runs ``check(name)`` concurrently for each selected case of a parametrized test.

    Tiny Spark jobs spend most of their time waiting, so this saves minutes. Each case then reads its own future.
    """

    def run_concurrently(
        test: Callable, check: Callable[[str], None]
    ) -> dict[str, Future]:
        names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.function is test
        ]
        with ThreadPoolExecutor(5) as pool:
            return {name: pool.submit(check, name) for name in names}

    return run_concurrently
