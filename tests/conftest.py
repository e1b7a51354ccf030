from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from rubric_spark import files
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A time zone with daylight saving exposes code that mistakes a local wall-clock time for an instant.
        .config("spark.sql.session.timeZone", "America/New_York")
    )
    # Start from a temporary directory so that, as on a cluster, the Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("session")):
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables with a few thousand responses."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables of edge-case rows and return their directory."""
    tables_dir = tmp_path_factory.mktemp("odd-tables")
    write_edge_case_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes a job fail once, after writing its data but before the matching commit marker."""

    def inject_failure(path_substring: str) -> None:
        original_write_json = files.write_json

        def failing_write_json(
            spark: SparkSession, path: str, document: object
        ) -> None:
            if path_substring in path:
                monkeypatch.setattr(files, "write_json", original_write_json)
                raise RuntimeError("stopped on purpose")
            original_write_json(spark, path, document)

        monkeypatch.setattr(files, "write_json", failing_write_json)

    return inject_failure
