from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_edge_case_archive
from tillhouse.lakehouse import Lakehouse
from tillhouse.session import build_session

pytest.register_assert_rewrite("tests.support")

# On inputs this small, the JVM's optimising JIT compiler costs more time than it saves.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _test_data_dir(scale_factor: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_archive() -> str:
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_archive() -> str:
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an archive containing only edge-case rows."""
    return write_edge_case_archive(
        tmp_path_factory.mktemp("odd"), _test_data_dir("sf0.001")
    )


@pytest.fixture(scope="session")
def mixed_archive(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to an archive with two years of regular rows mixed with edge-case rows."""
    return write_edge_case_archive(
        tmp_path_factory.mktemp("mixed"),
        _test_data_dir("sf0.001"),
        keep_rows=True,
        seed=5,
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"), audited=False)
