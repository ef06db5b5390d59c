"""Shared pytest fixtures."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from paysieve.operators.ordered import MIN_SLICE_ROWS_SETTING
from paysieve.session import build_session
from tests.awkward import make_edge_case_files, make_edge_case_tables
from tests.support import write_table_file, settings


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so that small groups are split like large ones."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: 3}):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of edge-case tables, each split across three files."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        for part in range(3):
            write_table_file(data_dir, name, rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def shard_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a directory of edge-case CSV exports."""
    export_dir = tmp_path_factory.mktemp("shards")
    for name, lines in make_edge_case_files().items():
        (export_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(export_dir)
