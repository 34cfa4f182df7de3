"""Fixtures for the shared Spark session and the test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gapfolio.session import build_session
from gapfolio.sources.tables import TABLE_SCHEMAS
from tests.builders import make_arrow_table
from tests.odd_rows import EDGE_CASE_ROWS

# The tests run thousands of tiny stages, so compilation and local file I/O dominate the runtime.
TEST_SPARK_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gapfolio tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            **TEST_SPARK_CONFIG,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.crossJoin.enabled": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


def sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, small_dir, tmp_path_factory):
    """Return a directory containing the small sample tables with handwritten edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("odd")
    for name in TABLE_SCHEMAS:
        edge_cases = make_arrow_table(name, EDGE_CASE_ROWS[name])
        sample = (
            pq.read_table(f"{small_dir}/{name}.parquet")
            .select(edge_cases.column_names)
            .cast(edge_cases.schema)
        )
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
