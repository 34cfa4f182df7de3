"""File system helpers and intermediate tables on the cluster's shared storage.

Paths go through the Hadoop FileSystem API, so any storage Spark can read (HDFS, object stores) is supported.
"""

import os
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapfolio.errors import InputError

LOCAL_SCRATCH_VARIABLE = "GAPFOLIO_LOCAL_SCRATCH"
# Spark's readers skip a folder whose name begins with an underscore.
ARCHIVE_FOLDER = "_replaced"

_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_own_folder_names: set[str] = set()


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder, or a file's own name; empty if the path does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    )
    return [entry.getPath().getName() for entry in entries]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches anything."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.create(hadoop_path).close()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, which resolves the same way on every node."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path in the form Spark's readers accept."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def own_folder(parent: str, prefix: str) -> str:
    """Return a unique folder path under ``parent``, which this process may later remove with ``delete_if_owned``."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _own_folder_names.add(name)
    return f"{parent}/{name}"


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process registered it with ``own_folder``, and return whether it was deleted."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if (name := hadoop_path.getName()) not in _own_folder_names:
        return False
    _own_folder_names.remove(name)
    return file_system.delete(hadoop_path, True)


def archive_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` to a timestamped folder under the sibling ``ARCHIVE_FOLDER``."""
    if not list_names(spark, path):
        return
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, qualified_path(spark, path)
    )
    if hadoop_path.isRoot():
        raise InputError(
            f"{path} is the top of its file system; choose a folder inside it."
        )
    _, archive_dir = _get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/{ARCHIVE_FOLDER}"
    )
    timestamp = time.strftime("%Y%m%dT%H%M%SZ", time.gmtime())
    archive_path = archive_dir.suffix(
        f"/{hadoop_path.getName()}-{timestamp}-{uuid.uuid4().hex[:8]}"
    )
    if not (
        file_system.mkdirs(archive_dir)
        and file_system.rename(hadoop_path, archive_path)
    ):
        raise InputError(
            f"The earlier output at {path} could not be moved to {archive_path.toString()}."
        )


def list_archived_outputs(spark: SparkSession, folder: str) -> list[str]:
    """List the archives that ``archive_output`` created under a job's output folder, oldest first for each output."""
    return [
        path
        for subdir_glob in ("", "/*", "/*/*")
        for path in glob(spark, f"{folder}{subdir_glob}/{ARCHIVE_FOLDER}/*")
    ]


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, the folder that all executors share.

    A cluster must name that folder. A single-machine session that does not uses the folder in
    ``$GAPFOLIO_LOCAL_SCRATCH``, else its warehouse folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise InputError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = (
            os.environ.get(LOCAL_SCRATCH_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"
        )
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def temporary_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch folder that is deleted when the application exits."""
    path = scratch_dir(spark, purpose)
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a scratch table and return a scan of that table.

    This truncates the lineage, survives executor loss and gives the planner size statistics
    for choosing join strategies. The table is deleted by ``release_scratch_tables`` or when
    the application exits. ``compression`` overrides the session's codec.
    """
    spark = df.sparkSession
    path = temporary_dir(spark, "step")
    # Dictionary encoding would shrink repeated IDs so much that millions of rows could look small enough to broadcast.
    df.write.mode("append").option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    table = spark.read.schema(df.schema).parquet(path)
    _scratch_tables[table] = path
    return table


def release_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables from ``materialize``, which must no longer be in use; other DataFrames are ignored."""
    for table in tables:
        if path := _scratch_tables.pop(table, None):
            file_system, hadoop_path = _get_filesystem_and_path(
                table.sparkSession, path
            )
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)


def materialize_with_metrics(
    df: DataFrame, *metrics: Column
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``df`` and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    names = [f"metric_{index}" for index in range(len(metrics))]
    table = materialize(
        df.observe(
            observation, *[metric.alias(name) for metric, name in zip(metrics, names)]
        )
    )
    values = observation.get
    return table, [values[name] for name in names]


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    table, (row_count,) = materialize_with_metrics(df, F.count("*"))
    return table, row_count


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, delete each query's shuffle files when it ends instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
