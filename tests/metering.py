"""Collect Spark shuffle and output task metrics for a block of code from a dedicated event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Usage:
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    # Maximum number of shuffle records read by a single task.
    largest_task: int = 0


@contextmanager
def metered(spark: SparkSession, tmp_path: Path) -> Iterator[Usage]:
    """Yield a Usage that is populated with task metrics when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    usage = Usage()
    log_dir = tmp_path / "events"
    log_dir.mkdir()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield usage
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "log").read_bytes().splitlines():
        if metrics := json.loads(line).get("Task Metrics"):
            usage.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            usage.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            usage.written_bytes += metrics["Output Metrics"]["Bytes Written"]
            usage.largest_task = max(
                usage.largest_task,
                metrics["Shuffle Read Metrics"]["Total Records Read"],
            )
