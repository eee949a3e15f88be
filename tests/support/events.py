"""Collect execution metrics for a block of code from the test session's Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Job count, I/O and shuffle metrics, and physical plans for a block of code."""

    jobs: int = 0
    rows_read: int = 0
    rows_written: int = 0
    rows_read_to_broadcast: int = 0
    most_task_rows: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def recorded(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to a new ``folder``. The yielded metrics are populated on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = ExecutionMetrics()
    folder.mkdir(parents=True)
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    broadcast_stages = set()
    for event in map(json.loads, (folder / "events").read_text().splitlines()):
        metrics.jobs += event["Event"] == "SparkListenerJobStart"
        if (stage := event.get("Stage Info")) and "BroadcastExchange" in str(
            stage["RDD Info"]
        ):
            broadcast_stages.add(stage["Stage ID"])
        if task_metrics := event.get("Task Metrics"):
            input_rows = task_metrics["Input Metrics"]["Records Read"]
            task_rows = (
                input_rows + task_metrics["Shuffle Read Metrics"]["Total Records Read"]
            )
            metrics.rows_read += input_rows
            metrics.rows_written += task_metrics["Output Metrics"]["Records Written"]
            metrics.rows_read_to_broadcast += (
                task_rows if event["Stage ID"] in broadcast_stages else 0
            )
            metrics.most_task_rows = max(metrics.most_task_rows, task_rows)
            metrics.rows_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics.bytes_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
        if plan := event.get("physicalPlanDescription"):
            metrics.plans.append(plan)
