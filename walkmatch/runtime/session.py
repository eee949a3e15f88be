"""SparkSession setup and concurrent execution of independent Spark jobs."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings reduce the overhead of building many small plans and compiling many stages. They
# do not affect results.
RECOMMENDED_CONFIG = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_lock = threading.Lock()


def get_session(app_name: str = "walkmatch") -> SparkSession:
    """Get or create the session for a CLI run. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_CONFIG)
        .getOrCreate()
    )


@contextmanager
def overridden(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a config value in a block. If blocks overlap, the last one to exit restores it."""
    with _lock:
        _overrides.setdefault((spark, key), []).append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _lock:
            spark.conf.set(key, _overrides[spark, key].pop())
            if not _overrides[spark, key]:
                del _overrides[spark, key]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group, scheduler pool and scratch scope. The first error is
    raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        wrapped_jobs = [inheritable_thread_target(spark)(job) for job in jobs]
        futures = [pool.submit(copy_context().run, job) for job in wrapped_jobs]
    return [future.result() for future in futures]
