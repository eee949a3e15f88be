"""Intermediate tables materialized in the shared directory set by ``spark.checkpoint.dir``.

Writing a table truncates its lineage in a way that survives executor loss, and counts its rows in
the same pass. Downstream steps use those row counts to decide whether to broadcast.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from walkmatch.runtime import files, limits
from walkmatch.runtime.session import run_concurrently, overridden

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OBSERVATION_TIMEOUT_SECONDS = 30

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_scope: ContextVar[list["Stored"] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="walkmatch-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    with _lock:
        root = _get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            folder = files.join_path(root, f"walkmatch-{uuid.uuid4().hex}")
            fs, hadoop_path = files.resolve_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[key] = folder
    return files.join_path(_application_folders[key], f"{prefix}-{uuid.uuid4().hex}")


@dataclass(frozen=True)
class Counted:
    """A narrow DataFrame with a guaranteed upper bound on its row count."""

    frame: DataFrame
    rows: int

    @classmethod
    def of(cls, frame: DataFrame) -> "Counted":
        """Wrap ``frame`` with its row count. It should be cheap to read twice."""
        return cls(frame, frame.count())

    @property
    def small(self) -> bool:
        """Whether the table is within the broadcast limit."""
        return self.rows <= limits.broadcast_rows(self.frame.sparkSession)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return F.broadcast(self.frame) if self.small else self.frame


@dataclass(frozen=True)
class Stored(Counted):
    """A scratch table created by :func:`store`, with the metrics collected during the write."""

    metrics: dict[str, Any]
    _path: str = field(repr=False)

    def release(self) -> None:
        """Delete the table's files. Call only when no remaining query will read them."""
        fs, hadoop_path = files.resolve_path(self.frame.sparkSession, self._path)
        fs.delete(hadoop_path, True)


def _get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return the observed metrics, or an empty dict on timeout (a busy listener bus drops them)."""
    metrics: dict[str, Any] = {}
    fetch_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(_OBSERVATION_TIMEOUT_SECONDS)
    return dict(metrics)


def store(
    frame: DataFrame,
    *,
    session: SparkSession | None = None,
    partition_by: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
    **metrics: str,
) -> Stored:
    """Write ``frame`` to a scratch table and return a handle that reads it back.

    ``metrics`` are SQL aggregates over all rows, computed during the write with no extra pass. The
    table is read back in ``session``, which defaults to the DataFrame's session. ``partition_by``
    and ``options`` are passed to the writer.
    """
    spark = session or frame.sparkSession
    path = new_scratch_path(spark, "table")
    observation = Observation()
    metric_exprs = {"_rows": "count(1)", **metrics}
    aggregates = [F.expr(f"{sql} AS {name}") for name, sql in metric_exprs.items()]
    writer = frame.observe(observation, *aggregates).write.options(**options or {})
    writer.parquet(path, partitionBy=partition_by)
    written_df = spark.read.schema(frame.schema).parquet(path)
    metric_values = (
        _get_observed_metrics(observation)
        or written_df.agg(*aggregates).first().asDict()
    )
    stored = Stored(written_df, metric_values.pop("_rows"), metric_values, path)
    if (tables := _scope.get()) is not None:
        tables.append(stored)
    return stored


def store_all(*dfs: DataFrame) -> list[DataFrame]:
    """Concurrently materialize several DataFrames that will each be read more than once."""
    tables = run_concurrently(dfs[0].sparkSession, *[partial(store, df) for df in dfs])
    return [table.frame for table in tables]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release every table stored inside the block on exit.

    Long-running applications should wrap each unit of work in a scope, including its final write.
    """
    tables: list[Stored] = []
    token = _scope.set(tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in tables:
            table.release()


def store_and_release_intermediates(
    build_fn: Callable[[], DataFrame], **metrics: str
) -> Stored:
    """:func:`store` the result of ``build_fn``, then release the intermediate tables it created."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(store, build_fn(), **metrics)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain until garbage collection, even though a shuffle is never read again once
    its output table has been stored.
    """
    return overridden(spark, _SHUFFLE_CLEANUP_KEY, "true")
