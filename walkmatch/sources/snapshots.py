"""Load snapshots in any supported format."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walkmatch.errors import SnapshotError
from walkmatch.operators.graph import Snapshot
from walkmatch.runtime import files
from walkmatch.runtime.scratch import store
from walkmatch.schemas import ACTION_ROWS, NODE_ROWS
from walkmatch.sources.components import read_components, split_components
from walkmatch.sources.listing import (
    first_readable,
    list_files,
    read_files,
    store_readable,
)
from walkmatch.sources.native import decode_native

FORMATS = ("tables", "json", "parquet", "native")


class SnapshotSelection(NamedTuple):
    """The snapshot selected from a location, and the ``path, problem`` of any unreadable files."""

    snapshot: Snapshot
    skipped: DataFrame | None


def _table(
    spark: SparkSession, location: str, name: str, schema: StructType
) -> DataFrame:
    for path in (files.join_path(location, name), f"{location}_{name}.parquet"):
        if files.exists(spark, path):
            return spark.read.schema(schema).parquet(path)
    raise SnapshotError(f"no table of {name} at {location}")


def decode_location(spark: SparkSession, location: str, format: str) -> DataFrame:
    """Decode all ``json``, ``parquet`` or ``native`` components from a file, folder or glob.

    A file that cannot be fully read produces only a single row with its ``problem``.
    """
    if format == "native":
        components_df, corrupt_files_df = store_readable(
            read_files(spark, location), location, decode_native
        )
    else:
        components_df, corrupt_files_df = store_readable(
            read_components(spark, location, format), location
        )
    return components_df.unionByName(corrupt_files_df, allowMissingColumns=True)


def choose_snapshot(
    spark: SparkSession, location: str, format: str = "tables", edges: bool = True
) -> SnapshotSelection:
    """Select and load the snapshot at ``location``. Raises :class:`SnapshotError` if there is none.

    Formats:
        tables: Parquet tables ``<location>/nodes`` and ``<location>/actions``, falling back to
            ``<location>_nodes.parquet`` and ``<location>_actions.parquet``. The actions table is
            not required if ``edges`` is false.
        json, parquet, native: A file, folder or glob where each file is a complete snapshot. The
            ``part-`` files of one Parquet folder count as a single snapshot. A snapshot is readable
            if it can be fully read and has no corrupt records. The readable snapshot with the
            lowest path is loaded, even if it is empty.
    """
    if format not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}, not {format!r}")
    if format == "tables":
        nodes_df = _table(spark, location, "nodes", NODE_ROWS)
        actions_df = _table(spark, location, "actions", ACTION_ROWS) if edges else None
        return SnapshotSelection(Snapshot(nodes_df, actions_df), None)
    if not files.exists(spark, location):
        raise SnapshotError(f"no snapshot at {location}")
    snapshot_path = (
        F.regexp_replace("path", "/part-[^/]*$", "")
        if format == "parquet"
        else F.col("path")
    )
    components_df = decode_location(spark, location, format).withColumn(
        "path", snapshot_path
    )
    listing_df = list_files(spark, location).withColumn("path", snapshot_path)
    file_status_df = store(
        components_df.unionByName(listing_df, allowMissingColumns=True)
        .groupBy("path")
        .agg(
            F.expr("min(problem) AS problem"),
            F.expr("count_if(kind = 'node') AS n_nodes"),
        )
        .selectExpr("*", "problem IS NULL AS readable")
    ).frame
    skipped_df = file_status_df.where("NOT readable").select("path", "problem")
    selected_path = first_readable(file_status_df).first().path
    if selected_path is None:
        reasons = [
            f"{row.path}: {row.problem}" for row in skipped_df.orderBy("path").take(3)
        ]
        raise SnapshotError(
            "; ".join([f"no readable snapshot at {location}", *reasons])
        )
    nodes_df, actions_df, _ = split_components(
        components_df.where(F.col("path") == selected_path)
    )
    return SnapshotSelection(
        Snapshot(nodes_df.drop("path"), actions_df.drop("path")), skipped_df
    )


def read_snapshot(
    spark: SparkSession, location: str, format: str = "tables"
) -> Snapshot:
    """Return the snapshot selected by :func:`choose_snapshot`, without the skipped files."""
    return choose_snapshot(spark, location, format).snapshot
