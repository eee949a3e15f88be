"""Streaming ingestion of snapshot files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walkmatch.runtime.scratch import store
from walkmatch.runtime.session import run_concurrently
from walkmatch.schemas import COMPONENT, SNAPSHOT_FILES
from walkmatch.sinks.batches import AppendTable, UpsertTable
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.archive import SITE_SIDE, DecodedArchive
from walkmatch.sources.tables import DataFolder
from walkmatch.streaming.runner import TriggerOptions, run_stream

COMPONENTS_SCHEMA = StructType(
    [*(SNAPSHOT_FILES[name] for name in ("path", *SITE_SIDE)), *COMPONENT]
)
REJECTED_SCHEMA = "path string, site_id bigint, side string, problem string"
CATALOGUE_SCHEMA = """site_id bigint, side string, files bigint, rejected bigint, written_at timestamp,
               current_path string, n_nodes bigint, n_edges bigint"""

_IS_VALID_SQL = "n_nodes > 0"


def _update_catalogue(files_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the catalogue entries in ``existing_df`` merged with the newly decoded ``files_df``."""
    file_struct = "struct(written_at, current_path, n_nodes, n_edges)"
    new_df = files_df.withColumnRenamed("path", "current_path").selectExpr(
        "*", "1L AS files", f"IF({_IS_VALID_SQL}, 0L, 1L) AS rejected"
    )
    combined_df = existing_df.unionByName(new_df.select(existing_df.columns))
    entries_df = combined_df.groupBy(*SITE_SIDE).agg(
        F.expr("sum(files) AS files"),
        F.expr("sum(rejected) AS rejected"),
        F.expr(f"max({file_struct}) FILTER (WHERE {_IS_VALID_SQL}) AS newest"),
    )
    return entries_df.select(*SITE_SIDE, "files", "rejected", "newest.*")


def stream_snapshot_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Ingest snapshot files and maintain a catalogue of the latest valid snapshot per site and side.

    A file is valid if it decodes and has at least one node. Records from valid files are appended to
    ``components``. Invalid files are recorded in ``quarantine`` with the rejection reason.
    """
    output_folder = OutputFolder(spark, output)
    components = AppendTable(spark, output_folder.path("components"), COMPONENTS_SCHEMA)
    quarantine = AppendTable(spark, output_folder.path("quarantine"), REJECTED_SCHEMA)
    catalogue = UpsertTable(
        spark, output_folder.path("catalogue"), CATALOGUE_SCHEMA, SITE_SIDE
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        archive = DecodedArchive.decode(batch_df)
        files_df = store(archive.files).frame
        components_df = archive.components_of(files_df.where(_IS_VALID_SQL)).where(
            "kind IN ('node', 'edge')"
        )
        rejected_df = files_df.where(f"NOT ({_IS_VALID_SQL})").fillna(
            {"problem": "no nodes"}
        )
        existing_df = catalogue.read(
            before=batch_id, among=files_df.select(*SITE_SIDE).distinct()
        )
        run_concurrently(
            spark,
            lambda: components.write(components_df, batch_id),
            lambda: quarantine.write(rejected_df, batch_id),
            lambda: catalogue.merge(_update_catalogue(files_df, existing_df), batch_id),
        )

    stream_df = DataFolder(spark, data_dir).stream(
        "snapshot_files", pace.files_per_batch
    )
    run_stream(stream_df, write_batch, output_folder, pace)
    return catalogue.read().drop("written_at")
