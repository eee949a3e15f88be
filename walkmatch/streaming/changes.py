"""Streaming jobs that consume the machine change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.functions.similarity import (
    band_cells_sql,
    cell_sql,
    tolerance_sql,
    with_band,
)
from walkmatch.operators.changes import VALUABLE_UPSERT_FILTER, detect_decoy_alerts
from walkmatch.operators.matching import HAS_FINITE_VALUE
from walkmatch.runtime import ranges
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store
from walkmatch.settings import DEFAULT_THRESHOLD
from walkmatch.sinks.batches import AppendTable, UpsertTable
from walkmatch.sinks.network import VertexTable
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.tables import DataFolder
from walkmatch.streaming.runner import TriggerOptions, deduplicate_batch, run_stream

ALERTS_SCHEMA = "change_id bigint, id bigint, changed_at timestamp, n_matches bigint, best_score double"

# Cast the cell to an integer for range filtering. Extreme values are clamped to the boundary cells.
_CELL_INDEX_SQL = "CAST(greatest(least(cell, 1e18D), -1e18D) AS BIGINT)"


def stream_decoy_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Alert when a changed machine is flagged as valuable but none of its baseline matches are.

    Alerts are appended to ``alerts``. Each micro-batch scans only the baseline ranges close to its
    own values.
    """
    source = DataFolder(spark, data_dir)
    output_folder = OutputFolder(spark, output)
    alerts = AppendTable(spark, output_folder.path("alerts"), ALERTS_SCHEMA)
    seen_keys = UpsertTable(
        spark, output_folder.path("seen"), "change_id bigint", ["change_id"]
    )
    cell_expr = f"{cell_sql('stored_value', threshold)} AS cell"
    matchable_df = source.vertices("baseline").where(HAS_FINITE_VALUE)
    binned_df = matchable_df.selectExpr(
        "id", "stored_value", "valuable", cell_expr
    ).withColumn("cell", F.expr(_CELL_INDEX_SQL))
    sorted_df = binned_df.repartitionByRange("cell", "id").sortWithinPartitions("cell")
    baseline_df = store(sorted_df, options=ranges.page_size_options()).frame

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = deduplicate_batch(seen_keys, batch_df, "change_id", batch_id)
        bands_df = with_band(
            changes.frame.where(HAS_FINITE_VALUE),
            "stored_value",
            tolerance_sql(threshold),
        )
        cells = bands_df.selectExpr(f"explode({band_cells_sql(threshold)}) AS cell")
        cells = store(cells.withColumn("cell", F.expr(_CELL_INDEX_SQL)).distinct())
        candidates_df = lookup(
            baseline_df.where(ranges.key_range_filter_sql(cells.frame)),
            cells,
            "cell",
            "semi",
        )
        alerts.write(
            detect_decoy_alerts(changes.frame, store(candidates_df).frame, threshold),
            batch_id,
        )

    changes_df = source.stream("node_changes", pace.files_per_batch).where(
        VALUABLE_UPSERT_FILTER
    )
    stream_df = changes_df.select("change_id", "id", "changed_at", "stored_value")
    run_stream(stream_df, write_batch, output_folder, pace)
    return alerts.read()


def stream_vertex_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally apply the machine change feed to the observed vertex table."""
    source = DataFolder(spark, data_dir)
    output_folder = OutputFolder(spark, output)
    table = VertexTable(output_folder)
    table.initialize(source.vertices("observed"))
    stream_df = source.stream("node_changes", pace.files_per_batch)
    run_stream(
        stream_df, lambda batch_df, batch_id: table.apply(batch_df), output_folder, pace
    )
    return table.read()
