"""Jobs that apply the machine change feed to the stored vertex and match pair tables."""

from pyspark.sql import DataFrame, SparkSession

from walkmatch.operators import changes
from walkmatch.operators.visits import deduplicate_events
from walkmatch.runtime.scratch import store
from walkmatch.runtime.session import run_concurrently
from walkmatch.settings import DEFAULT_THRESHOLD
from walkmatch.sinks.network import PairTable, VertexTable
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.tables import DataFolder


def vertex_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored observed vertices and return the updated table.

    The first run for an ``output`` initializes the table from the observed snapshot. Every run
    merges the current feed. The merge is idempotent.
    """
    data = DataFolder(spark, data_dir)
    table = VertexTable(OutputFolder(spark, output))
    table.initialize(data.vertices("observed"))
    table.apply(data.table("node_changes"))
    return table.read()


def match_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Incrementally refresh the stored match pairs and return the pairs that changed.

    Only ids in the change feed are rematched. The vertex table is maintained in the same folder by
    :func:`vertex_upsert`.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output)
    change_feed = data.table("node_changes")
    pairs = PairTable(folder, data.vertices("baseline"), threshold)
    changed_ids, _, _ = run_concurrently(
        spark,
        lambda: store(
            change_feed.where(changes.VALID_CHANGE_PREDICATE).select("id").distinct()
        ).frame,
        lambda: pairs.initialize(data.vertices("observed")),
        lambda: vertex_upsert(spark, data_dir, folder.folder),
    )
    differences = pairs.differences(
        changed_ids, VertexTable(folder).read(among=changed_ids)
    )
    pairs.merge(differences)
    return differences


def visit_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each timestamped event with its machine's state as of the event time."""
    data = DataFolder(spark, data_dir)
    timestamped = data.table("visit_log").where("visited_at IS NOT NULL")
    events = deduplicate_events(timestamped, "id", "visited_at")
    states = changes.add_state_at_visit(
        events, data.table("node_changes"), data.vertices("observed")
    )
    return states.drop("visited_at")
