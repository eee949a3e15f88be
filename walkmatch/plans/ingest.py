"""Jobs that ingest raw snapshot files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from walkmatch.functions.records import attribute_with_default_sql
from walkmatch.operators.graph import build_graph, to_edges, to_vertices
from walkmatch.runtime.scratch import store
from walkmatch.sinks.output import OutputFolder, get_default_output_folder
from walkmatch.sources.archive import SITE_SIDE, DecodedArchive, read_archive
from walkmatch.sources.components import require_no_corrupt_records, split_components
from walkmatch.sources.native import decode_native
from walkmatch.sources.snapshots import decode_location
from walkmatch.sources.tables import DataFolder

_COMPONENT_COLUMNS = ("path", "seq", "kind", "node", "edge")
_LISTED_ATTRIBUTES = ("current_depth", "stored_value", "valuable")


def _load_decoded_archive(
    spark: SparkSession, data_dir: str, node_copies: bool
) -> DecodedArchive:
    return DecodedArchive.decode(
        DataFolder(spark, data_dir).table("snapshot_files"), node_copies
    )


def _write_components(
    components: DataFrame, output: str | None, strict: bool
) -> DataFrame:
    """Write the :func:`load_components` tables and return the main fields of every record."""
    if strict:
        require_no_corrupt_records(components)
    folder = OutputFolder(components.sparkSession, output)
    tables = folder.write_all(split_components(components)._asdict())
    attributes = [
        f"{attribute_with_default_sql(name)} AS {name}" for name in _LISTED_ATTRIBUTES
    ]
    nodes = tables["nodes"].selectExpr(
        "path", "'node' AS kind", "seq", "id", *attributes
    )
    edges = tables["actions"].selectExpr(
        "path",
        "'edge' AS kind",
        "seq",
        "action_type",
        "from_id",
        "to_id",
        "from_node.id AS from_node_id",
        "to_node.id AS to_node_id",
        "resulting_value",
        "cost",
    )
    corrupt_records = tables["quarantine"].selectExpr("path", "'corrupt' AS kind")
    valid_records = nodes.unionByName(edges, allowMissingColumns=True)
    return valid_records.unionByName(corrupt_records, allowMissingColumns=True)


def convert_native(
    files: DataFrame, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load binary snapshots from ``path, content`` rows, as in :func:`load_components`."""
    return _write_components(store(decode_native(files)).frame, output, strict)


def load_components(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    format: str = "json",
    strict: bool = False,
) -> DataFrame:
    """Load a file, folder or glob of snapshots into node, action and quarantine tables.

    ``format`` is ``json``, ``parquet``, ``native``, or ``table`` for an archive with one row per
    file. Corrupt lines are written to ``<output>/quarantine``. A file that cannot be fully read is
    quarantined as one row with its path and the reason, and none of its records are loaded. With
    ``strict``, either case raises an error and nothing is written. ``output`` defaults to the
    warehouse. Returns the main fields of every record.
    """
    if format == "table":
        components = DecodedArchive.decode(read_archive(spark, path)).components
    else:
        components = decode_location(spark, path, format)
    output = output or get_default_output_folder(spark, "load_components", path)
    return _write_components(components, output, strict)


def component_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the snapshot archive line by line, quarantining corrupt lines."""
    archive_path = DataFolder(spark, data_dir).path("snapshot_files")
    return load_components(
        spark, archive_path, OutputFolder(spark, output).folder, "table", strict
    )


def component_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records in the snapshot archive with their ``kind`` and all their fields."""
    archive = _load_decoded_archive(spark, data_dir, node_copies=True)
    nodes, actions, _ = split_components(archive.components, "kind")
    return nodes.unionByName(actions, allowMissingColumns=True)


def scan_skip_corrupt(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the snapshot archive, skip files with corrupt lines, and return per-file statistics.

    Writes the ``components`` of the readable files, and the ``skipped`` files with the skip reason.
    """
    archive = _load_decoded_archive(spark, data_dir, node_copies=True)
    readable_components = archive.components_of(archive.files.where("readable"))
    valid_records = readable_components.where("kind IN ('node', 'edge')").select(
        *_COMPONENT_COLUMNS
    )
    OutputFolder(spark, output).write_all(
        {"components": valid_records, "skipped": archive.skipped()}
    )
    return archive.files.select(
        "path", "readable", "corrupt_lines", "first_corrupt_line", "n_nodes", "n_edges"
    )


def first_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a graph from the first readable snapshot file for each site and side.

    Writes ``vertices``, ``edges`` and ``unusable``, which lists each site and side that has no
    readable file or whose first readable file has no nodes.
    """
    archive = _load_decoded_archive(spark, data_dir, node_copies=False)
    first_files = store(archive.first_readable()).frame
    nodes, actions, _ = split_components(archive.components_of(first_files), *SITE_SIDE)
    snapshot_keys = [*SITE_SIDE, "path"]
    edges = to_edges(actions, keep=snapshot_keys)
    unusable = first_files.where("path IS NULL OR n_nodes = 0").selectExpr(
        *snapshot_keys, "IF(path IS NULL, 'no readable file', 'no nodes') AS problem"
    )
    vertices = build_graph(
        to_vertices(nodes, by=snapshot_keys), edges, by=snapshot_keys
    )
    tables = {"vertices": vertices, "edges": edges, "unusable": unusable}
    written = OutputFolder(spark, output).write_all(tables)
    return written["vertices"].select(
        *SITE_SIDE, "id", "path", "implicit", "stored_value", "valuable", "out_degree"
    )
