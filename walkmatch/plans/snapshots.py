"""Jobs that build and validate the two snapshots and compare them by id."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walkmatch.operators import audit, graph, visits
from walkmatch.operators.repair import repair
from walkmatch.operators.sampling import Adjacency
from walkmatch.runtime import files
from walkmatch.runtime.session import run_concurrently
from walkmatch.schemas import SIDES
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.tables import DataFolder


def _union_snapshots(get_side_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the baseline and observed rows, adding a ``snapshot`` column to identify the source."""
    baseline, observed = (
        get_side_df(side).selectExpr(f"'{side}' AS snapshot", "*") for side in SIDES
    )
    return baseline.unionByName(observed)


def vertex_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the declared vertices of both snapshots, one row per 64-bit id."""
    return _union_snapshots(DataFolder(spark, data_dir).vertices)


def edge_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the directed edges of both snapshots, one row per action."""
    return _union_snapshots(DataFolder(spark, data_dir).edges)


def graph_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    embedded_ends: bool = False,
) -> DataFrame:
    """Write both snapshots as vertex and edge tables with unique ids and no dangling endpoints.

    Writes ``<output>/<snapshot>/vertices`` and ``edges``, and returns the vertices. With
    ``embedded_ends``, edge endpoints come from the nodes embedded in the actions.
    """
    data, tables = DataFolder(spark, data_dir), {}
    for side in SIDES:
        edges = graph.to_edges(data.table(f"{side}_actions"), embedded=embedded_ends)
        tables[f"{side}/edges"] = edges
        tables[f"{side}/vertices"] = graph.build_graph(data.vertices(side), edges)
    written_tables = OutputFolder(spark, output).write_all(tables)
    return _union_snapshots(lambda side: written_tables[f"{side}/vertices"])


def snapshot_validate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the records and the invalid ids, values and edge endpoints in both snapshots.

    Raises an error if a table does not match its schema or, with ``strict``, if a snapshot has no
    nodes.
    """
    data = DataFolder(spark, data_dir)
    table_names = [f"{side}_{kind}" for side in SIDES for kind in ("nodes", "actions")]
    run_concurrently(spark, *[partial(data.check, name) for name in table_names])
    if strict:
        audit.require_nodes(**{side: data.table(f"{side}_nodes") for side in SIDES})
    return _union_snapshots(lambda side: audit.profile_snapshot(data.snapshot(side)))


def valuable_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the watchlist: the records of all baseline vertices that hold valuable data."""
    return graph.valuable_vertices(DataFolder(spark, data_dir).vertices("baseline"))


def watchlist_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each baseline vertex matches the stored watchlist exactly or only by id."""
    data = DataFolder(spark, data_dir)
    membership = visits.mark_membership(
        data.vertices("baseline"), data.table("watch_nodes")
    )
    return membership.select("id", "valuable", "id_listed", "member")


def out_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the adjacency list of the observed graph."""
    return graph.build_adjacency_lists(out_neighbor_pages(spark, data_dir))


def out_neighbor_pages(
    spark: SparkSession, data_dir: str, page_size: int = 256
) -> DataFrame:
    """Build the observed adjacency list in pages to bound row size for high-degree vertices."""
    data = DataFolder(spark, data_dir)
    adjacency = Adjacency.build(data.edges("observed", keep=["seq"]))
    return adjacency.pages(data.table("observed_nodes"), page_size)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vertices by in-degree and out-degree in both snapshots."""
    data = DataFolder(spark, data_dir)

    def compute_histogram(side: str) -> DataFrame:
        return graph.compute_degree_histogram(
            graph.build_graph(data.vertices(side), data.edges(side))
        )

    return _union_snapshots(compute_histogram)


def vertex_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the machines that were added, removed or changed since the baseline."""
    return audit.diff_vertices(*map(DataFolder(spark, data_dir).vertices, SIDES))


def edge_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edges that were added, removed or changed in multiplicity since the baseline."""
    return audit.diff_edges(*map(DataFolder(spark, data_dir).edges, SIDES))


def endpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed actions whose embedded nodes do not match the endpoint ids or vertex table."""
    data = DataFolder(spark, data_dir)
    return audit.audit_endpoints(
        data.table("observed_actions"), data.vertices("observed")
    )


def snapshot_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover undeclared machines from the nodes embedded in actions, and update stale copies.

    Writes the nodes and actions of both repaired snapshots to ``output`` in the data folder layout.
    Returns the findings of ``repair.repair``.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output)
    if files.is_same_path(spark, data_dir, folder.folder):
        raise ValueError(
            "the repaired tables cannot replace those that they are read from"
        )
    repairs = run_concurrently(
        spark, *[partial(repair, data.snapshot(side)) for side in SIDES]
    )
    tables = {
        f"{side}_{kind}.parquet": df
        for side, repaired in zip(SIDES, repairs)
        for kind, df in repaired.snapshot._asdict().items()
    }
    folder.write_all(tables)
    return _union_snapshots(lambda side: repairs[SIDES.index(side)].findings)
