"""Build vertex, edge and adjacency tables from the raw node and action records of a snapshot.

Operators that take ``by`` process multiple independent graphs at once, keyed by those columns.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.records import attribute_with_default_sql
from walkmatch.runtime.joins import lookup


class Snapshot(NamedTuple):
    """The raw records of one snapshot. May contain duplicate ids and undeclared edge endpoints."""

    nodes: DataFrame
    actions: DataFrame


def to_vertices(nodes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate nodes by id, keeping the record with the lowest ``seq``, and apply defaults.

    Records that share a ``seq`` must be identical. That allows one ``min_by`` per column, which
    enables map-side aggregation and column pruning.
    """
    attributes = [
        column for column in nodes.columns if column not in (*by, "id", "seq")
    ]
    aggregates = [
        F.expr(f"{attribute_with_default_sql(c, f'min_by({c}, seq)')} AS {c}")
        for c in attributes
    ]
    keyed = nodes.selectExpr(*by, "CAST(id AS BIGINT) AS id", "seq", *attributes)
    return (
        keyed.groupBy(*by, "id").agg(*aggregates)
        if aggregates
        else keyed.drop("seq").distinct()
    )


def to_edges(
    actions: DataFrame, keep: Sequence[str] = (), embedded: bool = False
) -> DataFrame:
    """Convert each action to an edge ``src, dst`` plus ``keep`` columns, retaining parallel edges.

    With ``embedded``, endpoint ids come from the node structs nested in the action. If a struct is
    missing, the action's ``from_id`` or ``to_id`` is used instead, so that no edge is lost.
    """
    endpoints = [
        f"coalesce({e}_node.id, {e}_id)" if embedded else f"{e}_id"
        for e in ("from", "to")
    ]
    return actions.selectExpr(
        f"CAST({endpoints[0]} AS BIGINT) AS src",
        f"CAST({endpoints[1]} AS BIGINT) AS dst",
        *keep,
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, preserving all other columns."""
    attributes = [column for column in edges.columns if column not in ("src", "dst")]
    return edges.selectExpr("dst AS src", "src AS dst", *attributes)


def compute_degrees(
    vertices: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` for every declared vertex and edge endpoint."""
    endpoints = edges.selectExpr(
        *by, "stack(2, src, 1, 0, dst, 0, 1) AS (id, leaves, enters)"
    )
    occurrences = endpoints.unionByName(
        vertices.selectExpr(*by, "id", "0 AS leaves", "0 AS enters")
    )
    return occurrences.groupBy(*by, "id").agg(
        F.expr("sum(leaves) AS out_degree"), F.expr("sum(enters) AS in_degree")
    )


def get_graph_ids(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct ids of all declared vertices and edge endpoints."""
    return compute_degrees(vertices, edges).select("id")


def build_graph(
    vertices: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build the complete vertex table, with degrees.

    An undeclared edge endpoint becomes an ``implicit`` vertex with null attributes.
    """
    keys = [*by, "id"]
    attributes = [column for column in vertices.columns if column not in keys]
    declared = vertices.selectExpr("*", "true AS _declared")
    all_vertices = compute_degrees(vertices, edges, by).join(declared, keys, "left")
    return all_vertices.selectExpr(
        *keys, "_declared IS NULL AS implicit", *attributes, "out_degree", "in_degree"
    )


def valuable_vertices(vertices: DataFrame, flag_column: str = "valuable") -> DataFrame:
    """Return a snapshot's watchlist: the vertices where ``flag_column`` is true."""
    return vertices.where(flag_column)


def with_attributes(visits: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add a ``declared`` flag and the vertex attributes, which are null for an undeclared id."""
    attributes = [column for column in vertices.columns if column != "id"]
    enriched = lookup(visits, vertices.selectExpr("*", "true AS declared"), "id")
    return enriched.selectExpr(
        *visits.columns, "declared IS NOT NULL AS declared", *attributes
    )


def count_parallel_edges(edges: DataFrame) -> DataFrame:
    """Count the parallel ``edges`` for each distinct ``src, dst``."""
    return edges.groupBy("src", "dst").agg(F.expr("count(1) AS edges"))


def build_adjacency_lists(pages: DataFrame) -> DataFrame:
    """Build each id's array of edge targets, in ascending order, from ``Adjacency.pages``.

    A hub's targets were already sorted in parallel, so the final task only concatenates pages. The
    result still holds each hub in a single row, so no other operator depends on it.
    """
    return pages.groupBy("id").agg(
        F.expr(
            "flatten(sort_array(collect_list(struct(page, neighbors))).neighbors) AS neighbors"
        ),
        F.expr("max(out_degree) AS out_degree"),
    )


def compute_degree_histogram(graph: DataFrame) -> DataFrame:
    """Count the total and valuable vertices from :func:`build_graph` by direction and degree."""
    degrees = graph.selectExpr(
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)",
        "valuable",
    )
    return degrees.groupBy("direction", "degree").agg(
        F.expr("count(1) AS vertices"),
        F.expr("count_if(valuable) AS valuable_vertices"),
    )
