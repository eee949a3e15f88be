"""Weakly and strongly connected components."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.operators.graph import compute_degrees, reverse_edges
from walkmatch.operators.paths import shortest_paths
from walkmatch.operators.propagation import open_links
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import (
    Counted,
    Stored,
    store,
    store_and_release_intermediates,
)
from walkmatch.runtime.session import run_concurrently

_HOPS_PER_CONTRACTION = 4

# Keep contracting while an iteration removes at least one vertex per this many edges.
_EDGES_PER_REMOVED_ID = 16

# Up to two predecessors and two successors of a removed vertex. A single one fills both columns.
_NEIGHBOR_COLUMNS = ("first_in", "last_in", "first_out", "last_out")


def _join_labels(
    df: DataFrame, labels: Counted, on: str, how: str = "left"
) -> DataFrame:
    """Join ``labels``, deciding whether to broadcast by row count rather than file size.

    Labels repeat, so millions compress to a few megabytes but take far more as a hash table.
    """
    return lookup(df, labels if labels.small else labels.frame.hint("merge"), on, how)


def _label_endpoints(
    edges: DataFrame, labels: Counted, how: str = "inner"
) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of ``id, label``."""
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.frame.selectExpr(
            f"id AS {endpoint}", f"label AS {endpoint}_label"
        )
        edges = _join_labels(
            edges, Counted(endpoint_labels, labels.rows), endpoint, how
        )
    return edges


def _build_undirected_links(edges: DataFrame) -> Stored:
    """Build bidirectional links between distinct ids, plus a self-loop for each of those ids."""
    links_sql = "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    return store(edges.where("src != dst").selectExpr(links_sql).distinct())


def _propagate_min_label(links: Counted) -> Stored:
    """Label each id with the minimum hashed id within a few hops. The hash is collision-free."""
    labels = links.frame.groupBy(F.expr("dst AS id")).agg(
        F.expr("min(xxhash64(src)) AS label")
    )
    with open_links(links) as adjacency:
        for _ in range(_HOPS_PER_CONTRACTION - 1):
            messages = adjacency.leaving(labels).selectExpr("dst AS id", "label")
            labels = messages.groupBy("id").agg(F.expr("min(label) AS label"))
        return store(labels)


def _label_connected_components(links: Stored, level: int = 1) -> DataFrame:
    """Return ``id, label`` for the endpoints of ``links``, with one unique label per component.

    Vertices that share a local minimum are contracted, and the smaller graph is solved
    recursively. Rehashing at each level shrinks any graph by a constant factor in expectation,
    so even a long chain takes logarithmically many levels (Boegeholz, Brand and Todor, ICDE 2020).
    """
    level_label_sql = f"named_struct('level', {level}, 'id', label) AS label"
    labels = _propagate_min_label(links)
    labelled_edges = _label_endpoints(links.frame.where("src < dst"), labels)
    contracted = _build_undirected_links(
        labelled_edges.selectExpr("src_label AS src", "dst_label AS dst")
    )
    links.release()
    if not contracted.rows:
        return labels.frame.selectExpr("id", level_label_sql)
    merged = _label_connected_components(contracted, level + 1)
    merged = Counted(
        merged.selectExpr("id AS merged_id", "label AS merged_label"), contracted.rows
    )
    members = labels.frame.selectExpr("id", "label AS merged_id", level_label_sql)
    return lookup(members, merged, "merged_id").selectExpr(
        "id", "coalesce(merged_label, label) AS label"
    )


def weak_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each vertex's ``component_id`` (lowest id) and ``component_size``, ignoring direction.

    ``vertices`` must have one row per ``id``, including all edge endpoints. Its other columns must
    be numeric and are returned summed over the vertex's component.
    """
    sum_cols = [column for column in vertices.columns if column != "id"]
    links = _build_undirected_links(edges)
    labelled = vertices.join(_label_connected_components(links), "id", "left")
    singleton_label_sql = "named_struct('level', 0, 'id', id)"
    members = store(
        labelled.withColumn("label", F.expr(f"coalesce(label, {singleton_label_sql})"))
    ).frame
    components = members.groupBy("label").agg(
        F.expr("min(id) AS component_id"),
        F.expr("count(1) AS component_size"),
        *[F.expr(f"sum({column}) AS {column}") for column in sum_cols],
    )
    return lookup(members.select("id", "label"), components, "label").drop("label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each endpoint's ``id`` and the ``lowest`` id in its component, ignoring self-loops."""
    links = _build_undirected_links(edges)
    if not links.rows:
        return links.frame.toDF("id", "lowest")
    members = store(_label_connected_components(links))
    min_ids = members.frame.groupBy("label").agg(F.expr("min(id) AS lowest"))
    return lookup(members.frame, Counted(min_ids, members.rows), "label").drop("label")


def _compute_pivot_labels(edges: Counted, level: int, favour_hubs: bool) -> DataFrame:
    """Return ``id, label``, where the label holds the id's top-priority ancestor and descendant.

    Priorities are random or favour high-degree vertices, which tend to be in the largest component.
    """
    spark = edges.frame.sparkSession
    candidates = compute_degrees(spark.range(0), edges.frame).where(
        "in_degree > 0 AND out_degree > 0"
    )
    degree_bias_sql = (
        "shiftleft(floor(log2(in_degree) + log2(out_degree)), 32)"
        if favour_hubs
        else "0L"
    )
    seeds = candidates.selectExpr(
        "id", f"hash(id, {level}) - {degree_bias_sql} AS distance", "id AS origin"
    )

    def propagate_pivots(directed_edges: DataFrame, output_col: str) -> DataFrame:
        links = Counted(
            directed_edges.selectExpr("src", "dst", "0L AS weight"), edges.rows
        )
        return shortest_paths(links, seeds).selectExpr("id", f"origin AS {output_col}")

    ancestors, descendants = run_concurrently(
        spark,
        lambda: propagate_pivots(edges.frame, "ancestor"),
        lambda: propagate_pivots(reverse_edges(edges.frame), "descendant"),
    )
    return ancestors.join(descendants, "id").selectExpr(
        "id", "(ancestor, descendant) AS label"
    )


def _prune_edges_by_pivots(edges: DataFrame, pivots: Counted) -> DataFrame:
    """Keep the edges that may still lie on a cycle once the pivots' components are resolved."""
    unresolved_filter = (
        "src_label = dst_label AND src_label.ancestor != src_label.descendant"
    )
    return _label_endpoints(edges, pivots).where(unresolved_filter).select("src", "dst")


def _find_removable_vertices(edges: DataFrame, level: int) -> DataFrame:
    """Return the ids that can be removed together, with their ``_NEIGHBOR_COLUMNS``.

    These are sources, sinks, and vertices with in-degree and out-degree of at most two. The last
    group must also hash lower than all their neighbours, so that no two of them are adjacent.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, NULL, dst, dst, src, NULL) AS (id, source, target)"
    )
    neighbor_stats = endpoints.groupBy("id").agg(
        *[
            F.expr(f"{agg_func}({endpoint}) AS {prefix}_{direction}")
            for endpoint, direction in (("source", "in"), ("target", "out"))
            for agg_func, prefix in (
                ("min", "first"),
                ("max", "last"),
                ("count", "ways"),
            )
        ],
        F.expr(f"min(xxhash64({level}, coalesce(source, target))) AS rival"),
    )
    contractible_filter = (
        f"greatest(ways_in, ways_out) <= 2 AND xxhash64({level}, id) < rival"
    )
    return neighbor_stats.where(
        f"least(ways_in, ways_out) = 0 OR ({contractible_filter})"
    ).select("id", *_NEIGHBOR_COLUMNS)


def _contract_vertices(edges: DataFrame, removed: Counted) -> DataFrame:
    """Drop the ``removed`` vertices and add shortcut edges to preserve reachability."""
    for endpoint in ("src", "dst"):
        removed_ids = Counted(
            removed.frame.selectExpr(f"id AS {endpoint}"), removed.rows
        )
        edges = lookup(edges, removed_ids, endpoint, "anti")
    pairs_sql = ", ".join(
        f"{src}, {dst}"
        for src in _NEIGHBOR_COLUMNS[:2]
        for dst in _NEIGHBOR_COLUMNS[2:]
    )
    shortcuts = removed.frame.selectExpr(f"stack(4, {pairs_sql}) AS (src, dst)").where(
        "src != dst"
    )
    return edges.unionByName(shortcuts).distinct()


def _label_removed_vertices(removed: DataFrame, labels: Counted) -> DataFrame:
    """Return ``id, label`` for removed ids with a predecessor and successor in the same component."""
    df = removed.dropna()
    for neighbor_col in _NEIGHBOR_COLUMNS:
        neighbor_labels = Counted(
            labels.frame.withColumnRenamed("id", neighbor_col), labels.rows
        )
        df = _join_labels(df, neighbor_labels, neighbor_col)
        df = df.withColumn(neighbor_col, F.coalesce("label", neighbor_col)).drop(
            "label"
        )
    label_sql = """CASE WHEN first_in IN (first_out, last_out) THEN first_in
                    WHEN last_in IN (first_out, last_out) THEN last_in END AS label"""
    return df.selectExpr("id", label_sql).where("label IS NOT NULL")


def _label_strong_components(edges: DataFrame) -> DataFrame:
    """Return ``id, label``, labelling components by a member's id. Omitted ids are their own label.

    Chains and cycles of any length are contracted by about a third of their vertices per iteration.
    When too few can be removed, pivots split the rest: a vertex whose top-priority ancestor is also
    its top-priority descendant is in that pivot's component, and no component spans vertices with
    different pivots. Once no edges remain, the removed vertices are labelled in reverse order.
    """
    remaining = store(edges.where("src != dst").select("src", "dst").distinct())
    removed_batches, pivot_batches = [], []
    while remaining.rows:
        current = remaining
        level = len(removed_batches) + len(pivot_batches)
        removed = store(_find_removable_vertices(current.frame, level))
        if removed.rows * _EDGES_PER_REMOVED_ID >= current.rows:
            removed_batches.append(removed)
            remaining = store(_contract_vertices(current.frame, removed))
        else:
            removed.release()
            pivot_batches.append(
                store_and_release_intermediates(
                    partial(
                        _compute_pivot_labels,
                        current,
                        level,
                        favour_hubs=not pivot_batches,
                    )
                )
            )
            remaining = store(_prune_edges_by_pivots(current.frame, pivot_batches[-1]))
        current.release()

    resolved = remaining.frame.toDF("id", "label")
    for pivots in pivot_batches:
        pivot_members = pivots.frame.where("label.ancestor = label.descendant")
        resolved = resolved.union(pivot_members.select("id", "label.ancestor"))
    labels = Counted(resolved, sum(pivots.rows for pivots in pivot_batches))
    for removed in reversed(removed_batches):
        new_labels = store(_label_removed_vertices(removed.frame, labels))
        labels = Counted(
            labels.frame.union(new_labels.frame), labels.rows + new_labels.rows
        )
        removed.release()
    return labels.frame


def strongly_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Group the ids that are mutually reachable along directed paths.

    Returns ``id``, the component's lowest id as ``group_id``, ``group_size``, whether the component
    contains a cycle (``cyclic``) and whether it has no outgoing edges (``closed``).
    """
    labelled = ids.join(_label_strong_components(edges).hint("merge"), "id", "left")
    members = store(labelled.selectExpr("id", "coalesce(label, id) AS label"))
    labelled_edges = _label_endpoints(edges, members).selectExpr(
        "src_label AS label", "src_label = dst_label AS stays"
    )
    components = (
        members.frame.unionByName(labelled_edges, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.expr("min(id) AS group_id"),
            F.expr("count(id) AS group_size"),
            F.expr("count_if(stays) > 0 AS cyclic"),
            F.expr("count_if(NOT stays) = 0 AS closed"),
        )
    )
    return lookup(members.frame, Counted(components, members.rows), "label").drop(
        "label"
    )
