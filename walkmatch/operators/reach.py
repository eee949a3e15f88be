"""Graph reachability: hop distances, minimum route costs, sink reachability and neighbourhood sizes.

Every function returns one row per ``id`` in ``ids``, which must include all endpoints of ``edges``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.similarity import is_finite_sql
from walkmatch.operators.graph import reverse_edges
from walkmatch.operators.paths import shortest_paths
from walkmatch.operators.propagation import open_links
from walkmatch.runtime.scratch import store

# 2^9 registers per sketch give a standard error of about 5%.
_SKETCH_BITS = 9


def compute_hop_distances(
    ids: DataFrame, edges: DataFrame, start_ids: DataFrame
) -> DataFrame:
    """Compute the minimum ``hops`` from ``start_ids`` and the lowest ``start_id`` at that distance.

    Both are null for unreachable ids. Start ids that are not in the graph are ignored.
    """
    links = (
        edges.where("src != dst")
        .select("src", "dst")
        .distinct()
        .selectExpr("*", "1 AS weight")
    )
    seeds = start_ids.where("id IS NOT NULL").select("id").distinct()
    distances = shortest_paths(
        store(links), seeds.selectExpr("id", "0 AS distance", "id AS origin")
    )
    with_distances = ids.join(distances, "id", "left")
    return with_distances.selectExpr("id", "distance AS hops", "origin AS start_id")


def hops_to_sink(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum ``hops_to_sink``, flagging ids that cannot reach a sink as ``trapped``."""
    sinks = ids.join(edges.selectExpr("src AS id").distinct(), "id", "anti")
    return compute_hop_distances(ids, reverse_edges(edges), sinks).selectExpr(
        "id", "hops AS hops_to_sink", "hops IS NULL AS trapped"
    )


def compute_min_route_costs(
    ids: DataFrame, edges: DataFrame, target_ids: DataFrame
) -> DataFrame:
    """Compute the minimum total ``cost`` to any of the distinct ``target_ids``; null if unreachable.

    Edges with a null, negative or non-finite ``cost`` are excluded.
    """
    valid_edges = reverse_edges(edges).where(
        f"src != dst AND cost >= 0 AND {is_finite_sql('cost')}"
    )
    links = valid_edges.groupBy("src", "dst").agg(F.expr("min(cost) AS weight"))
    distances = shortest_paths(
        store(links), target_ids.selectExpr("id", "0D AS distance", "0L AS origin")
    )
    return ids.join(distances, "id", "left").selectExpr("id", "distance AS cost")


def estimate_reach_sizes(ids: DataFrame, edges: DataFrame, hops: int) -> DataFrame:
    """Return an ``estimate`` of the number of ids within ``hops`` edges of each id, including itself.

    Each id keeps a fixed-size HyperLogLog sketch and merges its out-neighbours' sketches once per
    hop (Boldi, Rosa and Vigna, HyperANF, WWW 2011), so neighbourhoods are never materialized.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    self_loops = ids.selectExpr("id AS src", "id AS dst")
    links = store(
        reverse_edges(edges).select("src", "dst").unionByName(self_loops).distinct()
    )
    sketches = links.frame.groupBy(F.expr("dst AS id")).agg(
        F.expr(f"hll_sketch_agg(src, {_SKETCH_BITS}) AS sketch")
    )
    with open_links(links) as prepared_links:
        for _ in range(hops - 1):
            messages = prepared_links.leaving(sketches).selectExpr(
                "dst AS id", "sketch"
            )
            sketches = messages.groupBy("id").agg(
                F.expr("hll_union_agg(sketch) AS sketch")
            )
        return store(
            sketches.selectExpr("id", "hll_sketch_estimate(sketch) AS estimate")
        ).frame
