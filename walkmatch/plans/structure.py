"""Structural analysis of the observed graph: reachability, components, rank and walk outcomes."""

from pyspark.sql import DataFrame, SparkSession

from walkmatch.operators import components, expectations, ranking, reach
from walkmatch.operators.graph import build_graph
from walkmatch.operators.visits import mark_starts
from walkmatch.settings import SHORT_WALK_STEPS, DEFAULT_THRESHOLD
from walkmatch.sources.tables import DataFolder


def _load_observed_graph(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.ids("observed"), data.edges("observed")


def _load_matching_inputs(data: DataFolder) -> tuple[DataFrame, DataFrame, DataFrame]:
    return data.vertices("observed"), data.edges("observed"), data.vertices("baseline")


def reachable_from_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices reachable from the start vertices, with their minimum hop distance."""
    data = DataFolder(spark, data_dir)
    return reach.compute_hop_distances(
        *_load_observed_graph(data), data.table("walk_starts")
    )


def cheapest_route_to_valuable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum total action cost from each vertex to a machine flagged as valuable."""
    data = DataFolder(spark, data_dir)
    edges = data.edges("observed", keep=["cost"])
    return reach.compute_min_route_costs(
        data.ids("observed"), edges, data.valuable("observed")
    )


def trap_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vertices that cannot reach a sink, so a walker runs until the step limit."""
    return reach.hops_to_sink(*_load_observed_graph(DataFolder(spark, data_dir)))


def approx_reach_size(spark: SparkSession, data_dir: str, hops: int = 4) -> DataFrame:
    """Estimate the number of machines reachable within ``hops`` hops of each vertex."""
    return reach.estimate_reach_sizes(
        *_load_observed_graph(DataFolder(spark, data_dir)), hops
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weakly connected components and count the valuable machines and walkers in each."""
    data = DataFolder(spark, data_dir)
    vertices = build_graph(data.vertices("observed"), data.edges("observed"))
    weights = mark_starts(vertices, data.table("walk_starts")).selectExpr(
        "id", "IF(valuable, 1, 0) AS valuable_vertices", "walkers"
    )
    return components.weak_components(weights, data.edges("observed"))


def cycle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components, within which a walker can cycle."""
    return components.strongly_connected_components(
        *_load_observed_graph(DataFolder(spark, data_dir))
    )


def walk_rank(
    spark: SparkSession, data_dir: str, restart: float = 0.15, tolerance: float = 0.01
) -> DataFrame:
    """Rank machines by their stationary visit probability under a random walk with restart."""
    data = DataFolder(spark, data_dir)
    nodes = data.table("observed_nodes")
    edges = data.edges("observed")
    return ranking.compute_visit_shares(nodes, edges, restart, tolerance)


def expected_outcomes(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = SHORT_WALK_STEPS,
) -> DataFrame:
    """Compute one walker's expected visits, successes and failure probability per start vertex."""
    graph_tables = _load_matching_inputs(DataFolder(spark, data_dir))
    return expectations.expected_outcomes(*graph_tables, threshold, max_steps)


def outcome_rate_estimate(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = SHORT_WALK_STEPS,
) -> DataFrame:
    """Compute a random walker's failure probability and expected successes without sampling."""
    graph_tables = _load_matching_inputs(DataFolder(spark, data_dir))
    return expectations.compute_outcome_rates(*graph_tables, threshold, max_steps)
