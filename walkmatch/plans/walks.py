"""Sampling and random walk jobs over the observed graph."""

from pyspark.sql import Column, DataFrame, SparkSession

from walkmatch.functions.draws import draw_sql
from walkmatch.operators import walks
from walkmatch.operators.sampling import Adjacency, VertexIndex, sample_neighbor
from walkmatch.operators.terrain import Hazards, Terrain
from walkmatch.operators.visits import mark_starts
from walkmatch.operators.walks import MergingWalk
from walkmatch.runtime.scratch import Counted
from walkmatch.runtime.session import run_concurrently
from walkmatch.settings import DEFAULT_SEED, SHORT_WALK_STEPS, DEFAULT_VISIT_MULTIPLE
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.tables import DataFolder


def _load_observed_edges(data: DataFolder) -> DataFrame:
    return data.edges("observed", keep=["seq"])


def _load_walk_inputs(data: DataFolder, *columns: str) -> tuple[Terrain, Counted]:
    """Prepare the observed graph for walks, and load ``id`` and ``columns`` of the walk starts."""
    walk_graph, starts = run_concurrently(
        data.spark,
        lambda: Terrain.build(_load_observed_edges(data)),
        lambda: Counted.of(data.table("walk_starts").select("id", *columns)),
    )
    return walk_graph, starts


def start_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the vertices of the observed graph where walkers start."""
    data = DataFolder(spark, data_dir)
    return mark_starts(data.ids("observed"), data.table("walk_starts"))


def vertex_sample(
    spark: SparkSession,
    data_dir: str,
    count: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample observed vertices uniformly with replacement; ``count`` defaults to their number."""
    index = VertexIndex.build(DataFolder(spark, data_dir).table("observed_nodes"))
    return index.sample(index.ids.rows if count is None else count, seed).frame.drop(
        "size"
    )


def neighbor_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each walker's first hop: a random out-neighbor, or its start vertex if a sink."""
    data = DataFolder(spark, data_dir)
    walkers, adjacency = run_concurrently(
        spark,
        lambda: Counted.of(data.table("walk_starts").where("id IS NOT NULL")),
        lambda: Adjacency.build(_load_observed_edges(data)),
    )
    return sample_neighbor(
        walkers, adjacency, draw_sql(seed, "entry", "walker_id", "id")
    )


def random_walk(
    spark: SparkSession,
    data_dir: str,
    max_steps: int = SHORT_WALK_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run bounded-length merging random walks from all start vertices, and return every visit."""
    walk_graph, starts = _load_walk_inputs(DataFolder(spark, data_dir))
    return MergingWalk(walk_graph, seed=seed).visits(starts, max_steps).frame


def walk_until(
    spark: SparkSession,
    data_dir: str,
    condition: str | Column = "valuable",
    max_steps: int = SHORT_WALK_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run merging random walks that stop at the first vertex that satisfies ``condition``."""
    data = DataFolder(spark, data_dir)
    (walk_graph, starts), stop_conditions = run_concurrently(
        spark,
        lambda: _load_walk_inputs(data),
        lambda: Hazards.where(data.vertices("observed"), condition),
    )
    return (
        MergingWalk(walk_graph, stop_conditions, seed).visits(starts, max_steps).frame
    )


def walk_random_stop(
    spark: SparkSession,
    data_dir: str,
    stop_probability: float = 0.25,
    visit_multiple: int = DEFAULT_VISIT_MULTIPLE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run merging random walks in which a walker stops at each visit with ``stop_probability``."""
    data = DataFolder(spark, data_dir)
    (walk_graph, starts), vertex_count = run_concurrently(
        spark, lambda: _load_walk_inputs(data), data.vertices("observed").count
    )
    walk = MergingWalk(walk_graph, seed=seed, stop_probability=stop_probability)
    return walk.visits(starts, visit_multiple * vertex_count).frame


def independent_walks(
    spark: SparkSession,
    data_dir: str,
    max_hops: int = SHORT_WALK_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run an independent random walk for each walker, without merging walkers that meet."""
    walk_graph, starts = _load_walk_inputs(DataFolder(spark, data_dir), "walker_id")
    return walks.independent_walks(walk_graph, starts, max_hops, seed)


def walk_subgraph(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_steps: int = SHORT_WALK_STEPS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Extract the subgraph induced by the vertices that random walks visit.

    Writes the ``vertices`` and ``edges`` tables, and returns the edges.
    """
    visits = random_walk(spark, data_dir, max_steps, seed)
    edges = walks.sampled_edges(visits, DataFolder(spark, data_dir).edges("observed"))
    tables = {"vertices": visits.select("id").distinct(), "edges": edges}
    return OutputFolder(spark, output).write_all(tables)["edges"]
