"""Walk the observed graph and validate its ``valuable`` flags against the baseline.

When a walker visits a machine flagged as valuable, it samples one baseline machine with a similar
value. If that match is also valuable, the visit is a success. Otherwise the flagged machine is a
decoy: the visit is a failure and terminates the walk.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.draws import draw_sql
from walkmatch.operators.matching import explode_thresholds_sql, index_matches
from walkmatch.operators.sampling import VertexIndex, sample_neighbor
from walkmatch.operators.terrain import Hazards, Terrain
from walkmatch.operators.walks import MergingWalk
from walkmatch.runtime.scratch import Counted, store
from walkmatch.runtime.session import run_concurrently
from walkmatch.settings import RunSettings


def build_match_hazards(
    baseline: DataFrame,
    observed: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
) -> Hazards:
    """Build hazards that sample a match on each visit to an ``observed`` vertex and halt on failure.

    Each start row of a walk using these hazards must have a ``threshold`` from ``thresholds``.
    """
    claims = observed.select(*by, "id", "stored_value", "valuable")
    counts, ranked = index_matches(claims, baseline, thresholds, by)
    return Hazards(counts, (*by, "threshold"), ranked)


def _initialize_walkers(
    observed: DataFrame, edges: DataFrame, settings: RunSettings, by: Sequence[str]
) -> tuple[Terrain, Counted]:
    """Return the observed graph and start rows with ``id``, ``max_steps`` and the lowest ``walker``.

    Each walker samples a random vertex and takes one entry hop from it.
    """
    terrain, index = run_concurrently(
        observed.sparkSession,
        lambda: Terrain.build(edges, by),
        lambda: VertexIndex.build(observed, by),
    )
    sampled_vertices = index.sample(settings.walkers, settings.seed)
    entry_draw = draw_sql(settings.seed, "entry", "walker", "id")
    starts = sample_neighbor(
        sampled_vertices, terrain.adjacency, entry_draw
    ).selectExpr(
        *by, "walker", "next_id AS id", f"{settings.visit_multiple} * size AS max_steps"
    )
    unique_starts = starts.groupBy(*by, "id", "max_steps").agg(
        F.expr("min(walker) AS walker")
    )
    if by:
        # Small independent graphs are mostly simulated within tasks, which need no hop table.
        return terrain, store(unique_starts)
    stored, _ = run_concurrently(
        observed.sparkSession, lambda: store(unique_starts), lambda: terrain.hops
    )
    return terrain, stored


def _prepare_runs(
    baseline: DataFrame,
    observed: DataFrame,
    edges: DataFrame,
    thresholds: Sequence[float],
    walker_counts: Sequence[int],
    settings: RunSettings,
    by: Sequence[str] = (),
) -> tuple[MergingWalk, Counted]:
    """Build a shared walk and start rows for every ``threshold`` and ``walkers`` combination.

    Only valuable vertices are matched, since no others can produce a success or a failure.
    """
    hazards, (terrain, starts) = run_concurrently(
        observed.sparkSession,
        lambda: build_match_hazards(
            baseline, observed.where("valuable"), thresholds, by
        ),
        lambda: _initialize_walkers(
            observed, edges, replace(settings, walkers=max(walker_counts)), by
        ),
    )
    walker_counts_expr = (
        f"explode(array({', '.join(str(int(n)) for n in walker_counts)})) AS walkers"
    )
    run_starts = (
        starts.frame.selectExpr("*", walker_counts_expr)
        .where("walker < walkers")
        .selectExpr("*", explode_thresholds_sql(thresholds))
        .drop("walker", "tolerance")
    )
    max_rows = starts.rows * len(thresholds) * len(walker_counts)
    return MergingWalk(terrain, hazards, settings.seed), Counted(run_starts, max_rows)


def walk_and_match(
    baseline: DataFrame,
    observed: DataFrame,
    edges: DataFrame,
    settings: RunSettings = RunSettings(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``successes`` and ``failures`` for one run over the observed graph against the baseline.

    With ``by``, each group is a separate pair of snapshots with its own walkers and step limit.
    """
    param_grid = [settings.threshold], [settings.walkers]
    walk, starts = _prepare_runs(baseline, observed, edges, *param_grid, settings, by)
    return walk.outcome_counts(starts, by)


def get_run_visits(
    baseline: DataFrame,
    observed: DataFrame,
    edges: DataFrame,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Return ``step, id, next_id, stop_reason`` for every visit in a :func:`walk_and_match` run.

    Each row also has an ``outcome`` of ``success``, ``failure`` or null.
    """
    param_grid = [settings.threshold], [settings.walkers]
    walk, starts = _prepare_runs(baseline, observed, edges, *param_grid, settings)
    outcome_expr = "IF(outcome IN ('success', 'failure'), outcome, NULL) AS outcome"
    return walk.visits(starts).frame.selectExpr(
        "step", "id", "next_id", "stop_reason", outcome_expr
    )


def sweep_settings(
    baseline: DataFrame,
    observed: DataFrame,
    edges: DataFrame,
    thresholds: Sequence[float],
    walker_counts: Sequence[int],
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Return one run summary row for each combination of threshold and walker count.

    All runs share the same indexes and joins. ``settings`` supplies the seed and the visit
    multiple.
    """
    walk, starts = _prepare_runs(
        baseline, observed, edges, thresholds, walker_counts, settings
    )
    return walk.summary(starts, ["threshold", "walkers"])
