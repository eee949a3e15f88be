"""Expected outcomes of random walks, computed exactly from the graph instead of by sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.operators.graph import build_graph, count_parallel_edges, reverse_edges
from walkmatch.operators.matching import reconcile
from walkmatch.operators.propagation import open_links
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import (
    Counted,
    Stored,
    store,
    store_and_release_intermediates,
)
from walkmatch.settings import SHORT_WALK_STEPS, DEFAULT_THRESHOLD

_STEPS_PER_CHECKPOINT = 10
_MEASURES = ("visits", "successes", "failures")


def _compute_visit_expectations(
    observed: DataFrame, edges: DataFrame, baseline: DataFrame, threshold: float
) -> DataFrame:
    """Compute the expected outcomes and survival probability of a single visit to each id."""
    reconciled = reconcile(observed, baseline, threshold).where("n_matches > 0")
    vertices = build_graph(observed.select("id"), edges)
    return vertices.join(reconciled, "id", "left").selectExpr(
        "id",
        "implicit",
        "out_degree",
        "1D AS visits",
        "coalesce(n_valuable / n_matches, 0D) AS successes",
        "coalesce(failure_chance, 0D) AS failures",
        "coalesce(n_valuable / n_matches, 1D) AS survives",
    )


def _compute_walk_expectations(
    per_visit: Counted, edges: DataFrame, max_steps: int
) -> Stored:
    """Compute the expected totals of a walk from each id by backward induction over its steps."""
    sources = Counted(per_visit.frame.withColumnRenamed("id", "src"), per_visit.rows)
    traversable = lookup(count_parallel_edges(edges), sources, "src").where(
        "survives > 0"
    )
    transitions = store(
        reverse_edges(
            traversable.selectExpr("src", "dst", "survives * edges / out_degree AS p")
        )
    )
    expectations = immediate = per_visit.frame.select("id", *_MEASURES)
    message_fields = [
        "dst AS id",
        *[f"p * {measure} AS {measure}" for measure in _MEASURES],
    ]
    sums = [F.expr(f"sum({measure}) AS {measure}") for measure in _MEASURES]
    with open_links(transitions) as reverse_links:
        for step in range(max_steps):
            if step and step % _STEPS_PER_CHECKPOINT == 0:
                expectations = store(expectations).frame
            messages = reverse_links.leaving(expectations).selectExpr(*message_fields)
            expectations = messages.union(immediate).groupBy("id").agg(*sums)
        return store(expectations)


def expected_outcomes(
    observed: DataFrame,
    edges: DataFrame,
    baseline: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = SHORT_WALK_STEPS,
) -> DataFrame:
    """Return a single walker's expected visits, successes and failure probability per start id."""
    per_visit = store_and_release_intermediates(
        lambda: _compute_visit_expectations(observed, edges, baseline, threshold)
    )
    return _compute_walk_expectations(per_visit, edges, max_steps).frame.selectExpr(
        "id",
        "visits AS expected_visits",
        "successes AS expected_successes",
        "least(failures, 1D) AS failure_chance",
    )


def compute_outcome_rates(
    observed: DataFrame,
    edges: DataFrame,
    baseline: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    max_steps: int = SHORT_WALK_STEPS,
) -> DataFrame:
    """Return one row of exact means for a walker that makes an entry hop from a random vertex."""
    per_visit = store_and_release_intermediates(
        lambda: _compute_visit_expectations(observed, edges, baseline, threshold)
    )
    sources = per_visit.frame.where("NOT implicit").selectExpr(
        "id AS src", "out_degree"
    )
    entry_edges = lookup(edges, Counted(sources, per_visit.rows), "src", "inner")
    entries = entry_edges.selectExpr("dst AS id", "1 / out_degree AS weight").union(
        sources.where("out_degree = 0").selectExpr("src", "1D")
    )
    start_weights = entries.groupBy("id").agg(F.expr("sum(weight) AS weight"))
    return start_weights.join(
        _compute_walk_expectations(per_visit, edges, max_steps).for_join(), "id"
    ).selectExpr(
        "sum(weight * failures) / sum(weight) AS failure_rate",
        "sum(weight * successes) / sum(weight) AS mean_successes",
        "sum(weight * visits) / sum(weight) AS mean_visits",
    )
