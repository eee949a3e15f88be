"""Greedy decoy placement to intercept as many walkers as possible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.operators.visits import WALKER_KEY, classify_visits, get_first_events
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import Counted, Stored, scratch_scope, store

PLACEMENT_SCHEMA = "pick int, id bigint, newly_caught bigint, caught_share double"


def find_interceptions(
    visit_log: DataFrame, observed: DataFrame, confirmed: DataFrame
) -> tuple[DataFrame, int]:
    """Find the non-valuable ids each walker visited before its first success.

    Returns the (id, walker) pairs and the number of successful walkers. ``observed`` contains all
    observed vertices, and ``confirmed`` contains the valuable baseline vertices.
    """
    steps = store(
        get_first_events(visit_log, [*WALKER_KEY, "step"], ["id", "match_id"])
    ).frame
    classified = classify_visits(steps, observed.where("valuable"), confirmed)
    successes = classified.where("outcome = 'success'").groupBy(*WALKER_KEY)
    first_successes = store(successes.agg(F.expr("min(step) AS goal")))
    prior_visits = (
        lookup(steps, first_successes, WALKER_KEY, "inner")
        .where("step < goal")
        .select("id", *WALKER_KEY)
    )
    non_valuable_ids = observed.where("NOT valuable").select("id")
    return (
        lookup(prior_visits.distinct(), non_valuable_ids, "id", "semi"),
        first_successes.rows,
    )


def _aggregate_gains(gain_deltas: DataFrame) -> Stored:
    totals = (
        gain_deltas.groupBy("id").agg(F.expr("sum(gain) AS gain")).where("gain > 0")
    )
    return store(totals, best="min_by(struct(id, gain), (-gain, id))")


def place_decoys(interceptions: DataFrame, num_walkers: int, budget: int) -> DataFrame:
    """Greedily select up to ``budget`` ids, each intercepting the most walkers not yet covered.

    Ties are broken by the lowest id. Greedy maximum coverage achieves at least 63% of the optimum.
    Each selection only subtracts its newly covered walkers from the marginal gains, so
    ``interceptions`` is never rewritten.
    """
    placements = []
    covered = Counted(interceptions.select(*WALKER_KEY).limit(0), 0)
    with scratch_scope():
        interceptions = store(interceptions.sortWithinPartitions("id")).frame
        gains = _aggregate_gains(interceptions.selectExpr("id", "1L AS gain"))
        while gains.rows and len(placements) < budget:
            best_id, gain = gains.metrics["best"]
            placements.append(
                (
                    len(placements) + 1,
                    best_id,
                    gain,
                    (covered.rows + gain) / num_walkers,
                )
            )
            intercepted = interceptions.where(F.col("id") == best_id).select(
                *WALKER_KEY
            )
            newly_covered = Counted(
                lookup(intercepted, covered, WALKER_KEY, "anti"), gain
            )
            gain_deltas = lookup(
                interceptions, newly_covered, WALKER_KEY, "semi"
            ).selectExpr("id", "-1L AS gain")
            gains = _aggregate_gains(gains.frame.unionByName(gain_deltas))
            selected = interceptions.where(
                F.col("id").isin([placement[1] for placement in placements])
            )
            covered = Counted(
                selected.select(*WALKER_KEY).distinct(), covered.rows + gain
            )
    rows = F.array(*[F.struct(*map(F.lit, placement)) for placement in placements])
    return interceptions.sparkSession.range(1).select(
        F.inline(rows.cast(f"array<struct<{PLACEMENT_SCHEMA}>>"))
    )
