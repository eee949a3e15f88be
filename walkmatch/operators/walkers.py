"""Per-walker analysis of the visit log: paths, stop reasons, outcome counts and hop latency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.operators.ordering import as_of_join, add_running_aggregates
from walkmatch.operators.visits import (
    WALKER_KEY,
    classify_visits,
    deduplicate_events,
    get_first_events,
)
from walkmatch.runtime.joins import add_exists_flag, lookup

HOP_TIMEOUT = timedelta(minutes=10)


def build_walker_paths(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Build each walker's ``path`` in step order and count missing steps, revisits and invalid hops."""
    steps = get_first_events(log, [*WALKER_KEY, "step"], ["id"])
    next_steps = steps.selectExpr(*WALKER_KEY, "step - 1L AS step", "id AS next_id")
    edge_pairs = edges.selectExpr("src AS id", "dst AS next_id")
    hops = add_exists_flag(
        steps.join(next_steps, [*WALKER_KEY, "step"], "left"), edge_pairs, "possible"
    )
    paths = hops.groupBy(*WALKER_KEY).agg(
        F.expr("sort_array(collect_list(struct(step, id))).id AS path"),
        F.expr("max(step) AS last_step"),
        F.expr("greatest(max(step) + 1L, 0) - count_if(step >= 0) AS lost_steps"),
        F.expr("count_if(next_id IS NOT NULL AND NOT possible) AS bad_hops"),
    )
    revisits_expr = (
        "CAST(size(path) - size(array_distinct(path)) AS BIGINT) AS revisits"
    )
    return paths.selectExpr(
        *WALKER_KEY, "path", "last_step", "lost_steps", revisits_expr, "bad_hops"
    )


def compute_step_profile(
    log: DataFrame, claimed: DataFrame, confirmed: DataFrame, edges: DataFrame
) -> DataFrame:
    """Count the walkers ending at each step by reason, and compute the fraction surviving past it.

    A walker's final event is the one with the highest step, with ties broken by lowest ``event_id``.
    See ``classify_visits`` for ``claimed`` and ``confirmed``.
    """
    final_expr = F.expr(
        "max_by(struct(step, id, next_id, match_id), struct(step, ~event_id)) AS final"
    )
    final_events = classify_visits(
        log.groupBy(*WALKER_KEY).agg(final_expr).select("final.*"), claimed, confirmed
    )
    final_events = add_exists_flag(
        final_events, edges.selectExpr("src AS id"), "has_exit"
    )
    counts = final_events.groupBy("step").agg(
        F.expr("count_if(halt) AS failed"),
        F.expr("count_if(NOT halt AND NOT has_exit) AS stuck"),
        F.expr("count_if(NOT halt AND has_exit AND next_id IS NULL) AS finished"),
        F.expr("count_if(NOT halt AND has_exit AND next_id IS NOT NULL) AS lost"),
        F.expr("count(1) AS ended"),
    )
    sum_ended = ("sum", "ended")
    return add_running_aggregates(
        counts, ["step"], before={"earlier": sum_ended}, after={"later": sum_ended}
    ).selectExpr(
        *counts.columns[:-1], "later / (earlier + ended + later) AS surviving_share"
    )


def count_walker_outcomes(log: DataFrame) -> DataFrame:
    """Count each walker's visits and successes up to its first failure.

    Later steps count only as ``void_steps``. ``log`` must hold classified events with an ``outcome``.
    """
    steps = get_first_events(log, [*WALKER_KEY, "step"], ["id", "outcome"])
    failures = steps.where("outcome = 'failure'").groupBy(*WALKER_KEY)
    with_failed_step = lookup(
        steps, failures.agg(F.expr("min(step) AS failed_step")), WALKER_KEY
    )
    return (
        with_failed_step.selectExpr("*", "(step > failed_step) IS TRUE AS void")
        .groupBy(*WALKER_KEY)
        .agg(
            F.expr("count_if(NOT void) AS visits"),
            F.expr("count_if(NOT void AND outcome = 'success') AS successes"),
            F.expr("min(failed_step) AS failed_step"),
            F.expr("count_if(void) AS void_steps"),
            F.expr("max_by(id, step) FILTER (WHERE NOT void) AS last_id"),
        )
    )


def match_hops_to_arrivals(
    log: DataFrame, timeout: timedelta = HOP_TIMEOUT
) -> DataFrame:
    """Join each departure to the walker's first arrival at ``next_id`` within ``timeout``.

    Returns one row per departure with ``event_id, id, next_id``, plus ``arrival_event_id`` and
    ``hop_micros``, which are null if no arrival matches within the timeout.
    """
    timestamped = log.where("visited_at IS NOT NULL")
    events = deduplicate_events(
        timestamped, *WALKER_KEY, "step", "id", "next_id", "visited_at"
    )
    departures = events.where("next_id IS NOT NULL").withColumn(
        "step", F.expr("step + 1L")
    )
    arrivals = events.selectExpr(
        *WALKER_KEY, "step", "id AS next_id", "visited_at", "event_id"
    )
    join_keys = [*WALKER_KEY, "step", "next_id"]
    joined = as_of_join(
        departures, arrivals, join_keys, "visited_at", "arrival", forward=True
    )
    latency_expr = "unix_micros(arrival.visited_at) - unix_micros(visited_at)"
    within_timeout = f"{latency_expr} <= {timeout // timedelta(microseconds=1)}"
    return joined.selectExpr(
        "event_id",
        "id",
        "next_id",
        f"IF({within_timeout}, arrival.event_id, NULL) AS arrival_event_id",
        f"IF({within_timeout}, {latency_expr}, NULL) AS hop_micros",
    )
