"""Operators to classify, count and replay visits.

Inputs named ``log`` contain raw events: an ``event_id`` may be delivered more than once, and a
walker's step may be logged again under a new ``event_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.records import outcome_sql, record_sql
from walkmatch.functions.similarity import double_sql, score_sql
from walkmatch.runtime.joins import add_exists_flag, lookup, sparse_lookup
from walkmatch.settings import DEFAULT_THRESHOLD

WALKER_KEY = ("run_id", "walker_id")

OUTCOME_COUNTS = (
    "count_if(outcome = 'success') AS successes",
    "count_if(outcome = 'failure') AS failures",
)


def deduplicate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Select distinct ``event_id`` and ``columns``. Redelivered rows are exact duplicates."""
    return log.select("event_id", *columns).distinct()


def get_first_events(
    log: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and return ``columns`` from the event with the lowest ``event_id``."""
    return log.groupBy(*keys).agg(
        *[F.expr(f"min_by({c}, event_id) AS {c}") for c in columns]
    )


def mark_membership(vertices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add the watchlist flags ``member`` (exact record match) and ``id_listed`` (id match)."""
    record_expr = f"{record_sql()} AS record"
    flagged = add_exists_flag(
        vertices.selectExpr("*", record_expr),
        watchlist.selectExpr(record_expr),
        "member",
    )
    flagged = add_exists_flag(flagged, watchlist.select("id"), "id_listed")
    return flagged.select(*vertices.columns, "id_listed", "member")


def filter_watchlisted_vertices(vertices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return the vertices that exactly match a watchlist record."""
    record_expr = f"{record_sql()} AS record"
    entries = watchlist.selectExpr(record_expr).distinct()
    return (
        vertices.selectExpr("*", record_expr)
        .join(entries, "record", "semi")
        .drop("record")
    )


def classify_visits(
    visits: DataFrame, claimed: DataFrame, confirmed: DataFrame
) -> DataFrame:
    """Add an ``outcome`` based on each visit's ``id`` and ``match_id``; a failure sets ``halt``.

    Args:
        claimed: the observed vertices that are flagged as valuable, one row per ``id``.
        confirmed: the baseline vertices that are confirmed as valuable, one row per ``id``.
    """
    flagged = lookup(visits, claimed.selectExpr("id", "true AS _claimed"), "id")
    matches = confirmed.selectExpr("id AS match_id", "true AS _confirmed")
    outcome_expr = outcome_sql("match_id", "_claimed", "_confirmed")
    return sparse_lookup(flagged, matches, "match_id").selectExpr(
        *visits.columns,
        f"{outcome_expr} AS outcome",
        f"{outcome_expr} = 'failure' AS halt",
    )


def outcome_counts(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``successes`` and ``failures`` in classified visits. Without ``by``, return one row."""
    return visits.groupBy(*by).agg(*map(F.expr, OUTCOME_COUNTS))


def rescore_claims(
    claims: DataFrame,
    observed: DataFrame,
    baseline: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add a recomputed ``score`` and a ``supported`` flag to each claimed ``id, match_id`` pair."""
    enriched = lookup(claims, observed.selectExpr("id", "stored_value AS _seen"), "id")
    baseline_values = baseline.selectExpr("id AS match_id", "stored_value AS _known")
    scored = lookup(enriched, baseline_values, "match_id").selectExpr(
        *claims.columns, f"{score_sql('_seen', '_known')} AS score"
    )
    return scored.selectExpr(
        "*", f"(score > {double_sql(threshold)}) IS TRUE AS supported"
    )


def mark_starts(vertices: DataFrame, starts: DataFrame) -> DataFrame:
    """Add the number of ``walkers`` starting at each vertex, and set ``active`` if there are any."""
    counts = starts.groupBy("id").agg(F.expr("count(1) AS walkers"))
    return vertices.join(counts, "id", "left").selectExpr(
        *vertices.columns,
        "coalesce(walkers, 0) AS walkers",
        "walkers IS NOT NULL AS active",
    )


def advance_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each row along the edge from ``id`` to ``next_id`` and increment ``step``.

    The previous vertex is kept as ``source_id``. Rows without a matching edge are dropped.
    """
    edge_pairs = edges.selectExpr("src AS id", "dst AS next_id").distinct()
    other_columns = [
        column for column in frontier.columns if column not in ("step", "id", "next_id")
    ]
    return lookup(frontier, edge_pairs, ["id", "next_id"], "semi").selectExpr(
        *other_columns, "step + 1 AS step", "next_id AS id", "id AS source_id"
    )


def merge_frontier(arrivals: DataFrame, **distinct_counts: str) -> DataFrame:
    """Count distinct walkers per ``run_id, step, id``. Each ``alias=column`` adds a distinct count."""
    counts = [
        F.expr(f"count(DISTINCT {c}) AS {name}") for name, c in distinct_counts.items()
    ]
    walker_count = F.expr("count(DISTINCT walker_id) AS walkers")
    return arrivals.groupBy("run_id", "step", "id").agg(walker_count, *counts)


def summarize_visited_vertices(visits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the distinct step count, latest hop number and latest next hop for each id.

    ``visits`` is walk output or a log with ``step, id, next_id``. In a log, the event with the
    lowest ``event_id`` determines a step's next hop. ``by`` lists the columns that identify a run.
    ``forwarded`` is false for a vertex where walks only ever ended. If ``visits`` has an ``outcome``
    column, the result also includes ``successes`` and ``failures`` per id.
    """
    order_column = "event_id" if "event_id" in visits.columns else "step"
    has_outcome = "outcome" in visits.columns
    value_columns = ["next_id", "outcome"] if has_outcome else ["next_id"]
    per_step = visits.groupBy(*by, "id", "step").agg(
        *[
            F.expr(f"min_by({name}, {order_column}) AS {name}")
            for name in value_columns
        ],
        F.expr("step = 0 OR count(next_id) > 0 AS forwarded"),
    )
    return per_step.groupBy(*by, "id").agg(
        F.expr("count(1) AS visits"),
        *map(F.expr, OUTCOME_COUNTS if has_outcome else ()),
        F.expr("max(step) + 1 AS hop"),
        F.expr("max_by(next_id, step) AS next_id"),
        F.expr("max(forwarded) AS forwarded"),
    )
