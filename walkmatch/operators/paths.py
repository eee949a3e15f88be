"""Multi-source shortest paths.

Every reached id has a *label*: its distance and the origin of its nearest seed. Labels flagged
``fresh`` form the search frontier: their outgoing edges have not been relaxed yet.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.operators.propagation import Links, open_links
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import Counted, Stored, store

_HOPS_PER_ROUND = 4

# A search that exceeds this many rounds is traversing long chains, so start adding shortcut edges.
_ROUNDS_BEFORE_SHORTCUTS = 2

# Shortcuts are built only through vertices with at most this out-degree.
_MAX_CHAIN_FAN_OUT = 3
_DOUBLINGS_PER_ROUND = 2

# Relative tolerance for comparing sums of doubles. Shortcuts sum the same path in a different
# order, and propagating each rounding-only improvement would take one round per hop of a chain.
_FLOAT_TOLERANCE = 1e-13


class SearchLimitExceeded(Exception):
    """Raised when a search reaches more ids than the caller's limit."""


def _select_min_labels(labels: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Select the minimum label per id. A ``fresh`` one must improve by over a relative ``tolerance``."""
    label = "struct(distance, origin, fresh)"
    sort_key = f"struct(distance * IF(fresh, 1D + {tolerance}D, 1D), origin, fresh)"
    min_label = f"min_by({label}, {sort_key})" if tolerance else f"min({label})"
    return (
        labels.groupBy("id")
        .agg(F.expr(f"{min_label} AS label"))
        .select("id", "label.*")
    )


def _relax_edges(labels: DataFrame, links: Links) -> DataFrame:
    """Return the existing labels, no longer fresh, plus candidates one hop beyond the frontier."""
    return (
        links.leaving(labels, "left", active="fresh")
        .selectExpr(
            """stack(2, id, distance, origin, false, dst, distance + weight, origin, true)
               AS (id, distance, origin, fresh)"""
        )
        .where("id IS NOT NULL")
    )


def _run_search_round(labels: Stored, links: Counted, tolerance: float) -> Stored:
    """Expand the frontier by several hops, merging in the other labels only once at the end."""
    with open_links(links) as prepared_links:
        candidates = _relax_edges(labels.frame.where("fresh"), prepared_links)
        for _ in range(_HOPS_PER_ROUND - 1):
            candidates = _relax_edges(
                _select_min_labels(candidates, tolerance), prepared_links
            )
        all_labels = candidates.unionByName(labels.frame.where("NOT fresh"))
        return _store_labels(_select_min_labels(all_labels, tolerance))


def _store_labels(labels: DataFrame) -> Stored:
    return store(
        labels,
        fresh="count_if(fresh)",
        distance="min(IF(fresh, distance, NULL))",
        origin="min(IF(fresh, struct(distance, origin), NULL)).origin",
    )


def _prune_links(links: DataFrame, labels: Stored) -> DataFrame:
    """Keep the edges over which the minimum frontier label could still improve the target's label."""
    target_labels = labels.frame.selectExpr("id AS dst", "distance", "origin")
    lower_bound = F.lit(labels.metrics["distance"]) + F.col("weight")
    can_improve = (
        F.col("distance").isNull()
        | (F.col("distance") > lower_bound)
        | (
            (F.col("distance") == lower_bound)
            & (F.col("origin") > labels.metrics["origin"])
        )
    )
    joined = lookup(links, Counted(target_labels, labels.rows), "dst")
    return joined.where(can_improve).select(links.columns)


def _filter_chain_links(links: DataFrame) -> DataFrame:
    """Deduplicate edges by minimum weight and keep those whose source has a low out-degree."""
    deduplicated = links.groupBy("src", "dst").agg(F.expr("min(weight) AS weight"))
    out_degrees = deduplicated.groupBy("src").agg(F.expr("count(weight) AS fan_out"))
    return lookup(
        deduplicated,
        out_degrees.where(f"fan_out <= {_MAX_CHAIN_FAN_OUT}"),
        "src",
        "semi",
    )


def _double_shortcuts(shortcuts: DataFrame, links: DataFrame) -> DataFrame:
    """Self-join ``shortcuts`` to double their length, excluding pairs already in ``links``.

    Only sources with a low fan-out are kept. Each shortcut represents a real path, so it reduces
    the hops needed to cross a chain without changing any distance. Elsewhere the search follows
    the original edges.
    """
    next_hops = shortcuts.selectExpr("src AS dst", "dst AS far", "weight AS further")
    doubled = shortcuts.join(next_hops, "dst").selectExpr(
        "src", "far AS dst", "weight + further AS weight"
    )
    new_shortcuts = doubled.where("src != dst").join(links, ["src", "dst"], "anti")
    deduplicated = (
        new_shortcuts.repartition("src")
        .groupBy("src", "dst")
        .agg(F.expr("min(weight) AS weight"))
    )
    with_fan_out = deduplicated.selectExpr(
        "*", "count(1) OVER (PARTITION BY src) AS fan_out"
    )
    return with_fan_out.where(f"fan_out <= {_MAX_CHAIN_FAN_OUT}").drop("fan_out")


def _add_shortcuts(
    links: DataFrame, shortcuts: Stored | None
) -> tuple[DataFrame, Stored]:
    """Return ``links`` extended with further doublings of ``shortcuts``, and the last doubling."""
    for _ in range(_DOUBLINGS_PER_ROUND):
        if shortcuts is None or shortcuts.rows:
            shortcuts = store(
                _double_shortcuts(
                    shortcuts.frame if shortcuts else _filter_chain_links(links), links
                )
            )
            links = links.unionByName(shortcuts.frame)
    return links, shortcuts


def shortest_paths(
    links: Counted, seeds: DataFrame, max_ids: int | None = None
) -> DataFrame:
    """Compute the shortest ``distance`` to every ``id`` reachable from a seed, with no hop limit.

    Edges that can no longer improve a label are pruned after each round, so later hops scan little
    data. The remaining edges mostly form long chains, which are traversed using shortcuts that
    repeatedly double in length. The same algorithm is used for every graph size.

    Args:
        links: ``src, dst, weight``, with non-negative weights. Duplicate pairs affect only runtime.
        seeds: ``id, distance, origin``, one row per id. Each result row has the ``origin`` of its
            nearest seed, with ties broken by the lowest origin.
        max_ids: raise :class:`SearchLimitExceeded` if an unfinished search exceeds this many ids.
    """
    labels = _store_labels(
        seeds.selectExpr("id", "distance", "origin", "true AS fresh")
    )
    tolerance = (
        _FLOAT_TOLERANCE if dict(labels.frame.dtypes)["distance"] == "double" else 0.0
    )
    remaining_links = links
    shortcuts = None
    num_rounds = 0
    while labels.metrics["fresh"] and remaining_links.rows:
        stale_tables = [labels, remaining_links] if num_rounds else [labels]
        labels = _run_search_round(labels, remaining_links, tolerance)
        num_rounds = num_rounds + 1
        if labels.metrics["fresh"]:
            if max_ids is not None and labels.rows > max_ids:
                raise SearchLimitExceeded(f"the seeds reach more than {max_ids} ids")
            candidate_links = remaining_links.frame
            if num_rounds > _ROUNDS_BEFORE_SHORTCUTS:
                candidate_links, shortcuts = _add_shortcuts(candidate_links, shortcuts)
            remaining_links = store(_prune_links(candidate_links, labels))
        for table in stale_tables:
            table.release()
    return labels.frame.drop("fresh")
