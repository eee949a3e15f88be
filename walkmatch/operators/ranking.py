"""Stationary visit probabilities for a random walk with restart (personalized PageRank).

Visit shares are proportional to the expected visits between restarts, accumulated hop by hop in
``visits``. Each id also tracks ``newest``, the latest term of that sum, and ``aged``, a weighted sum
in which the term for hop j has weight j + 1. Together they bound the truncation error.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.similarity import double_sql
from walkmatch.operators.graph import build_graph, count_parallel_edges
from walkmatch.operators.propagation import Links, open_links
from walkmatch.runtime import limits
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import Counted, Stored, store

_HOPS_PER_CHECK = 10
_HOPS_PER_ROUND = 5

# Use a shuffle hash join for up to this many ids per partition to avoid sorting the edges.
_MAX_HASH_JOIN_IDS = 1_500_000


def _run_propagation_round(
    state: DataFrame, links: Links, hops: range, join_hint: str
) -> DataFrame:
    """Add the terms for ``hops`` to the running sums.

    Only the latest term, a single number, is propagated along the edges. The running sums are
    joined to the shuffle output of every hop at the end.
    """
    keys = [column for column in state.columns if column in ("id", "state_salt")]
    term = state.select(*keys, "newest").hint(join_hint)
    for hop in hops:
        messages = links.leaving(term).selectExpr(
            "dst AS id", "newest * share AS newest"
        )
        keyed_messages = links.salted(messages) if "state_salt" in keys else messages
        term = (
            keyed_messages.groupBy(*keys)
            .agg(F.expr("sum(newest) AS newest"))
            .hint(join_hint)
        )
        state = state.join(term.withColumnRenamed("newest", f"term{hop}"), keys, "left")
    term_exprs = {hop: f"coalesce(term{hop}, 0D)" for hop in hops}
    return state.selectExpr(
        *keys,
        f"visits + {' + '.join(term_exprs.values())} AS visits",
        f"aged + {' + '.join(f'{hop + 1} * {term_exprs[hop]}' for hop in hops)} AS aged",
        f"{term_exprs[hops[-1]]} AS newest",
    )


def _deduplicate_salts_sql(state: DataFrame) -> str:
    """Return a SQL predicate that keeps one row per id, since hubs may have one row per salt."""
    return "state_salt = 0" if "state_salt" in state.columns else "true"


def _store_state(state: DataFrame) -> Stored:
    return store(
        state,
        total=f"sum(IF({_deduplicate_salts_sql(state)}, visits, 0D))",
        newest_share="max(try_divide(newest, visits))",
        mean_age="max(try_divide(aged, visits))",
    )


def _relative_error_bound(state: Stored, num_hops: int) -> float:
    """Return a proven bound on the relative truncation error of any id's visits after ``num_hops``.

    One hop reduces ``aged`` by ``visits`` minus a multiple of ``newest``. Any multiple of ``aged``
    that one hop reduces by at least the latest term therefore also bounds all remaining terms.
    """
    newest_share = state.metrics["newest_share"]
    margin = 1 - (num_hops + 1) * newest_share
    return state.metrics["mean_age"] * newest_share / margin if margin > 0 else math.inf


def compute_visit_shares(
    declared: DataFrame,
    edges: DataFrame,
    restart: float = 0.15,
    tolerance: float = 0.01,
) -> DataFrame:
    """Compute each id's stationary ``visit_share`` for a walk that restarts at a random declared id.

    The walk restarts with probability ``restart``, and always at a sink. Every share, however
    small, is guaranteed to be within the relative ``tolerance``.
    """
    if not 0 < restart < 1 or not 0 < tolerance < 1:
        raise ValueError("restart and tolerance must lie between 0 and 1")
    vertices = build_graph(declared.select("id").distinct(), edges).selectExpr(
        "id",
        "IF(implicit, 0D, 1D) AS visits",
        f"try_divide({double_sql(1 - restart)}, out_degree) AS per_edge",
    )
    initial_state = store(vertices, total="sum(visits)")
    if not initial_state.metrics["total"]:
        return initial_state.frame.where("false").selectExpr(
            "id", "visits AS visit_share"
        )

    sources = Counted(
        initial_state.frame.selectExpr("id AS src", "per_edge"), initial_state.rows
    )
    weighted_edges = lookup(count_parallel_edges(edges), sources, "src", "inner")
    links = store(weighted_edges.selectExpr("src", "dst", "per_edge * edges AS share"))
    state = initial_state.frame.selectExpr(
        "id", "visits", "visits AS aged", "visits AS newest"
    )
    ids_per_partition = initial_state.rows / limits.get_shuffle_partitions(
        edges.sparkSession
    )
    join_hint = "shuffle_hash" if ids_per_partition <= _MAX_HASH_JOIN_IDS else "merge"
    target_error = tolerance / (1 + tolerance)
    num_hops, error, checkpoint = 0, math.inf, None
    with open_links(links, cached=False) as prepared_links:
        # Replicating messages to every salt saves a shuffle per hop, unless hubs have high in-degree.
        if (
            prepared_links.salted(links.frame.selectExpr("dst AS id")).count()
            <= 2 * links.rows
        ):
            state = prepared_links.salted(state)
        while error > target_error:
            estimated_hops_left = math.log(error / target_error) / -math.log(
                1 - restart
            )
            next_check_hop = num_hops + math.ceil(
                min(estimated_hops_left, _HOPS_PER_CHECK)
            )
            while num_hops < next_check_hop:
                hops = range(
                    num_hops + 1, min(num_hops + _HOPS_PER_ROUND, next_check_hop) + 1
                )
                previous, checkpoint = checkpoint, _store_state(
                    _run_propagation_round(state, prepared_links, hops, join_hint)
                )
                if previous:
                    previous.release()
                state, num_hops = checkpoint.frame, hops[-1]
            error = _relative_error_bound(checkpoint, num_hops)
    share_sql = f"visits / {double_sql(checkpoint.metrics['total'])} AS visit_share"
    return state.where(_deduplicate_salts_sql(state)).selectExpr("id", share_sql)
