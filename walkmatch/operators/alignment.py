"""One-to-one alignment of two snapshots, using graph structure to resolve ambiguous values.

The alignment expands from seed pairs, as in percolation graph matching (Yartseva and Grossglauser,
COSN 2013). Each aligned pair is an *anchor*: for every unaligned neighbour of its observed vertex,
it votes for the most similar unaligned neighbour of its baseline vertex.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.similarity import double_sql, score_sql
from walkmatch.operators.matching import (
    HAS_FINITE_VALUE,
    find_mutual_matches,
    find_nearest_match,
)
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import (
    Counted,
    store,
    store_all,
    store_and_release_intermediates,
)
from walkmatch.runtime.session import run_concurrently
from walkmatch.settings import DEFAULT_THRESHOLD


def _match_unique_values(observed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Pair vertices on finite values that occur exactly once in each snapshot."""
    combined = observed.select("stored_value", "id").unionByName(
        baseline.selectExpr("stored_value", "id AS match_id"), allowMissingColumns=True
    )
    values = combined.groupBy("stored_value").agg(
        F.expr("min(id) AS id"),
        F.expr("min(match_id) AS match_id"),
        F.expr("count(id) = 1 AND count(match_id) = 1 AS alone"),
    )
    return values.where(f"alone AND {HAS_FINITE_VALUE}").selectExpr(
        "id", "match_id", "1D AS score", "0L AS votes", "'unique_value' AS evidence"
    )


def _build_neighborhoods(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per finite-valued vertex, adjacent ``anchor`` and edge direction."""
    endpoints = edges.where("src != dst").selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (anchor, id, outward)"
    )
    values = vertices.where(HAS_FINITE_VALUE).select("id", "stored_value")
    return lookup(endpoints, values.hint("merge"), "id", "inner").distinct()


def _filter_unaligned(df: DataFrame, aligned: DataFrame, id_col: str) -> DataFrame:
    return lookup(df, aligned.selectExpr(f"{id_col} AS id").hint("merge"), "id", "anti")


def _select_pairs_by_vote(
    observed_neighbors: DataFrame, baseline_neighbors: DataFrame, match_filter: str
) -> DataFrame:
    """Select new pairs by keeping the top-voted pair per observed id, then per baseline id."""
    anchored = observed_neighbors.where("known_anchor IS NOT NULL").selectExpr(
        "known_anchor AS anchor", "outward", "id", "stored_value"
    )
    votes = find_nearest_match(anchored, baseline_neighbors, ["anchor", "outward"])
    vote_aggs = (F.expr("max(score) AS score"), F.expr("count(1) AS votes"))
    pairs = votes.where(match_filter).groupBy("id", "match_id").agg(*vote_aggs)
    rank_sql = "struct(votes, id = match_id, score, ~id, ~match_id)"
    best_pair = F.expr(
        f"max_by(struct(id, match_id, score, votes), {rank_sql}) AS best"
    )
    for id_col in ("id", "match_id"):
        pairs = pairs.groupBy(id_col).agg(best_pair).select("best.*")
    return pairs.selectExpr("*", "'neighbors' AS evidence")


def _update_neighborhoods(
    observed_neighbors: DataFrame, baseline_neighbors: DataFrame, new_pairs: Counted
) -> tuple[DataFrame, DataFrame]:
    """Update both neighbourhoods, promoting ``new_pairs`` from candidates to anchors."""

    def build_lookup_table(*columns: str) -> DataFrame | Counted:
        df = new_pairs.frame.selectExpr(*columns)
        return Counted(df, new_pairs.rows) if new_pairs.small else df.hint("merge")

    unaligned = lookup(observed_neighbors, build_lookup_table("id"), "id", "anti")
    anchored = lookup(
        unaligned, build_lookup_table("id AS anchor", "match_id"), "anchor"
    )
    anchored = anchored.withColumn(
        "known_anchor", F.coalesce("known_anchor", "match_id")
    )
    return anchored.drop("match_id"), lookup(
        baseline_neighbors, build_lookup_table("match_id AS id"), "id", "anti"
    )


def _align_by_votes(
    aligned: DataFrame,
    observed_neighbors: DataFrame,
    baseline_neighbors: DataFrame,
    match_filter: str,
) -> DataFrame:
    """Run neighbour voting to convergence and return the pairs it adds to ``aligned``.

    Each pair is joined to the neighbourhoods only in the iteration that finds it, so the data
    broadcast through the Spark driver does not multiply with the number of iterations.
    """
    spark = aligned.sparkSession
    anchors = aligned.selectExpr("id AS anchor", "match_id AS known_anchor")
    neighborhoods = (
        lookup(observed_neighbors, anchors.hint("merge"), "anchor"),
        baseline_neighbors,
    )
    voted_pairs = Counted(aligned.selectExpr("*", "false AS new").where("false"), 0)
    to_release = []

    def extend_pairs(existing_pairs: DataFrame, *neighbor_dfs: DataFrame) -> DataFrame:
        new_pairs = _select_pairs_by_vote(*neighbor_dfs, match_filter).withColumn(
            "new", F.lit(True)
        )
        return existing_pairs.withColumn("new", F.lit(False)).unionByName(new_pairs)

    while True:
        tables = run_concurrently(spark, *[partial(store, df) for df in neighborhoods])
        previous, neighborhoods = voted_pairs, [table.frame for table in tables]
        voted_pairs = store_and_release_intermediates(
            partial(extend_pairs, previous.frame, *neighborhoods)
        )
        added_count = voted_pairs.rows - previous.rows
        for table in to_release if added_count else to_release + tables:
            table.release()
        if not added_count:
            return voted_pairs.frame.drop("new")
        neighborhoods = _update_neighborhoods(
            *neighborhoods, Counted(voted_pairs.frame.where("new"), added_count)
        )
        to_release = [*tables, voted_pairs]


def align(
    observed: DataFrame,
    observed_edges: DataFrame,
    baseline: DataFrame,
    baseline_edges: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return one-to-one ``id, match_id`` pairs that match by value.

    ``evidence`` records the stage that found each pair: ``unique_value``, ``neighbors`` (with a
    count of ``votes``), ``same_id`` or mutual ``nearest_value``, in that order. Voting repeats
    until an iteration adds no pairs and involves only anchors with unaligned neighbours.
    """
    match_filter = f"score > {double_sql(threshold)}"
    observed, baseline = store_all(
        *(v.select("id", "stored_value") for v in (observed, baseline))
    )
    seeds = store(_match_unique_values(observed, baseline).where(match_filter))

    def get_unaligned(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        return _filter_unaligned(observed, pairs, "id"), _filter_unaligned(
            baseline, pairs, "match_id"
        )

    left, right = get_unaligned(seeds.frame)
    observed_neighbors = _build_neighborhoods(left, observed_edges)
    baseline_neighbors = _build_neighborhoods(right, baseline_edges)
    aligned = seeds.frame.unionByName(
        _align_by_votes(
            seeds.frame, observed_neighbors, baseline_neighbors, match_filter
        )
    )

    left, right = get_unaligned(aligned)
    baseline_values = right.selectExpr("id", "stored_value AS known").hint("merge")
    id_matches = left.join(baseline_values, "id").selectExpr(
        "id",
        "id AS match_id",
        f"{score_sql('stored_value', 'known')} AS score",
        "0L",
        "'same_id'",
    )
    pairs = store(aligned.union(id_matches.where(match_filter))).frame
    value_matches = find_mutual_matches(*get_unaligned(pairs), threshold)
    return pairs.union(value_matches.selectExpr("*", "0L", "'nearest_value'"))
