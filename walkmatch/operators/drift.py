"""Measure drift in machine values between snapshots and calibrate the match threshold for it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.similarity import double_sql, score_sql, tolerance_sql
from walkmatch.operators.matching import count_within_tolerance
from walkmatch.operators.ordering import add_row_numbers
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store

# Accuracy for approx_percentile. The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def compute_score_quantiles(
    observed: DataFrame, baseline: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Join the snapshots on id and return the count and approximate quantiles of the scores."""
    pairs = observed.selectExpr("id", "stored_value AS seen").join(
        baseline.selectExpr("id", "stored_value AS known"), "id"
    )
    probabilities_expr = f"array({', '.join(map(double_sql, probabilities))})"
    score_expr = score_sql("seen", "known")
    summary = pairs.selectExpr(
        f"count({score_expr}) AS n",
        f"approx_percentile({score_expr}, {probabilities_expr}, {_QUANTILE_ACCURACY}) AS scores",
    )
    return summary.selectExpr(
        "*", f"posexplode({probabilities_expr}) AS (position, probability)"
    ).selectExpr("probability", "n", "get(scores, position) AS score")


def _compute_cutoffs(
    scores: DataFrame, target_percents: Sequence[int]
) -> dict[int, float | None]:
    """Map each percentage to the highest cutoff that retains at least that share of ``scores``."""
    ranked = add_row_numbers(scores, ["score", "id"], "number")
    positions = {
        percent: ranked.rows * (100 - percent) // 100 for percent in target_percents
    }
    cutoff_rows = ranked.frame.where(F.col("number").isin(*positions.values()))
    score_by_position = dict(cutoff_rows.select("number", "score").collect())
    return {
        percent: score_by_position.get(position)
        for percent, position in positions.items()
    }


def calibrate_threshold(
    observed: DataFrame,
    baseline: DataFrame,
    labels: DataFrame,
    target_percents: Sequence[int],
) -> DataFrame:
    """Fit and evaluate the strictest ``cutoff`` that meets each target recall percentage.

    Cutoffs are fitted on the training (non-holdout) labels. ``holdout_kept`` counts the holdout
    pairs that score at or above the cutoff, and ``holdout_candidates`` counts all candidate pairs
    that pass it for the same observed vertices.
    """
    if not all(0 < percent <= 100 for percent in target_percents):
        raise ValueError("percentages must be above 0 and at most 100")
    baseline_values = baseline.selectExpr("id AS origin_id", "stored_value AS known")
    scored = lookup(
        labels.join(observed, "id"), baseline_values, "origin_id", "inner"
    ).selectExpr(
        "id",
        "stored_value",
        "holdout",
        f"{score_sql('stored_value', 'known')} AS score",
    )
    pairs = store(scored.where("score IS NOT NULL")).frame
    cutoffs = _compute_cutoffs(
        pairs.where("NOT holdout").select("score", "id"), target_percents
    )

    def cutoff_struct_sql(percent: int, cutoff: float | None) -> str:
        tolerance = (
            tolerance_sql(1.0)
            if cutoff is None
            else tolerance_sql(cutoff, inclusive=True)
        )
        return f"""named_struct('target_percent', {int(percent)}, 'cutoff', {double_sql(cutoff)},
                                'tolerance', {tolerance})"""

    cutoffs_sql = f"inline(array({', '.join(cutoff_struct_sql(*item) for item in cutoffs.items())}))"
    holdout_counts = count_within_tolerance(
        pairs.where("holdout").selectExpr("*", cutoffs_sql), baseline
    )
    zero_counts = observed.sparkSession.sql(f"SELECT {cutoffs_sql}, 0L AS n_matches")
    return (
        holdout_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("target_percent", "cutoff")
        .agg(
            F.expr("count(score) AS holdout_pairs"),
            F.expr("count_if(score >= cutoff) AS holdout_kept"),
            F.expr("sum(n_matches) AS holdout_candidates"),
        )
    )
