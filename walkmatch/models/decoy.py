"""Classify vertices as decoys or as machines that hold valuable data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.models.linear import LogisticModel
from walkmatch.models.origin import candidate_origins
from walkmatch.operators.matching import reconcile
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store
from walkmatch.runtime.session import run_concurrently
from walkmatch.schemas import INTEGER_ATTRIBUTES

_FEATURES = {
    "unmatched": "verdict = 'unmatched'",
    "refuted": "verdict = 'refuted'",
    "doubt": "failure_chance",
    "was_valuable": "twin_valuable",
    "was_ordinary": "NOT twin_valuable",
    "exits": "log1p(out_degree)",
    "entrances": "log1p(in_degree)",
    "doubtful_neighbors": "neighbor_doubt",
    **{f"log_{name}": f"log1p(greatest({name}, 0))" for name in INTEGER_ATTRIBUTES},
}

_FALLBACK_MODEL = LogisticModel({}, 0.0)


def _compute_neighbor_features(edges: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute each id's in-degree, out-degree and mean neighbour failure probability."""
    endpoints = edges.selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (id, neighbor, leaves)"
    )
    neighbor_verdicts = lookup(
        endpoints, verdicts.selectExpr("id AS neighbor", "failure_chance"), "neighbor"
    )
    return neighbor_verdicts.groupBy("id").agg(
        F.expr("count_if(leaves) AS out_degree"),
        F.expr("count_if(NOT leaves) AS in_degree"),
        F.expr(
            "avg(CAST(coalesce(failure_chance, 0) AS DECIMAL(7, 6))) AS neighbor_doubt"
        ),
    )


def features(observed: DataFrame, edges: DataFrame, baseline: DataFrame) -> DataFrame:
    """Build one row of finite numeric features for each valuable observed vertex.

    The features cover how its baseline matches were flagged, whether the baseline has a vertex
    with nearly identical attributes, its connectivity and its configuration.
    """
    verdicts, candidates = run_concurrently(
        observed.sparkSession,
        lambda: store(reconcile(observed, baseline)).frame,
        lambda: candidate_origins(observed.where("valuable"), baseline),
    )
    closest_flag_sql = "max_by(origin_valuable, struct(same_id, same_attributes, close_value, origin_id))"
    near_matches = candidates.where(
        "two_differences_at_most AND (same_id OR near_value)"
    ).groupBy("id")
    enriched = (
        observed.join(verdicts, "id")
        .join(
            near_matches.agg(F.expr(f"{closest_flag_sql} AS twin_valuable")),
            "id",
            "left",
        )
        .join(_compute_neighbor_features(edges, verdicts), "id", "left")
    )
    feature_exprs = [
        f"coalesce(CAST({sql} AS DOUBLE), 0D) AS {name}"
        for name, sql in _FEATURES.items()
    ]
    return enriched.selectExpr("id", *feature_exprs)


def train(feature_df: DataFrame, labels: DataFrame) -> LogisticModel:
    """Fit a model on the output of :func:`features`, excluding null and holdout labels."""
    training_labels = labels.where("NOT holdout AND decoy IS NOT NULL").selectExpr(
        "id", "decoy AS label"
    )
    examples = feature_df.join(training_labels, "id")
    return LogisticModel.fit(
        examples, list(_FEATURES), penalty=0.02, fallback=_FALLBACK_MODEL
    )


def score(feature_df: DataFrame, model: LogisticModel) -> DataFrame:
    """Return ``id`` and a ``decoy_score`` from 0 to 1 for each row of :func:`features`."""
    return feature_df.select("id", model.probability().alias("decoy_score"))
