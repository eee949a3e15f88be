"""Record linkage between observed machines and their origins in the baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.records import record_sql
from walkmatch.functions.similarity import score_sql
from walkmatch.models.linear import LogisticModel
from walkmatch.operators.matching import HAS_FINITE_VALUE, find_nearest_match
from walkmatch.runtime.joins import lookup
from walkmatch.schemas import INTEGER_ATTRIBUTES

# A candidate must match on all attributes or on either half of them, so a machine still shares a
# blocking key with its origin after any single attribute changes.
_BLOCKING_KEYS = (INTEGER_ATTRIBUTES, INTEGER_ATTRIBUTES[::2], INTEGER_ATTRIBUTES[1::2])

_FEATURES = {
    "same_id": "id = origin_id",
    "same_attributes": "differences = 0",
    "one_difference_at_most": "differences <= 1",
    "two_differences_at_most": "differences <= 2",
    "same_flag": "seen.valuable = known.valuable",
    "same_value": "score = 1",
    "close_value": "score > 0.999D",
    "near_value": "score > 0.99D",
    "no_value": "score IS NULL",
    "accounted_for": "id != origin_id AND still_present",
}

# Without usable training data, link each machine to the baseline machine with the same id.
_FALLBACK_MODEL = LogisticModel({"same_id": 2.0}, -1.0)


def _count_differences_sql(a: str, b: str) -> str:
    return " + ".join(
        f"IF({a}.{name} <=> {b}.{name}, 0, 1)" for name in INTEGER_ATTRIBUTES
    )


def _with_blocking_keys(vertices: DataFrame) -> DataFrame:
    """Emit one row per vertex and blocking key. Null or non-finite values become 0 so they can match."""
    keys = ", ".join(
        f"xxhash64({i}, {', '.join(names)})" for i, names in enumerate(_BLOCKING_KEYS)
    )
    return vertices.selectExpr(
        "id",
        f"IF({HAS_FINITE_VALUE}, stored_value, 0D) AS stored_value",
        f"explode(array({keys})) AS block",
    )


def candidate_origins(observed: DataFrame, baseline: DataFrame) -> DataFrame:
    """Generate candidate ``id, origin_id`` pairs with their comparison features.

    A vertex's candidates are the baseline vertex with the same id and the one nearest in value
    within each of its blocks. The search is exact for any block size and does not enumerate all
    pairs.
    """
    nearest = find_nearest_match(
        _with_blocking_keys(observed), _with_blocking_keys(baseline), by=["block"]
    )
    block_pairs = (
        nearest.where("match_id != id")
        .selectExpr("id", "match_id AS origin_id")
        .distinct()
    )
    pairs = block_pairs.unionByName(observed.selectExpr("id", "id AS origin_id"))
    observed_records = observed.selectExpr("id", f"{record_sql()} AS seen")
    baseline_records = baseline.selectExpr("id", f"{record_sql()} AS known").join(
        observed_records, "id", "left"
    )
    still_present_sql = f"seen IS NOT NULL AND {_count_differences_sql('seen', 'known')} <= 2 AS still_present"
    baseline_records = baseline_records.selectExpr(
        "id AS origin_id", "known", still_present_sql
    )
    compared = lookup(
        pairs.join(observed_records, "id"), baseline_records, "origin_id", "inner"
    ).selectExpr(
        "*",
        f"{_count_differences_sql('seen', 'known')} AS differences",
        f"{score_sql('seen.stored_value', 'known.stored_value')} AS score",
    )
    feature_exprs = [f"({sql}) IS TRUE AS {name}" for name, sql in _FEATURES.items()]
    return compared.selectExpr(
        "id", "origin_id", "known.valuable AS origin_valuable", *feature_exprs
    )


def train(candidates: DataFrame, labels: DataFrame) -> LogisticModel:
    """Fit a model that predicts whether a candidate is the true origin, excluding holdout labels."""
    training_labels = labels.where("NOT holdout").selectExpr(
        "id", "origin_id AS true_origin"
    )
    examples = candidates.join(training_labels, "id").selectExpr(
        "*", "origin_id <=> true_origin AS label"
    )
    return LogisticModel.fit(
        examples, list(_FEATURES), penalty=1e-3, fallback=_FALLBACK_MODEL
    )


def link(observed: DataFrame, candidates: DataFrame, model: LogisticModel) -> DataFrame:
    """Return the most probable ``origin_id`` per observed ``id``, or null if none exceeds 0.5."""
    likely_matches = candidates.withColumn("chance", model.probability()).where(
        "chance > 0.5"
    )
    best_origin = F.expr(
        "max_by(origin_id, struct(chance, same_id, ~origin_id)) AS origin_id"
    )
    return observed.select("id").join(
        likely_matches.groupBy("id").agg(best_origin), "id", "left"
    )
