"""Jobs that compare the observed and baseline snapshots by value similarity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from walkmatch.functions.draws import fast_draw_sql
from walkmatch.operators import drift, matching
from walkmatch.operators.alignment import align
from walkmatch.operators.edge_matching import confirm_edges
from walkmatch.operators.sampling import sample_match
from walkmatch.settings import DEFAULT_SEED, DEFAULT_THRESHOLD
from walkmatch.sources.tables import DataFolder


def _load_vertex_values(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load ``id, stored_value, valuable`` for the observed and baseline vertices."""
    data = DataFolder(spark, data_dir)
    columns = ["id", "stored_value", "valuable"]
    return data.vertices("observed").select(columns), data.vertices("baseline").select(
        columns
    )


def _load_graphs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, ...]:
    """Return the observed vertices and edges, followed by the baseline vertices and edges."""
    data = DataFolder(spark, data_dir)
    observed, baseline = _load_vertex_values(spark, data_dir)
    return observed, data.edges("observed"), baseline, data.edges("baseline")


def similarity_join(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return all candidate match pairs between observed and baseline vertices."""
    pairs = matching.similarity_join(*_load_vertex_values(spark, data_dir), threshold)
    return pairs.select("id", "match_id", "score", "valuable", "match_valuable")


def approx_match_counts(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count matches per observed vertex to size a similarity join before running it.

    A single sort gives exact counts for the cost of a histogram, so the ``estimate`` is exact.
    """
    counts = matching.count_matches(*_load_vertex_values(spark, data_dir), threshold)
    return counts.selectExpr("id", "n_matches AS estimate")


def match_sample(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one baseline match for each observed vertex, uniformly at random."""
    counts, ranked = matching.index_matches(
        *_load_vertex_values(spark, data_dir), [threshold]
    )
    sampled = sample_match(counts, ranked, fast_draw_sql(seed, "match", "id"))
    return sampled.select("id", "n_matches", "match_id")


def valuable_reconcile(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report whether the baseline confirms or refutes each observed vertex flagged as valuable."""
    return matching.reconcile(*_load_vertex_values(spark, data_dir), threshold)


def best_match(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Find the most similar baseline vertex for each observed vertex, even if below the threshold."""
    nearest = matching.find_nearest_match(*_load_vertex_values(spark, data_dir))
    matched = (nearest["score"] > threshold).eqNullSafe(True)
    return nearest.select("id", "match_id", "score", matched.alias("matched"))


def mutual_best_match(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Pair vertices that are mutual best matches and flag renumbered machines."""
    pairs = matching.find_mutual_matches(
        *_load_vertex_values(spark, data_dir), threshold
    )
    return pairs.selectExpr("*", "id != match_id AS renumbered")


def structural_alignment(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Align the snapshots one-to-one, using aligned neighbors to resolve ambiguous matches."""
    return align(*_load_graphs(spark, data_dir), threshold)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.9, 0.99, 0.999, 0.9999, 1.0),
) -> DataFrame:
    """Count matches at each candidate threshold to support threshold tuning."""
    return matching.sweep_thresholds(*_load_vertex_values(spark, data_dir), thresholds)


def lookalike_groups(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Group baseline machines that are indistinguishable at the given similarity threshold."""
    return matching.group_similar_vertices(
        DataFolder(spark, data_dir).vertices("baseline"), threshold
    )


def edge_confirmation(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """For each observed edge, count the baseline edges with similar endpoints."""
    return confirm_edges(*_load_graphs(spark, data_dir), threshold)


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    probabilities: Sequence[float] = (0.01, 0.05, 0.1, 0.25, 0.5),
) -> DataFrame:
    """Estimate value drift as quantiles of the similarity score between vertices with the same id."""
    return drift.compute_score_quantiles(
        *_load_vertex_values(spark, data_dir), probabilities
    )
