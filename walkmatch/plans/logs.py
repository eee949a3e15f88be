"""Jobs that analyze the walker events logged by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from walkmatch.operators import activity, placement, visits, walkers
from walkmatch.operators.graph import with_attributes
from walkmatch.settings import DEFAULT_THRESHOLD
from walkmatch.sinks.output import OutputFolder
from walkmatch.sinks.reports import read_reports, format_report, write_reports
from walkmatch.sources.tables import DataFolder


def _load_valuable_vertices(data: DataFolder) -> tuple[DataFrame, DataFrame]:
    return data.valuable("observed"), data.valuable("baseline")


def _load_merged_visits(data: DataFolder) -> DataFrame:
    """Load and classify visits, deduplicated by run, step and vertex."""
    unique_visits = visits.get_first_events(
        data.table("visit_log"), ["run_id", "step", "id"], ["match_id"]
    )
    return visits.classify_visits(unique_visits, *_load_valuable_vertices(data))


def vertex_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged event with the observed attributes of the visited machine."""
    data = DataFolder(spark, data_dir)
    events = visits.deduplicate_events(data.table("visit_log"), "id")
    return with_attributes(events, data.vertices("observed"))


def similarity_score(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each logged event's claimed match and flag whether it exceeds the threshold."""
    data = DataFolder(spark, data_dir)
    matched = data.table("visit_log").where("match_id IS NOT NULL")
    claims = visits.deduplicate_events(matched, "id", "match_id")
    observed = data.vertices("observed")
    baseline = data.vertices("baseline")
    return visits.rescore_claims(claims, observed, baseline, threshold)


def visit_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged event's outcome against the separately maintained watchlist."""
    data = DataFolder(spark, data_dir)
    events = visits.deduplicate_events(data.table("visit_log"), "id", "match_id")
    watchlisted = visits.filter_watchlisted_vertices(
        data.vertices("baseline"), data.table("watch_nodes")
    )
    return visits.classify_visits(events, data.valuable("observed"), watchlisted)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successes and failures across all logged runs."""
    return visits.outcome_counts(_load_merged_visits(DataFolder(spark, data_dir)))


def run_outcome_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Recount the successes and failures of each logged run, and write its report.

    Writes the ``counts`` table as ``parquet`` or ``json``, and ``reports`` as text. Use
    ``sinks.reports.read_report`` to read the report for a single run.
    """
    if format not in ("parquet", "json"):
        raise ValueError(f"format must be 'parquet' or 'json', not {format!r}")
    folder = OutputFolder(spark, output)
    counts = visits.outcome_counts(
        _load_merged_visits(DataFolder(spark, data_dir)), by=["run_id"]
    )
    counts = folder.write("counts", counts, format)
    write_reports(counts, "run_id", folder.path("reports"))
    return counts.withColumn("report", format_report())


def report_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a text report for each logged run, then read the reports back and return them."""
    folder = OutputFolder(spark, output)
    run_outcome_report(spark, data_dir, folder.folder)
    return read_reports(spark, folder.path("reports"), "run_id")


def frontier_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged hops along existing edges and aggregate arrivals by run, step and vertex."""
    data = DataFolder(spark, data_dir)
    arrivals = visits.advance_frontier(data.table("visit_log"), data.edges("observed"))
    return visits.merge_frontier(arrivals, sources="source_id")


def frontier_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct logged walkers by run, step and vertex."""
    return visits.merge_frontier(DataFolder(spark, data_dir).table("visit_log"))


def visited_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vertices visited in each logged run, with the latest hop number and next hop."""
    return visits.summarize_visited_vertices(
        DataFolder(spark, data_dir).table("visit_log"), by=["run_id"]
    )


def walk_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each logged walker's path and check it for missing steps and invalid hops."""
    data = DataFolder(spark, data_dir)
    return walkers.build_walker_paths(data.table("visit_log"), data.edges("observed"))


def walk_step_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the survival rate and stop reasons of logged walkers by step."""
    data = DataFolder(spark, data_dir)
    return walkers.compute_step_profile(
        data.table("visit_log"), *_load_valuable_vertices(data), data.edges("observed")
    )


def watchlist_exposure(
    spark: SparkSession, data_dir: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Report whether each valuable baseline machine is still exposed and how often it was found."""
    data = DataFolder(spark, data_dir)
    claimed, watchlist = _load_valuable_vertices(data)
    return activity.watchlist_exposure(
        watchlist, claimed, data.table("visit_log"), threshold
    )


def hop_uniformity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each vertex's logged hops deviate from a uniform distribution over its edges."""
    data = DataFolder(spark, data_dir)
    return activity.hop_uniformity(data.table("visit_log"), data.edges("observed"))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct machines visited by logged walks."""
    return activity.daily_coverage(DataFolder(spark, data_dir).table("visit_log"))


def approx_hot_vertices(
    spark: SparkSession, data_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find the machines that account for at least ``share`` of all logged events.

    Deduplicating redelivered events already requires a shuffle, after which exact counts cost no
    more than a sketch. The ``estimate`` is therefore exact.
    """
    hot_vertices = activity.hot_vertices(
        DataFolder(spark, data_dir).table("visit_log"), share
    )
    return hot_vertices.withColumnRenamed("events", "estimate")


def decoy_placement(spark: SparkSession, data_dir: str, budget: int = 20) -> DataFrame:
    """Select non-valuable machines that, as decoys, would have stopped the most successful walkers."""
    data = DataFolder(spark, data_dir)
    log = data.table("visit_log")
    observed = data.vertices("observed")
    interceptions, successful = placement.find_interceptions(
        log, observed, data.valuable("baseline")
    )
    return placement.place_decoys(interceptions, successful, budget)
