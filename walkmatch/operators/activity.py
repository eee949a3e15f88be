"""Visit log metrics: watchlist exposure, hop uniformity, bursts and coverage."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.operators.matching import count_matches
from walkmatch.operators.visits import OUTCOME_COUNTS, deduplicate_events
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store
from walkmatch.settings import DEFAULT_THRESHOLD

BURST_GAP = timedelta(minutes=10)
LATENESS_THRESHOLD = timedelta(minutes=10)

# 2^14 registers per sketch give a standard error below 1%.
_SKETCH_BITS = 14


def period_sql(time_col: str, duration: timedelta) -> str:
    """Build SQL counting whole periods from the Unix epoch to ``time_col``, in any session time zone."""
    micros = duration // timedelta(microseconds=1)
    return f"((unix_micros({time_col}) - pmod(unix_micros({time_col}), {micros}L)) DIV {micros}L)"


def watchlist_exposure(
    watchlist: DataFrame,
    claimed: DataFrame,
    log: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Count each watchlist vertex's matches in ``claimed`` and its hits in the visit log."""
    match_counts = count_matches(
        watchlist.select("id", "stored_value"), claimed, threshold
    )
    claimed_visits = lookup(
        log.where("match_id IS NOT NULL"), claimed.select("id"), "id", "semi"
    )
    hits = (
        deduplicate_events(claimed_visits, "match_id", "run_id", "visited_at")
        .groupBy(F.expr("match_id AS id"))
        .agg(
            F.expr("count(1) AS hits"),
            F.expr("count(DISTINCT run_id) AS runs"),
            F.expr("min(visited_at) AS first_hit_at"),
        )
    )
    return match_counts.join(hits, "id", "left").selectExpr(
        "id",
        "n_matches AS lookalikes",
        "coalesce(hits, 0) AS hits",
        "coalesce(runs, 0) AS runs",
        "first_hit_at",
    )


def hop_uniformity(log: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute Pearson's ``chi_square`` for each vertex's logged hops against uniform edge choice."""
    hops = deduplicate_events(log.where("next_id IS NOT NULL"), "id", "next_id")
    pair_counts = (
        edges.selectExpr("src AS id", "dst AS next_id", "0 AS hop")
        .unionByName(hops.selectExpr("id", "next_id", "1 AS hop"))
        .groupBy("id", "next_id")
        .agg(F.expr("sum(1 - hop) AS edges"), F.expr("sum(hop) AS taken"))
        .where("edges > 0")
    )
    totals = pair_counts.groupBy("id").agg(
        F.expr("sum(edges) AS degree"), F.expr("sum(taken) AS hops")
    )
    expected_sql = "(CAST(hops AS DOUBLE) * edges / degree)"
    return (
        lookup(pair_counts, totals.where("hops > 0"), "id", "inner")
        .groupBy("id")
        .agg(
            F.expr("sum(taken) AS hops"),
            F.expr("count(1) AS targets"),
            F.expr("count_if(taken = 0) AS unused_targets"),
            F.expr(
                f"sum(pow(taken - {expected_sql}, 2) / {expected_sql}) AS chi_square"
            ),
        )
    )


def hourly_outcomes(
    events: DataFrame, lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Count the outcomes and late arrivals of classified ``events`` per UTC hour."""
    hour_sql = (
        f"timestamp_seconds({period_sql('visited_at', timedelta(hours=1))} * 3600)"
    )
    return events.groupBy(F.expr(f"{hour_sql} AS hour_start")).agg(
        F.expr("count_if(outcome = 'no_match') AS no_match"),
        F.expr("count_if(outcome = 'not_valuable') AS not_valuable"),
        *map(F.expr, OUTCOME_COUNTS),
        F.count_if(
            F.col("arrived_at") > F.col("visited_at") + lateness_threshold
        ).alias("late"),
    )


def visit_bursts(log: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize timestamped events per ``id`` into bursts separated by more than ``gap``.

    Events within one period of length ``gap`` always share a burst, so they are pre-aggregated by
    id and period. This limits the window input to one row per period, even for heavily skewed ids.
    """
    events = deduplicate_events(
        log.where("visited_at IS NOT NULL"), "id", "run_id", "visited_at"
    )
    time_range_aggs = (
        F.expr("min(first_at) AS first_at"),
        F.expr("max(last_at) AS last_at"),
    )
    period = F.expr(f"{period_sql('visited_at', gap)} AS period")
    per_run = events.groupBy("id", period, "run_id").agg(
        F.expr("min(visited_at) AS first_at"),
        F.expr("max(visited_at) AS last_at"),
        F.expr("count(1) AS events"),
    )
    window_sql = "OVER (PARTITION BY id ORDER BY period)"
    gap_sql = f"unix_micros(first_at) - unix_micros(lag(last_at) {window_sql})"
    periods = (
        per_run.groupBy("id", "period")
        .agg(*time_range_aggs)
        .selectExpr(
            "id", "period", f"{gap_sql} > {gap // timedelta(microseconds=1)} AS opens"
        )
        .selectExpr("id", "period", f"count_if(opens) {window_sql} AS burst")
    )
    bursts = lookup(per_run, periods, ["id", "period"]).groupBy("id", "burst")
    count_aggs = (
        F.expr("sum(events) AS events"),
        F.expr("count(DISTINCT run_id) AS runs"),
    )
    return bursts.agg(*time_range_aggs, *count_aggs).drop("burst")


def daily_coverage(log: DataFrame) -> DataFrame:
    """Count events per UTC day and estimate the daily and cumulative number of distinct ids.

    Each day is reduced to one HyperLogLog sketch, so the running total reads one row per day.
    """
    date_sql = f"date_from_unix_date(CAST({period_sql('visited_at', timedelta(days=1))} AS INT))"
    dated_events = log.where("visited_at IS NOT NULL").withColumn(
        "visit_date", F.expr(date_sql)
    )
    daily_sketches = (
        deduplicate_events(dated_events, "id", "visit_date")
        .groupBy("visit_date")
        .agg(
            F.expr("count(1) AS events"),
            F.expr(f"hll_sketch_agg(id, {_SKETCH_BITS}) AS sketch"),
        )
    )
    return daily_sketches.selectExpr(
        "visit_date",
        "events",
        "hll_sketch_estimate(sketch) AS day_vertices",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY visit_date)) AS total_vertices",
    )


def hot_vertices(log: DataFrame, min_share: float) -> DataFrame:
    """Return the ids with at least ``min_share`` of all events, with their ``events`` counts."""
    counts = (
        deduplicate_events(log, "id").groupBy("id").agg(F.expr("count(1) AS events"))
    )
    stored_counts = store(counts, total="coalesce(sum(events), 0)")
    return stored_counts.frame.where(
        F.col("events") >= min_share * stored_counts.metrics["total"]
    )
