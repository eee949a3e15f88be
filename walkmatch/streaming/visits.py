"""Streaming jobs that consume the walker visit log.

A late event can change a result written much earlier. Jobs that handle this persist their events
in a table instead of per-key state, so a hot key never has to fit in a single task.
Each micro-batch recomputes only the results affected by its events.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.operators.activity import BURST_GAP, hourly_outcomes, visit_bursts
from walkmatch.operators.ordering import as_of_join
from walkmatch.operators.visits import WALKER_KEY, classify_visits, deduplicate_events
from walkmatch.operators.walkers import match_hops_to_arrivals, count_walker_outcomes
from walkmatch.runtime import ranges
from walkmatch.runtime.joins import lookup
from walkmatch.runtime.scratch import store
from walkmatch.runtime.session import run_concurrently
from walkmatch.schemas import VISIT_LOG
from walkmatch.sinks.batches import AppendTable, UpsertTable
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.tables import DataFolder
from walkmatch.streaming.runner import TriggerOptions, deduplicate_batch, run_stream

HOURS_SCHEMA = """hour_start timestamp, no_match bigint, not_valuable bigint, successes bigint,
           failures bigint, late bigint"""
WALKERS_SCHEMA = """run_id bigint, walker_id bigint, visits bigint, successes bigint, failed_step int,
             void_steps bigint, last_id bigint"""
HOPS_SCHEMA = "event_id bigint, id bigint, next_id bigint, arrival_event_id bigint, hop_micros bigint"
BURSTS_SCHEMA = (
    "id bigint, first_at timestamp, last_at timestamp, events bigint, runs bigint"
)

# Extending a burst changes its key, so all versions of a key cover the same time range.
_BURST_COLUMNS = ["id", "first_at", "last_at"]

_STEPS_SCHEMA = "event_id bigint, run_id bigint, walker_id bigint, step int, id bigint, outcome string"
_TIMED_EVENTS_SCHEMA = "event_id bigint, run_id bigint, id bigint, visited_at timestamp"


def _load_valuable_ids(source: DataFolder, *sides: str) -> list[DataFrame]:
    """Materialize the valuable vertex ids of each side once, for reuse across micro-batches."""
    jobs = [
        lambda side=side: store(source.valuable(side).select("id")).for_join()
        for side in sides
    ]
    return run_concurrently(source.spark, *jobs)


def _append_and_load_walker_history(
    history: UpsertTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert a batch into ``history`` and return its events plus all prior events for its walkers."""
    new_df = store(batch_df.distinct(), session=history.spark).frame
    history.merge(new_df, batch_id)
    return new_df.unionByName(
        history.read(before=batch_id, among=new_df.select(*WALKER_KEY).distinct())
    )


def stream_outcome_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain hourly visit outcome counts, handling late and duplicate events.

    Counts are upserted into ``hours``. Events with a null ``visited_at`` go to ``quarantine``.
    """
    source = DataFolder(spark, data_dir)
    output_folder = OutputFolder(spark, output)
    hourly_counts = UpsertTable(
        spark, output_folder.path("hours"), HOURS_SCHEMA, ["hour_start"]
    )
    quarantine = AppendTable(spark, output_folder.path("quarantine"), VISIT_LOG)
    seen_keys = UpsertTable(
        spark, output_folder.path("seen"), "event_id bigint", ["event_id"]
    )
    valuable_id_dfs = _load_valuable_ids(source, "observed", "baseline")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = deduplicate_batch(seen_keys, batch_df, "event_id", batch_id).frame
        new_df = hourly_outcomes(
            classify_visits(events_df.where("visited_at IS NOT NULL"), *valuable_id_dfs)
        )
        existing_df = hourly_counts.read(
            before=batch_id, among=new_df.select("hour_start")
        )
        sum_exprs = [F.expr(f"sum({name}) AS {name}") for name in new_df.columns[1:]]
        run_concurrently(
            spark,
            lambda: hourly_counts.merge(
                new_df.unionByName(existing_df).groupBy("hour_start").agg(*sum_exprs),
                batch_id,
            ),
            lambda: quarantine.write(events_df.where("visited_at IS NULL"), batch_id),
        )

    run_stream(
        source.stream("visit_log", pace.files_per_batch),
        write_batch,
        output_folder,
        pace,
    )
    return hourly_counts.read()


def stream_walker_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Maintain per-walker counts in ``walkers``. A failure, even a late one, invalidates later steps."""
    source = DataFolder(spark, data_dir)
    output_folder = OutputFolder(spark, output)
    history = UpsertTable(
        spark,
        output_folder.path("events"),
        _STEPS_SCHEMA,
        ["event_id"],
        layout=WALKER_KEY,
    )
    walkers = UpsertTable(
        spark, output_folder.path("walkers"), WALKERS_SCHEMA, WALKER_KEY
    )
    valuable_id_dfs = _load_valuable_ids(source, "observed", "baseline")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        steps_df = classify_visits(batch_df, *valuable_id_dfs).select(
            "event_id", *WALKER_KEY, "step", "id", "outcome"
        )
        walkers.merge(
            count_walker_outcomes(
                _append_and_load_walker_history(history, steps_df, batch_id)
            ),
            batch_id,
        )

    run_stream(
        source.stream("visit_log", pace.files_per_batch),
        write_batch,
        output_folder,
        pace,
    )
    return walkers.read()


def stream_hop_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Match each departure event to the walker's arrival and upsert the pairs into ``hops``.

    A departure is written immediately and updated once the matching arrival is received.
    """
    source = DataFolder(spark, data_dir)
    output_folder = OutputFolder(spark, output)
    history = UpsertTable(
        spark, output_folder.path("events"), VISIT_LOG, ["event_id"], layout=WALKER_KEY
    )
    hops = UpsertTable(spark, output_folder.path("hops"), HOPS_SCHEMA, ["event_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        hops.merge(
            match_hops_to_arrivals(
                _append_and_load_walker_history(history, batch_df, batch_id)
            ),
            batch_id,
        )

    stream_df = source.stream("visit_log", pace.files_per_batch).where(
        "visited_at IS NOT NULL"
    )
    run_stream(stream_df, write_batch, output_folder, pace)
    return hops.read()


def _overlapping_sql(intervals_df: DataFrame, start_col: str, end_col: str) -> str:
    """Build a SQL scan filter for rows whose ``[start_col, end_col]`` overlaps any given interval."""
    bounding_boxes = ranges.compute_bounding_boxes(
        intervals_df, ("unix_micros(first_at)", "unix_micros(last_at)")
    )
    overlap_template = f"{end_col} >= timestamp_micros({{}}L) AND {start_col} <= timestamp_micros({{}}L)"
    return ranges.any_sql(
        [overlap_template.format(*bounds) for (bounds,) in bounding_boxes]
    )


def _compute_burst_updates(
    new_df: DataFrame, history: UpsertTable, bursts: UpsertTable, batch_id: int
) -> DataFrame:
    """Return upserts for bursts created or changed by ``new_df``, and deletes for superseded bursts.

    Only the time ranges of the new events and their adjacent bursts are read. These ranges may
    partially cover other bursts, so only recomputed bursts containing a new event are kept.
    """
    if not history.batches(before=batch_id):
        return visit_bursts(new_df)
    affected_ids = store(new_df.select("id").distinct())
    visited_at = F.col("visited_at")
    windows_df = new_df.select(
        "id",
        (visited_at - BURST_GAP).alias("first_at"),
        (visited_at + BURST_GAP).alias("last_at"),
    )
    adjacent_df = bursts.read(
        before=batch_id, where=_overlapping_sql(windows_df, "first_at", "last_at")
    )
    adjacent_df = store(
        lookup(adjacent_df, affected_ids, "id", "semi").select(_BURST_COLUMNS)
    ).frame
    history_df = history.read(
        before=batch_id, where=_overlapping_sql(adjacent_df, "visited_at", "visited_at")
    )
    recomputed_df = store(
        visit_bursts(lookup(history_df, affected_ids, "id", "semi").unionByName(new_df))
    ).frame

    def join_enclosing_burst(df: DataFrame) -> DataFrame:
        return as_of_join(df, recomputed_df, ["id"], "first_at", "burst")

    event_times_df = new_df.select("id", visited_at.alias("first_at")).distinct()
    changed_bursts = store(
        join_enclosing_burst(event_times_df).select("burst").distinct()
    )
    superseded_df = lookup(
        join_enclosing_burst(adjacent_df), changed_bursts, "burst", "semi"
    ).select(_BURST_COLUMNS)
    updates_df = changed_bursts.frame.select("burst.*").join(
        superseded_df, _BURST_COLUMNS, "full"
    )
    return updates_df.selectExpr("*", "events IS NULL AS deleted")


def stream_vertex_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Sessionize visits to each valuable machine into ``bursts``. A late event may merge two bursts."""
    source = DataFolder(spark, data_dir)
    output_folder = OutputFolder(spark, output)
    history = UpsertTable(
        spark,
        output_folder.path("events"),
        _TIMED_EVENTS_SCHEMA,
        ["event_id"],
        layout=["visited_at"],
    )
    bursts = UpsertTable(
        spark,
        output_folder.path("bursts"),
        BURSTS_SCHEMA,
        _BURST_COLUMNS,
        layout=["last_at"],
    )
    (valuable_ids_df,) = _load_valuable_ids(source, "observed")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = deduplicate_events(
            lookup(batch_df, valuable_ids_df, "id", "semi"),
            "run_id",
            "id",
            "visited_at",
        )
        new_df = store(events_df, session=spark).frame
        history.merge(new_df, batch_id)
        bursts.merge(
            _compute_burst_updates(new_df, history, bursts, batch_id), batch_id
        )

    stream_df = source.stream("visit_log", pace.files_per_batch).where(
        "visited_at IS NOT NULL"
    )
    run_stream(stream_df, write_batch, output_folder, pace)
    return bursts.read()
