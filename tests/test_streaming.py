import time
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import brute_force
from tests.support.builders import (
    at,
    change,
    make_event,
    node,
    append_part_file,
    write_tables,
)
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.events import recorded
from walkmatch.catalog import jobs
from walkmatch.schemas import TABLES
from walkmatch.sinks.batches import AppendTable
from walkmatch.streaming.runner import TriggerOptions
from walkmatch.streaming.visits import (
    stream_outcome_windows,
    stream_vertex_bursts,
    stream_walker_state,
)

# Maps each job to its source table and the last table it writes.
STREAMING_JOBS = {
    "stream_snapshot_ingest": ("snapshot_files", "catalogue"),
    "stream_outcome_windows": ("visit_log", "hours"),
    "stream_walker_state": ("visit_log", "walkers"),
    "stream_hop_pairs": ("visit_log", "hops"),
    "stream_vertex_bursts": ("visit_log", "bursts"),
    "stream_decoy_alerts": ("node_changes", "alerts"),
    "stream_vertex_upsert": ("node_changes", "vertices"),
}


@contextmanager
def following(spark, job: Future) -> Iterator[Callable]:
    """Yield a function that waits for a given micro-batch, and stop the job's query on exit."""
    while not spark.streams.active and not job.done():
        time.sleep(0.1)
    (query,) = spark.streams.active

    def wait_for(batch: int) -> None:
        while not any(
            progress.batchId == batch and progress.numInputRows
            for progress in query.recentProgress
        ):
            query.processAllAvailable()

    try:
        yield wait_for
    finally:
        query.stop()


@pytest.fixture
def interrupted_run(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that fails a job between a write and its commit, then restarts it.

    The input rows arrive out of order across three files.
    """

    def run(job_name: str):
        (source, target), output_dir = STREAMING_JOBS[job_name], str(tmp_path / "out")
        tables = {table: brute_force.load(awkward_dir, table) for table in TABLES}
        rows = tables[source]
        data_dir = write_tables(tmp_path / "data", **(tables | {source: rows[0::3]}))
        append_part_file(data_dir, source, rows[1::3])
        original_write = AppendTable.write

        def write_then_fail(table, batch_df, batch):
            original_write(table, batch_df, batch)
            if batch == 1 and table.path.startswith(f"{output_dir}/{target}"):
                raise RuntimeError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(AppendTable, "write", write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                jobs()[job_name](
                    spark, data_dir, output_dir, TriggerOptions(files_per_batch=1)
                )
        append_part_file(data_dir, source, rows[2::3])
        return jobs()[job_name](
            spark, data_dir, output_dir, TriggerOptions(files_per_batch=1)
        )

    return run


def test_hourly_counts_resume_and_null_timestamps_are_quarantined(
    spark, interrupted_run, awkward_dir, tmp_path
):
    job_name = "stream_outcome_windows"
    assert_matches_sql(interrupted_run(job_name), job_name, awkward_dir)
    events = brute_force.load(awkward_dir, "visit_log")
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine")).select("event_id")
    assert_rows_equal(
        quarantine, {(row["event_id"],) for row in events if row["visited_at"] is None}
    )


def test_each_snapshot_file_is_ingested_or_rejected_exactly_once(
    spark, interrupted_run, awkward_dir, tmp_path
):
    catalogue = interrupted_run("stream_snapshot_ingest")
    assert_rows_equal(catalogue, brute_force.stream_snapshot_ingest(awkward_dir))
    files = brute_force.load_archive(awkward_dir)
    valid_files = [file for file in files if file.readable and file.nodes]
    components = spark.read.parquet(str(tmp_path / "out/components")).select("path")
    assert_rows_equal(
        components,
        [(file.path,) for file in valid_files for _ in file.nodes + file.edges],
    )
    rejected = spark.read.parquet(str(tmp_path / "out/quarantine")).where(
        "problem IS NOT NULL"
    )
    assert_rows_equal(
        rejected.select("path"),
        [(file.path,) for file in files if file not in valid_files],
    )


def test_events_are_counted_exactly_once_regardless_of_lateness(spark, tmp_path):
    first_event = make_event(1, 1, 0)
    data_dir = write_tables(
        tmp_path / "data", visit_log=[first_event, make_event(2, 1, 600)]
    )
    stream_outcome_windows(spark, data_dir, str(tmp_path))
    append_part_file(
        data_dir,
        "visit_log",
        [
            first_event,
            make_event(3, 1, 5, arrived_at=at(610)),
            make_event(4, 1, -60_000),
        ],
    )
    hourly_counts = stream_outcome_windows(spark, data_dir, str(tmp_path))
    expected = [
        (at(0), 2, 0, 0, 0, 1),
        (at(600), 1, 0, 0, 0, 0),
        (at(-60_000), 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(hourly_counts, expected)
    assert not (tmp_path / "checkpoint" / "state").exists()


@pytest.mark.parametrize("name", list(STREAMING_JOBS)[1:6])
def test_very_late_row_does_not_trigger_full_history_scan(spark, tmp_path, name):
    source = STREAMING_JOBS[name][0]
    history_size = 60_000

    def make_row(row_id: int, time_index: int) -> dict:
        if source == "node_changes":
            return change(
                row_id, "upsert", node(1, float(time_index), True), time_index
            )
        walker_fields = {
            "run_id": time_index // 20_000,
            "walker_id": time_index // 4,
            "step": time_index % 4,
        }
        return make_event(row_id, 1, 11 * time_index, next_id=1, **walker_fields)

    baseline_nodes = [
        node(id, float(id))
        for id in range(history_size if source == "node_changes" else 1)
    ]
    tables = {
        source: [make_row(2 * n, n) for n in range(history_size)],
        "baseline_nodes": baseline_nodes,
    }
    data_dir = write_tables(
        tmp_path / "data", observed_nodes=[node(1, valuable=True)], **tables
    )
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            jobs()[name],
            spark,
            data_dir,
            None,
            TriggerOptions(interval="100 milliseconds"),
        )
        with following(spark, job) as wait_for:
            wait_for(batch=0)
            with recorded(spark, tmp_path / "log") as metrics:
                append_part_file(
                    data_dir,
                    source,
                    [make_row(7, 3), make_row(2 * history_size, history_size)],
                )
                wait_for(batch=1)
    assert 0 < metrics.rows_read < history_size / 4


def test_interval_trigger_processes_new_input_until_stopped(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", visit_log=[make_event(1, 1)])
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            stream_walker_state,
            spark,
            data_dir,
            None,
            TriggerOptions(interval="1 second"),
        )
        with following(spark, job) as wait_for:
            wait_for(batch=0)
            append_part_file(data_dir, "visit_log", [make_event(2, 5, step=1)])
            wait_for(batch=1)
    assert_rows_equal(job.result(), [(1, 1, 2, 0, None, 0, 5)])


def test_late_event_merges_two_bursts(spark, tmp_path):
    events = [
        make_event(event_id, 1, minutes)
        for event_id, minutes in enumerate([-30, -8, 0, 20, 30.1])
    ]
    data_dir = write_tables(
        tmp_path / "data", observed_nodes=[node(1, valuable=True)], visit_log=events
    )
    assert stream_vertex_bursts(spark, data_dir, str(tmp_path)).count() == 4
    append_part_file(data_dir, "visit_log", [make_event(9, 1, 10, run_id=2)])
    append_part_file(data_dir, "visit_log", [make_event(10, 2, 10)])
    bursts = stream_vertex_bursts(
        spark, data_dir, str(tmp_path), TriggerOptions(files_per_batch=1)
    )
    expected = [(-30, -30, 1, 1), (-8, 20, 4, 2), (30.1, 30.1, 1, 1)]
    assert_rows_equal(
        bursts, [(1, at(start), at(end), *counts) for start, end, *counts in expected]
    )


def test_late_failure_invalidates_subsequent_steps(spark, tmp_path):
    nodes = [node(1, valuable=True), node(2, valuable=True)]
    events = [make_event(10 + step, 1, step=step, match_id=1) for step in range(4)]
    data_dir = write_tables(
        tmp_path / "in", baseline_nodes=nodes, observed_nodes=nodes, visit_log=events
    )
    assert_rows_equal(
        stream_walker_state(spark, data_dir, str(tmp_path)), [(1, 1, 4, 4, None, 0, 1)]
    )
    append_part_file(data_dir, "visit_log", [make_event(5, 2, step=1, match_id=77)])
    append_part_file(data_dir, "visit_log", [])
    walkers = stream_walker_state(
        spark, data_dir, str(tmp_path), TriggerOptions(files_per_batch=1)
    )
    assert_rows_equal(walkers, [(1, 1, 2, 1, 1, 2, 2)])
