"""End-to-end job tests covering settings, outputs, reruns, failures and the CLI."""

import math
import random
from pathlib import Path

import pytest
import yaml
from py4j.protocol import Py4JJavaError

from tests.support import brute_force
from tests.support.builders import (
    action,
    make_component_lines,
    frame,
    node,
    write_tables,
)
from tests.support.compare import assert_rows_equal, to_row_tuples
from tests.support.events import recorded
from tests.support.settings import configured
from walkmatch import cli
from walkmatch.catalog import jobs
from walkmatch.errors import SchemaError, SnapshotError
from walkmatch.plans import logs, runs, snapshots, walks
from walkmatch.runtime import files, limits
from walkmatch.schemas import SIDES
from walkmatch.settings import RunSettings
from walkmatch.sinks.reports import read_report, write_report, write_reports
from walkmatch.sources.tables import DataFolder

COUNTS_SCHEMA = "run_id bigint, successes bigint, failures bigint"


def report(successes: int, failures: int) -> str:
    return f"Successful attacks: {successes}\nUnsuccessful attacks: {failures}\n"


def test_cli_passes_all_settings_and_writes_report(spark, tiny_dir, tmp_path):
    options_file = tmp_path / "options"
    options_file.write_text(
        "--threshold=0.99\n--walkers=30\n--visit-multiple=1\n--seed=7\n"
    )
    snapshot_paths = [f"{tiny_dir}/baseline", f"{tiny_dir}/observed"]
    assert (
        cli.main(
            [
                "run_report",
                *snapshot_paths,
                "--output",
                str(tmp_path),
                f"@{options_file}",
            ]
        )
        == 0
    )
    visits = brute_force.Network.load(tiny_dir).run(0.99, 30, 1, 7)
    assert (tmp_path / "results.yaml").read_text() == report(
        *brute_force.count_outcomes(visits)
    )


def test_cli_saves_result_and_reports_invalid_input(spark, tiny_dir, tmp_path, capsys):
    output_path = str(tmp_path / "sweep")
    assert (
        cli.main(
            [
                "threshold_sweep",
                tiny_dir,
                "--thresholds",
                "0.5",
                "1",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path).select("threshold"), [(0.5,), (1.0,)]
    )
    assert cli.main(["walk_match_report", str(tmp_path)]) == 1
    assert "no table of nodes" in capsys.readouterr().err


def test_report_output_defaults_to_warehouse_dir(spark, tmp_path, caplog):
    data_dir = write_tables(
        tmp_path, baseline_nodes=[node(1)], observed_nodes=[node(1, valuable=True)]
    )
    assert cli.main(["walk_match_report", data_dir]) == 0
    runs.run_report(spark, f"{data_dir}/baseline", f"{data_dir}/observed")
    output_dirs = [
        record.args[-1]
        for record in caplog.records
        if record.name.startswith("walkmatch")
    ]
    assert len(output_dirs) == 2
    for output_dir in output_dirs:
        assert output_dir.startswith(spark.conf.get("spark.sql.warehouse.dir"))
        assert files.read_text(spark, f"{output_dir}/results.yaml") == report(0, 1)


def test_every_job_is_in_the_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in jobs() if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "bad", [{"walkers": -1}, {"visit_multiple": 1.5}, {"threshold": math.nan}]
)
def test_settings_are_validated(bad):
    with pytest.raises(ValueError):
        RunSettings(**bad)


@pytest.mark.parametrize("job", [runs.walk_match_report, runs.walk_match_visit_log])
@pytest.mark.parametrize("filled", ["baseline_nodes", "observed_nodes"])
def test_snapshot_without_nodes_fails_before_writing_output(
    spark, tmp_path, job, filled
):
    data_dir = write_tables(tmp_path / "data", **{filled: [node(1)]})
    with pytest.raises(SnapshotError, match="has no nodes"):
        job(spark, data_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    with pytest.raises(SnapshotError):
        snapshots.snapshot_validate(spark, data_dir, strict=True)


def test_rerun_overwrites_reports(spark, tmp_path):
    reports_dir = str(tmp_path / "many")
    write_reports(
        frame(spark, COUNTS_SCHEMA, [(5, 1, 1), (6, 2, 2)]), "run_id", reports_dir
    )
    write_reports(
        frame(spark, COUNTS_SCHEMA, [(-7, 3, 1), (6, 0, 0)]), "run_id", reports_dir
    )
    reports = [
        read_report(spark, reports_dir, "run_id", run_id) for run_id in (-7, 6, 5)
    ]
    assert reports == [report(3, 1), report(0, 0), None]
    documents = yaml.safe_load_all(
        "".join(map(Path.read_text, Path(reports_dir).glob("*/*.txt")))
    )
    assert {"Successful attacks": 3, "Unsuccessful attacks": 1} in documents

    for counts in ((1, 12345, 678), (1, 3, 1)):
        write_report(frame(spark, COUNTS_SCHEMA, [counts]), str(tmp_path))
    assert (tmp_path / "results.yaml").read_text() == report(3, 1)


def test_failed_write_raises(spark, tmp_path):
    (tmp_path / "file").write_text("")
    counts = frame(spark, COUNTS_SCHEMA, [(1, 3, 1)])
    output_dir = str(tmp_path / "file" / "out")
    with pytest.raises(Py4JJavaError):
        write_report(counts, output_dir)
    with pytest.raises(Py4JJavaError):
        write_reports(counts, "run_id", output_dir)


def test_run_reports_are_written_as_text_and_json(spark, awkward_dir, tmp_path):
    rows = to_row_tuples(
        logs.run_outcome_report(spark, awkward_dir, str(tmp_path), format="json")
    )
    assert_rows_equal(
        spark.read.json(str(tmp_path / "counts"), COUNTS_SCHEMA),
        [row[:3] for row in rows],
    )
    for run_id, *counts, text in rows:
        assert read_report(spark, str(tmp_path / "reports"), "run_id", run_id) == text
        assert text == report(*counts)


def test_builds_site_reports_from_raw_file_directory(spark, tmp_path):
    valid_jsonl = "\n".join(
        make_component_lines([node(1, valuable=True)], [action(1, 1)])
    )
    # One file is deliberately truncated to simulate corrupt input.
    contents = {
        "site-1/baseline/a b.jsonl": valid_jsonl,
        "site-1/observed/a.jsonl": valid_jsonl[:-9],
        "site-1/observed/b/2025/a.jsonl": valid_jsonl,
        "site-2/baseline/a.jsonl": "",
        "site-2/baseline/b.jsonl": valid_jsonl,
        "site-2/observed/é.jsonl": valid_jsonl,
        "site-3/observed/a.jsonl": valid_jsonl,
        "notes.txt": "not a snapshot",
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text(content)
    sites = runs.run_site_reports(
        spark, str(tmp_path / "in"), str(tmp_path), format="json"
    )
    expected = [(1, "ok", 3, 0), (2, "invalid", None, None), (3, "missing", None, None)]
    assert_rows_equal(sites.drop("baseline_path", "observed_path"), expected)
    reports = [
        read_report(spark, str(tmp_path / "reports"), "site_id", site_id)
        for site_id in (1, 2)
    ]
    assert reports == [report(3, 0), None]
    skipped = spark.read.parquet(str(tmp_path / "skipped")).drop("path")
    invalid_path_row = (None, None, "not in a folder site-<id>/<side>")
    assert_rows_equal(
        skipped, [(1, "observed", "line 2: not one JSON object"), invalid_path_row]
    )


def test_processes_sites_above_and_below_task_row_limit(spark, tmp_path):
    rng, rows = random.Random(1), []
    for site_id, size in enumerate([3, 4, 14, 5]):
        for side in SIDES:
            nodes = [node(id, id // 2 / 1, rng.random() < 0.8) for id in range(size)]
            edges = [action(*rng.choices(range(size), k=2)) for _ in range(4 * size)]
            content = "\n".join(make_component_lines(nodes, edges))
            rows.append(
                {
                    "path": f"{site_id}{side}",
                    "site_id": site_id,
                    "side": side,
                    "content": content,
                }
            )
    data_dir = write_tables(tmp_path / "data", snapshot_files=rows)
    with configured(spark, {limits.TASK_ROWS_KEY: "60"}), recorded(
        spark, tmp_path / "log"
    ) as metrics:
        assert_rows_equal(
            runs.site_reports_from_files(spark, data_dir),
            brute_force.site_reports_from_files(data_dir),
        )
    assert all(
        any(marker in plan for plan in metrics.plans)
        for marker in ("MapInArrow", "42:hop")
    )


def test_graph_build_overwrites_tables_and_supports_embedded_endpoints(spark, tmp_path):
    actions = [action(1, 2, from_node=node(5), to_node=node(6)), action(1, 2)]
    data_dir = write_tables(
        tmp_path / "data", observed_nodes=[node(1)], observed_actions=actions
    )
    for use_embedded, edges in ((False, [(1, 2), (1, 2)]), (True, [(5, 6), (1, 2)])):
        snapshots.graph_build(
            spark, data_dir, str(tmp_path), embedded_ends=use_embedded
        )
        assert_rows_equal(spark.read.parquet(str(tmp_path / "observed/edges")), edges)
        vertices = spark.read.parquet(str(tmp_path / "observed/vertices")).select(
            "id", "implicit"
        )
        assert_rows_equal(
            vertices, {(endpoint, endpoint != 1) for edge in edges for endpoint in edge}
        )


def test_repair_preserves_all_actions_and_is_idempotent(spark, awkward_dir, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    snapshots.snapshot_repair(spark, awkward_dir, first_dir)
    assert (
        snapshots.snapshot_repair(spark, first_dir, second_dir)
        .where("source != 'unknown'")
        .isEmpty()
    )
    for name in ("observed_nodes", "observed_actions"):
        input_df, first_df, second_df = (
            DataFolder(spark, d).table(name)
            for d in (awkward_dir, first_dir, second_dir)
        )
        assert (
            first_df.exceptAll(second_df).isEmpty()
            and second_df.exceptAll(first_df).isEmpty()
        )
        assert first_df.count() == first_df.select("seq").distinct().count()
    assert_rows_equal(
        first_df.drop("from_node", "to_node"),
        to_row_tuples(input_df.drop("from_node", "to_node")),
    )
    with pytest.raises(ValueError, match="cannot replace"):
        snapshots.snapshot_repair(spark, first_dir, f"file:{first_dir}/")


def test_report_and_visited_set_come_from_same_walk(spark, awkward_dir, tmp_path):
    runs.trace_run(
        spark, f"{awkward_dir}/baseline", f"{awkward_dir}/observed", str(tmp_path)
    )
    counts = brute_force.count_outcomes(brute_force.Network.load(awkward_dir).run())
    assert (tmp_path / "results.yaml").read_text() == report(*counts)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "visited")),
        brute_force.run_footprint(awkward_dir),
    )


def test_schema_validation_reports_mismatched_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    invalid_df = spark.range(1).selectExpr("CAST(id AS INT) AS seq", "'x' AS id")
    invalid_df.write.mode("overwrite").parquet(f"{data_dir}/observed_nodes.parquet")
    with pytest.raises(
        SchemaError, match=": id is string, not bigint; children is missing"
    ):
        snapshots.snapshot_validate(spark, data_dir)


def test_sampled_subgraph_keeps_isolated_start_vertices(spark, tmp_path):
    starts = [{"walker_id": id, "id": id} for id in (1, 9)]
    data_dir = write_tables(
        tmp_path, observed_actions=[action(1, 2), action(3, 1)], walk_starts=starts
    )
    walks.walk_subgraph(spark, data_dir, str(tmp_path), max_steps=2)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "vertices")), [(1,), (2,), (9,)]
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "edges")), [(1, 2, 1, 1)])
