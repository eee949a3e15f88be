"""Walk-and-match jobs for a single snapshot pair or for every site in an archive."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walkmatch.operators.audit import require_nodes
from walkmatch.operators.graph import to_edges, to_vertices
from walkmatch.operators.terrain import Terrain
from walkmatch.operators.visits import summarize_visited_vertices
from walkmatch.operators.walk_match import (
    build_match_hazards,
    get_run_visits,
    sweep_settings,
    walk_and_match,
)
from walkmatch.operators.walks import MergingWalk, unfinished
from walkmatch.runtime import files
from walkmatch.runtime.scratch import store
from walkmatch.runtime.session import run_concurrently
from walkmatch.schemas import SIDES
from walkmatch.settings import RunSettings
from walkmatch.sinks.batches import AppendTable
from walkmatch.sinks.output import OutputFolder, get_default_output_folder
from walkmatch.sinks.reports import write_report, write_reports
from walkmatch.sources.archive import SITE_SIDE, DecodedArchive, read_archive
from walkmatch.sources.components import split_components
from walkmatch.sources.snapshots import choose_snapshot
from walkmatch.sources.tables import DataFolder

VISITS_SCHEMA = "step int, id bigint, match_id bigint, outcome string, next_id bigint, stop_reason string"

_COUNT_COLUMNS = ("successes", "failures")


def _load_snapshot_pair(
    spark: SparkSession, baseline: str, observed: str, format: str
) -> tuple[list[DataFrame], dict[str, DataFrame]]:
    """Load both vertex tables, the observed edges and, for file formats, the ``skipped`` table."""
    baseline_choice = choose_snapshot(spark, baseline, format, edges=False)
    observed_choice = choose_snapshot(spark, observed, format)
    require_nodes(
        baseline=baseline_choice.snapshot.nodes, observed=observed_choice.snapshot.nodes
    )
    vertices = [
        to_vertices(choice.snapshot.nodes)
        for choice in (baseline_choice, observed_choice)
    ]
    graph_tables = [*vertices, to_edges(observed_choice.snapshot.actions, keep=["seq"])]
    if observed_choice.skipped is None:
        return graph_tables, {}
    baseline_skipped, observed_skipped = (
        c.skipped.withColumn("side", F.lit(s))
        for c, s in zip((baseline_choice, observed_choice), SIDES)
    )
    return graph_tables, {"skipped": baseline_skipped.union(observed_skipped)}


def run_report(
    spark: SparkSession,
    baseline: str,
    observed: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
    format: str = "tables",
) -> DataFrame:
    """Walk the snapshot at one location, check it against another, and write results.yaml.

    Returns one row with the numbers of ``successes`` and ``failures``. If a snapshot is missing or
    has no nodes, this raises ``SnapshotError`` and writes nothing. ``format`` is that of
    ``sources.snapshots.choose_snapshot``, and unreadable files are listed in ``<output>/skipped``.
    Without ``output`` the results go to the warehouse.
    """
    graph_tables, reports = _load_snapshot_pair(spark, baseline, observed, format)
    tables = {"counts": walk_and_match(*graph_tables, settings), **reports}
    folder = OutputFolder(
        spark,
        output or get_default_output_folder(spark, "run_report", baseline, observed),
    )
    counts = folder.write_all(tables)["counts"]
    write_report(counts, folder.folder)
    return counts


def walk_match_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Count the successes and failures of random walkers, and write them to results.yaml."""
    baseline, observed = (files.join_path(data_dir, side) for side in SIDES)
    return run_report(
        spark, baseline, observed, OutputFolder(spark, output).folder, settings
    )


def trace_run(
    spark: SparkSession,
    baseline: str,
    observed: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
    format: str = "tables",
) -> DataFrame:
    """Run the same job as ``run_report`` and also record every visited machine.

    Returns the ``<output>/visited`` table; see ``visits.summarize_visited_vertices``.
    results.yaml contains the totals of its ``successes`` and ``failures`` columns.
    """
    graph_tables, reports = _load_snapshot_pair(spark, baseline, observed, format)
    tables = {
        "visited": summarize_visited_vertices(get_run_visits(*graph_tables, settings)),
        **reports,
    }
    folder = OutputFolder(
        spark,
        output or get_default_output_folder(spark, "trace_run", baseline, observed),
    )
    visited = folder.write_all(tables)["visited"]
    totals = visited.selectExpr(
        *[f"coalesce(sum({name}), 0) AS {name}" for name in _COUNT_COLUMNS]
    )
    write_report(totals, folder.folder)
    return visited


def run_footprint(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """List every machine visited by the main job's walkers, with its visit outcomes."""
    baseline, observed = (files.join_path(data_dir, side) for side in SIDES)
    return trace_run(
        spark, baseline, observed, OutputFolder(spark, output).folder, settings
    )


def walk_settings_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[float] = (0.99, 0.999, 0.9999),
    walkers: Sequence[int] = (10, 100, 1000),
) -> DataFrame:
    """Run a parameter sweep over match thresholds and walker counts."""
    data = DataFolder(spark, data_dir)
    require_nodes(**{side: data.table(f"{side}_nodes") for side in SIDES})
    edges = data.edges("observed", keep=["seq"])
    return sweep_settings(*map(data.vertices, SIDES), edges, thresholds, walkers)


def _register_output_folder(folder: OutputFolder, run_metadata: dict) -> None:
    """Write the metadata for a new run, or check that it matches when resuming an existing one."""
    path = folder.path("run.json")
    if not files.exists(folder.spark, folder.path("visits")):
        files.write_text(folder.spark, path, json.dumps(run_metadata, indent=2))
    elif json.loads(files.read_text(folder.spark, path)) != run_metadata:
        raise ValueError(f"{folder.folder} holds a run with other inputs or settings")


def walk_match_visit_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Walk and match from all given start vertices, logging every visit to a table.

    Visits are appended to ``<output>/visits`` in batches. Rerunning with the same ``output``
    resumes from the last complete batch.
    """
    data = DataFolder(spark, data_dir)
    folder = OutputFolder(spark, output)
    require_nodes(**{side: data.table(f"{side}_nodes") for side in SIDES})
    _register_output_folder(folder, {"data": str(data_dir), **asdict(settings)})
    visit_log = AppendTable(spark, folder.path("visits"), VISITS_SCHEMA)

    starts, first_step = data.table("walk_starts").select("id"), 0
    if batches := visit_log.batches():
        active_walkers = store(
            unfinished(visit_log.read(batches[-1:])), step="min(step)"
        )
        if not active_walkers.rows:
            return visit_log.read()
        starts, first_step = (
            active_walkers.frame.select("id"),
            active_walkers.metrics["step"],
        )

    stop_conditions, walk_graph, frontier = run_concurrently(
        spark,
        lambda: build_match_hazards(*map(data.vertices, SIDES), [settings.threshold]),
        lambda: Terrain.build(data.edges("observed", keep=["seq"])),
        lambda: store(
            starts.distinct().withColumn("threshold", F.lit(float(settings.threshold)))
        ),
    )
    walk = MergingWalk(walk_graph, stop_conditions, settings.seed)
    for step, batch in walk.legs(
        frontier, settings.visit_multiple * stop_conditions.vertices.rows, first_step
    ):
        visit_log.write(batch.frame.distinct(), step)
    return visit_log.read()


def _get_site_status(selected_files: DataFrame) -> DataFrame:
    """Return one row per site with the selected path for each side and a validation status."""
    sites = selected_files.groupBy("site_id").agg(
        *[
            F.expr(f"max(path) FILTER (WHERE side = '{side}') AS {side}_path")
            for side in SIDES
        ],
        F.expr(f"min(n_nodes) FILTER (WHERE side IN {SIDES}) AS fewest_nodes"),
    )
    return sites.selectExpr(
        "* EXCEPT (fewest_nodes)",
        """CASE WHEN baseline_path IS NULL OR observed_path IS NULL THEN 'missing'
                WHEN fewest_nodes = 0 THEN 'invalid'
                ELSE 'ok' END AS status""",
    )


def run_site_reports(
    spark: SparkSession,
    snapshots: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
    format: str = "table",
) -> DataFrame:
    """Walk and match every site in an archive, using the first readable snapshot of each side.

    ``snapshots`` and ``format`` are passed to ``sources.archive.read_archive``. Returns one row per
    site, also written to ``<output>/sites``. Sites whose ``status`` is ``missing`` or ``invalid``
    have null counts. The others get a text report in ``<output>/reports``. Files that are
    unreadable or belong to no site are listed in ``<output>/skipped``. ``output`` defaults to a
    directory in the warehouse.
    """
    archive = DecodedArchive.decode(
        read_archive(spark, snapshots, format), node_copies=False
    )
    sites = store(
        _get_site_status(archive.first_readable().where("site_id IS NOT NULL"))
    ).frame
    selected_paths = sites.where("status = 'ok'").selectExpr(
        "explode(array(baseline_path, observed_path)) AS path"
    )
    nodes, actions, _ = split_components(
        archive.components_of(selected_paths), *SITE_SIDE
    )
    projected_nodes = nodes.select(*SITE_SIDE, "seq", "id", "stored_value", "valuable")
    folder = OutputFolder(
        spark, output or get_default_output_folder(spark, "run_site_reports", snapshots)
    )
    vertices, _ = run_concurrently(
        spark,
        lambda: store(to_vertices(projected_nodes, by=SITE_SIDE)).frame,
        lambda: folder.write("skipped", archive.skipped()),
    )
    baseline, observed = (vertices.where(f"side = '{side}'") for side in SIDES)
    edges = to_edges(actions.where("side = 'observed'"), keep=["site_id", "seq"])
    counts = walk_and_match(baseline, observed, edges, settings, by=["site_id"])
    sites_with_counts = sites.join(counts, "site_id", "left").selectExpr(
        *sites.columns,
        *[
            f"IF(status = 'ok', coalesce({name}, 0), NULL) AS {name}"
            for name in _COUNT_COLUMNS
        ],
    )
    result = folder.write("sites", sites_with_counts)
    write_reports(result.where("status = 'ok'"), "site_id", folder.path("reports"))
    return result


def site_reports_from_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Select and validate snapshots, then walk, match and report for every site in the archive."""
    archive_path = DataFolder(spark, data_dir).path("snapshot_files")
    return run_site_reports(
        spark, archive_path, OutputFolder(spark, output).folder, settings
    )
