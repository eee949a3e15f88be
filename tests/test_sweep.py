"""Tests for the walk parameter sweep when walkers are trapped in cycles."""

from tests.support import brute_force
from tests.support.builders import action, node, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.events import recorded
from walkmatch.plans.runs import walk_settings_sweep


def test_counts_trapped_walker_visits_without_materializing_them(spark, tmp_path):
    ids = range(600)
    data_dir = write_tables(
        tmp_path,
        baseline_nodes=[node(id, id + 0.005 * (id % 2), id % 15 > 0) for id in ids],
        observed_nodes=[node(id, float(id), id % 5 == 0) for id in ids],
        observed_actions=[action(id, id - id % 3 + (id + 1) % 3) for id in range(90)],
    )
    with recorded(spark, tmp_path / "log") as metrics:
        sweep = walk_settings_sweep(spark, data_dir).toArrow()
    assert_rows_equal(sweep, brute_force.walk_settings_sweep(data_dir))
    assert metrics.rows_written < sum(sweep["visits"].to_pylist()) / 4
