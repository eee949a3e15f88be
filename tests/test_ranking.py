"""Tests for ranking a graph that is too large to broadcast."""

import pytest

from tests.support import brute_force
from tests.support.builders import action, node, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.events import recorded
from tests.support.settings import LARGE_SCALE_CONF, configured
from walkmatch.operators.ranking import compute_visit_shares
from walkmatch.plans.structure import walk_rank


def test_shuffle_bytes_per_edge_are_bounded(spark, tmp_path):
    num_vertices, num_edges = 20_000, 40_000
    edges = spark.range(num_edges, numPartitions=3).selectExpr(
        f"IF(id < {num_vertices}, 0, pmod(xxhash64(id), {num_vertices})) AS src",
        f"id % {num_vertices} AS dst",
    )
    with configured(spark, LARGE_SCALE_CONF), recorded(
        spark, tmp_path / "log"
    ) as metrics:
        shares = compute_visit_shares(
            spark.range(num_vertices), edges, restart=0.7
        ).toArrow()["visit_share"]
    assert len(shares) == num_vertices and sum(shares.to_pylist()) == pytest.approx(
        1, rel=1e-9
    )
    assert metrics.bytes_shuffled / num_edges < 270


def test_ranks_graph_where_all_walks_reach_a_dangling_vertex(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        observed_nodes=[node(1), node(2)],
        observed_actions=[action(1, 2), action(2, 3)],
    )
    assert_rows_equal(
        walk_rank(spark, data_dir), brute_force.walk_rank(data_dir), tolerance=1e-6
    )
