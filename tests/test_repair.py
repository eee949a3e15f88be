"""Tests for repairing a snapshot with too many records to broadcast."""

import math

import pytest

from tests.support.builders import action, frame, node, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.events import recorded
from tests.support.settings import LARGE_SCALE_CONF, configured
from walkmatch.operators.graph import Snapshot
from walkmatch.operators.repair import repair
from walkmatch.runtime import limits
from walkmatch.schemas import ACTION_ROWS, NODE_ROWS
from walkmatch.sources.tables import DataFolder


def make_action_with_endpoints(source: dict, target: dict) -> dict:
    return {
        **action(source["id"], target["id"]),
        "from_node": source,
        "to_node": target,
    }


def test_valid_actions_are_written_without_a_shuffle(spark, tmp_path):
    nodes = [node(id, id / 7) for id in range(1000)]
    actions = [
        make_action_with_endpoints(nodes[n % 1000], nodes[n * n % 997])
        for n in range(20_000)
    ]
    stale_action = make_action_with_endpoints(nodes[1], node(2, -1.0))
    data_dir = write_tables(
        tmp_path, observed_nodes=nodes, observed_actions=[*actions, stale_action]
    )
    with configured(spark, {**LARGE_SCALE_CONF, limits.BROADCAST_ROWS_KEY: "100"}):
        repaired = repair(DataFolder(spark, data_dir).snapshot("observed"))
        with recorded(spark, tmp_path / "log") as metrics:
            result = repaired.snapshot.actions.toArrow().sort_by("seq")
    assert result["to_node"].to_pylist() == [
        *(row["to_node"] for row in actions),
        nodes[2],
    ]
    assert metrics.bytes_shuffled < len(actions)


def test_actions_are_not_split_when_filter_is_saturated(spark, tmp_path):
    default_node = node(1)
    actions = [
        make_action_with_endpoints(default_node, node(1, -1.0)),
        make_action_with_endpoints(default_node, node(1, valuable=None)),
    ] * 500
    data_dir = write_tables(
        tmp_path, observed_nodes=[default_node], observed_actions=actions
    )
    with configured(spark, {**LARGE_SCALE_CONF, limits.BROADCAST_ROWS_KEY: "2"}):
        repaired = repair(DataFolder(spark, data_dir).snapshot("observed"))
        with recorded(spark, tmp_path / "log") as metrics:
            result = repaired.snapshot.actions.toArrow()
    assert result["to_node"].to_pylist() == [default_node] * len(actions)
    assert metrics.rows_read < 2 * len(actions)


@pytest.mark.parametrize("broadcast_rows", ["0", "1", "1000"])
def test_canonicalizes_embedded_nodes_and_preserves_unknown_endpoints(
    spark, tmp_path, broadcast_rows
):
    zero_node = node(1, 0.0)
    default_node = node(2)
    unknown_node = node(9, valuable=None)
    actions = [
        make_action_with_endpoints(node(1, -0.0), default_node),
        make_action_with_endpoints(node(2, valuable=None), node(2, current_depth=None)),
        {
            **make_action_with_endpoints(node(2, valuable=None), unknown_node),
            "to_id": 3,
        },
        {
            **make_action_with_endpoints(default_node, node(4, valuable=None)),
            "from_node": None,
        },
    ]
    data_dir = write_tables(
        tmp_path, observed_nodes=[zero_node, default_node], observed_actions=actions
    )
    with configured(spark, {limits.BROADCAST_ROWS_KEY: broadcast_rows}):
        result = repair(
            DataFolder(spark, data_dir).snapshot("observed")
        ).snapshot.actions.toArrow()
    endpoints = [
        (row["from_node"], row["to_node"]) for row in result.sort_by("seq").to_pylist()
    ]
    assert endpoints == [
        (zero_node, default_node),
        (default_node, default_node),
        (default_node, unknown_node),
        (default_node, node(4)),
    ]
    assert repr(endpoints[0][0]["stored_value"]) == "0.0"


def test_findings_are_computed_in_one_pass_over_records(spark, as_if_large, tmp_path):
    nodes = [node(id, id / 7) for id in range(10_000)]
    actions = [
        make_action_with_endpoints(node(n % 10, -1.0), node(-1)) for n in range(500)
    ]
    data_dir = write_tables(tmp_path, observed_nodes=nodes, observed_actions=actions)
    with recorded(spark, tmp_path / "repair") as repair_metrics:
        repaired = repair(DataFolder(spark, data_dir).snapshot("observed"))
    with recorded(spark, tmp_path / "report") as report_metrics:
        findings = repaired.findings.select("id", "rewritten").toArrow()
    assert_rows_equal(findings, [(-1, 0), *((id, 50) for id in range(10))])
    # The nodes and their canonical records are each scanned once. All other tables are far smaller.
    assert repair_metrics.rows_read < 3 * len(nodes)
    assert (report_metrics.rows_read, report_metrics.bytes_shuffled) == (
        len(findings),
        0,
    )


def test_sort_aggregate_runs_only_on_non_null_witness_rows(spark, tmp_path):
    actions = [
        make_action_with_endpoints(node(1, -1.0), node(2)),
        {**make_action_with_endpoints(node(1), node(1)), "to_id": 2},
    ]
    data_dir = write_tables(
        tmp_path, observed_nodes=[node(1)], observed_actions=actions
    )
    with recorded(spark, tmp_path / "log") as metrics:
        repair(DataFolder(spark, data_dir).snapshot("observed"))
    sort_agg_plans = [plan for plan in metrics.plans if "SortAggregate" in plan]
    assert sort_agg_plans and all(
        "isnotnull(witness" in plan for plan in sort_agg_plans
    )


def test_handles_null_ids_duplicate_rows_and_tied_recovery_candidates(
    spark, either_size
):
    default_node = node(1)
    actions = [
        make_action_with_endpoints(node(2, -0.0), node(2, 5.0)),
        make_action_with_endpoints(node(2, 5.0), node(2, 0.0)),
        make_action_with_endpoints(node(3, 7.0), node(3, math.nan)),
        make_action_with_endpoints(node(3, math.nan), node(1, None)),
        {
            **make_action_with_endpoints(default_node, default_node),
            "from_id": 3,
            "to_node": None,
        },
        {
            **make_action_with_endpoints(default_node, default_node),
            "from_id": None,
            "to_id": 4,
        },
    ]
    nodes = frame(spark, NODE_ROWS, [{**default_node, "seq": 7}] * 2)
    duplicated_actions = frame(
        spark, ACTION_ROWS, [{**row, "seq": seq} for seq, row in enumerate(actions)] * 2
    )
    repaired = repair(Snapshot(nodes, duplicated_actions))
    assert_rows_equal(
        repaired.findings.selectExpr(
            "id", "source", "rewritten", "string(stored_value)"
        ),
        [
            (None, "unknown", 0, None),
            (1, "declared", 4, "0.01"),
            (2, "recovered", 4, "-0.0"),
            (3, "recovered", 4, "NaN"),
            (4, "unknown", 0, None),
        ],
    )
    assert_rows_equal(
        repaired.snapshot.nodes.select("seq", "id"), [(7, 1), (8, 2), (9, 3)]
    )
    assert repaired.snapshot.actions.count() == 2 * len(actions)
    assert_rows_equal(repair(repaired.snapshot).findings.select("id"), [(None,), (4,)])
