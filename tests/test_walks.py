import math
import random
from bisect import bisect_right
from collections import defaultdict
from itertools import pairwise

import pytest

from tests.support.brute_force import Network, count_outcomes, load
from tests.support.builders import action, frame, node, write_tables
from tests.support.compare import assert_rows_equal, to_row_tuples
from tests.support.settings import LARGE_SCALE_CONF, configured
from walkmatch.operators.visits import summarize_visited_vertices
from walkmatch.plans import walks
from walkmatch.plans.matches import match_sample
from walkmatch.plans.runs import walk_match_visit_log
from walkmatch.runtime import limits
from walkmatch.sinks.batches import AppendTable


def write_graph(
    directory, ids, edges, baseline_valuable, observed_valuable, starts
) -> str:
    """Write baseline and observed snapshots in which each vertex matches only itself."""
    return write_tables(
        directory,
        baseline_nodes=[node(id, float(id), id in baseline_valuable) for id in ids],
        observed_nodes=[
            node(id, float(id), id in observed_valuable, props=id) for id in ids
        ],
        observed_actions=[action(*edge) for edge in edges],
        walk_starts=[
            {"walker_id": walker_id, "id": id} for walker_id, id in enumerate(starts)
        ],
    )


def compute_ks_statistic(sample: list[int], population: list[int]) -> float:
    """Return the Kolmogorov-Smirnov statistic: the maximum distance between the empirical CDFs."""
    a, b = sorted(sample), sorted(population)
    return max(
        abs(bisect_right(a, x) / len(a) - bisect_right(b, x) / len(b)) for x in {*a, *b}
    )


def test_walks_continue_on_success_halt_on_failure_and_merge(spark, tmp_path):
    edges = [(1, 2), (2, 3), (11, 12), (12, 0), (21, 23), (22, 23), (31, 99), (99, 33)]
    ids = [0, 1, 2, 3, 11, 12, 21, 22, 23, 31, 33]
    starts = [1, 1, 11, 21, 22, 31, None]
    data_dir = write_graph(
        tmp_path, ids, edges, [0, 2, 23, 33], [0, 2, 12, 23, 33], starts
    )
    expected = [
        (0, 1, "not_valuable", None),
        (1, 2, "success", None),
        (2, 3, "not_valuable", "sink"),
        (0, 11, "not_valuable", None),
        (1, 12, "failure", "halt"),
        (0, 21, "not_valuable", None),
        (0, 22, "not_valuable", None),
        (1, 23, "success", "sink"),
        (0, 31, "not_valuable", None),
        (1, 99, "no_match", None),
        (2, 33, "success", "sink"),
    ]
    visits = walk_match_visit_log(spark, data_dir)
    assert_rows_equal(visits.select("step", "id", "outcome", "stop_reason"), expected)


def test_step_limit_is_inclusive_and_revisits_are_counted(spark, tmp_path):
    visits = walk_match_visit_log(
        spark, write_graph(tmp_path, [1], [(1, 1)], [1], [1], [1])
    )
    assert_rows_equal(
        visits, [(s, 1, 1, "success", 1, "cap" if s == 2 else None) for s in range(3)]
    )


def test_trapped_walkers_reach_high_step_limit_in_few_batches(spark, tmp_path):
    rng = random.Random(1)
    random_edges = [(src, rng.randrange(30)) for src in range(30) for _ in range(3)]
    same_value_nodes = [node(id, 0.5, id != 2000) for id in range(2000, 2400)]
    data_dir = write_tables(
        tmp_path / "data",
        baseline_nodes=[*same_value_nodes, node(5, 7.0, True)],
        observed_nodes=[
            node(40, 0.5, True),
            node(5, 7.0, True),
            *map(node, range(1500)),
        ],
        observed_actions=[
            action(*edge) for edge in [*random_edges, (40, 41), (41, 40)]
        ],
        walk_starts=[{"walker_id": id, "id": id} for id in (0, 1, 2, 40)],
    )
    expected = Network.load(data_dir).walk([0, 1, 2, 40])
    assert expected[-1][0] == 3000 and min(count_outcomes(expected)) > 0
    assert_rows_equal(
        walk_match_visit_log(spark, data_dir, str(tmp_path / "out")), expected
    )
    assert len(list((tmp_path / "out" / "visits").iterdir())) < 12


def test_batch_count_does_not_grow_with_number_of_small_traps(spark, tmp_path):
    ids, batch_counts = range(200), []
    for num_cycles in (1, 100):
        edges = [(id, id ^ 1) for id in ids[: 2 * num_cycles]]
        starts = ids[: 2 * num_cycles : 2]
        data_dir = write_graph(
            tmp_path / f"data{num_cycles}", ids, edges, ids, ids[::3], starts
        )
        with configured(spark, {limits.TASK_ROWS_KEY: "100"}):
            visits = walk_match_visit_log(
                spark, data_dir, str(tmp_path / f"out{num_cycles}")
            )
        assert_rows_equal(visits, Network.load(data_dir).walk(starts))
        batch_counts.append(
            len(list((tmp_path / f"out{num_cycles}" / "visits").iterdir()))
        )
    assert batch_counts == [5, 5]


def test_walk_resumes_after_interruption_between_small_and_large_traps(
    spark, tmp_path, monkeypatch
):
    ids, original_write = range(55), AppendTable.write
    edges = [(0, 1), (1, 0), *pairwise([*ids[2:], 2])]
    data_dir = write_graph(tmp_path / "data", ids, edges, ids, ids, [0, 2])

    def fail_after_trap_check(table, batch_df, batch):
        original_write(table, batch_df, batch)
        if batch == 80:
            raise InterruptedError

    monkeypatch.setattr(AppendTable, "write", fail_after_trap_check)
    with configured(spark, {limits.TASK_ROWS_KEY: "20"}):
        with pytest.raises(InterruptedError):
            walk_match_visit_log(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            walk_match_visit_log(spark, data_dir, str(tmp_path)),
            Network.load(data_dir).walk([0, 2]),
        )


def test_summarizes_visited_vertices(spark, tmp_path):
    data_dir = write_graph(tmp_path, [], [(1, 2), (2, 1), (3, 4)], [], [], [1, 3])
    visited = summarize_visited_vertices(
        walks.random_walk(spark, data_dir, max_steps=2)
    )
    expected = [
        (1, 2, 3, 2, True),
        (2, 1, 2, 1, True),
        (3, 1, 1, 4, True),
        (4, 1, 2, None, False),
    ]
    assert_rows_equal(visited, expected)


def test_walk_halts_on_custom_attribute_predicate(spark, tmp_path):
    data_dir = write_graph(tmp_path, range(6), list(pairwise(range(6))), [], [1], [0])
    visits = walks.walk_until(
        spark, data_dir, condition="props > 1 AND stored_value < 10", max_steps=3
    )
    assert_rows_equal(visits, [(0, 0, 1, None), (1, 1, 2, None), (2, 2, None, "halt")])


def test_vertex_sample_is_uniform_with_replacement(spark, sample_dir):
    ids = list(Network.load(sample_dir).observed)
    walker_ids, sampled_ids = zip(
        *to_row_tuples(walks.vertex_sample(spark, sample_dir, seed=5))
    )
    assert sorted(walker_ids) == list(range(len(ids)))
    assert abs(len(set(sampled_ids)) - (1 - 1 / math.e) * len(ids)) < 2 * math.sqrt(
        len(ids)
    )
    assert compute_ks_statistic(sampled_ids, ids) < 3 / math.sqrt(len(ids))


def test_neighbor_sample_is_weighted_by_parallel_edges(spark, tmp_path):
    targets = [1, 2, 2, 2, 3]
    data_dir = write_graph(
        tmp_path, [], [(1, dst) for dst in targets], [], [], [1] * 4000
    )
    sampled_ids = [
        row.next_id for row in walks.neighbor_sample(spark, data_dir).collect()
    ]
    assert len(sampled_ids) == 4000 and compute_ks_statistic(
        sampled_ids, targets
    ) < 3 / math.sqrt(4000)


def test_match_sample_is_unbiased(spark, sample_dir):
    network = Network.load(sample_dir)
    rows = to_row_tuples(match_sample(spark, sample_dir))
    assert sorted(row[0] for row in rows) == sorted(network.observed)
    samples = []
    for id, n_matches, match_id in rows:
        candidates = [match["id"] for match in network.matches(id)]
        assert n_matches == len(candidates) and match_id in (candidates or [None])
        samples += [(match_id, candidates)] if candidates else []
    expected_hits = sum(1 / len(candidates) for _, candidates in samples)
    for selector in (min, max, lambda ids_by_value: ids_by_value[0]):
        hits = sum(match_id == selector(candidates) for match_id, candidates in samples)
        assert abs(hits - expected_hits) < 2 * math.sqrt(len(samples))
    with configured(spark, LARGE_SCALE_CONF):
        assert_rows_equal(match_sample(spark, sample_dir), rows)


def test_independent_walks_follow_edges_uniformly(spark, sample_dir):
    network = Network.load(sample_dir)
    rows = to_row_tuples(walks.independent_walks(spark, sample_dir))
    starts = [(row["walker_id"], row["id"]) for row in load(sample_dir, "walk_starts")]
    assert sorted(row[:2] for row in rows) == sorted(
        s for s in starts if s[1] is not None
    )
    sampled_targets = defaultdict(list)
    for _, start, path, stop_reason in rows:
        assert path[0] == start and stop_reason == (
            "cap" if network.targets[path[-1]] else "sink"
        )
        assert len(path) == 9 or (stop_reason == "sink" and len(path) < 9)
        for src, dst in pairwise(path):
            sampled_targets[src].append(dst)
    for src, targets in sampled_targets.items():
        assert set(targets) <= set(network.targets[src])
        assert compute_ks_statistic(targets, network.targets[src]) < 3 / math.sqrt(
            len(targets)
        )
    with configured(spark, {**LARGE_SCALE_CONF, limits.BROADCAST_ROWS_KEY: "3000"}):
        assert_rows_equal(walks.independent_walks(spark, sample_dir), rows)
