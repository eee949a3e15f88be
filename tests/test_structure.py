"""Tests for graph algorithms on worst-case topologies: long chains, cycles and hubs."""

import random
from itertools import pairwise, permutations

import pytest

from tests.support import brute_force
from tests.support.builders import action, node, write_tables
from tests.support.compare import assert_rows_equal
from tests.support.events import recorded
from tests.support.settings import configured
from walkmatch.plans import structure
from walkmatch.runtime import limits


@pytest.fixture(scope="module")
def stringy_dir(tmp_path_factory) -> str:
    """Write one-way and two-way chains, a cycle and a chain of small cycles, 300 vertices each."""
    rng = random.Random(1)
    two_way, cycle = (
        rng.sample(range(start, start + 300), 300) for start in (1000, 2000)
    )
    edges = [*pairwise(range(300)), *pairwise(two_way), *pairwise(two_way[::-1])]
    edges += [
        *pairwise([*cycle, cycle[0]]),
        *pairwise(range(3000, 3300)),
        (two_way[-1], 299),
    ]
    edges += [(id + 2, id) for id in range(3000, 3298, 3)]
    return write_tables(
        tmp_path_factory.mktemp("stringy"),
        observed_nodes=[node(id, valuable=True) for id in (299, cycle[0], 3299, 5000)],
        observed_actions=[action(*edge, cost=rng.random()) for edge in edges],
        walk_starts=[
            {"walker_id": id, "id": id} for id in (0, two_way[0], cycle[5], 3000)
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "reachable_from_starts",
        "trap_vertices",
        "cheapest_route_to_valuable",
        "weak_components",
        "cycle_groups",
    ],
)
def test_join_based_traversal_of_long_chains_needs_fewer_jobs_than_hops(
    spark, stringy_dir, tmp_path, name
):
    with configured(spark, {limits.TASK_ROWS_KEY: "0"}), recorded(
        spark, tmp_path / "log"
    ) as metrics:
        result = getattr(structure, name)(spark, stringy_dir)
    assert_rows_equal(result, getattr(brute_force, name)(stringy_dir))
    assert metrics.jobs < 200 and not any("Arrow" in plan for plan in metrics.plans)


def test_cycles_too_dense_to_prune_are_split_by_pivots(spark, tmp_path):
    rng = random.Random(2)
    cliques = [rng.sample(range(10 * n, 10 * n + 10), 5) for n in range(8)]
    edges = [edge for clique in cliques for edge in permutations(clique, 2)]
    edges += [(a[0], b[1]) for a, b in pairwise(cliques)]
    edges += [
        *pairwise([cliques[3][2], 100, 101, 102, cliques[2][3]]),
        (cliques[7][0], 103),
    ]
    data_dir = write_tables(
        tmp_path, observed_actions=[action(*edge) for edge in edges]
    )
    assert_rows_equal(
        structure.cycle_groups(spark, data_dir), brute_force.cycle_groups(data_dir)
    )


def test_walk_rank_is_accurate_for_small_ranks_and_slowly_converging_cycles(
    spark, tmp_path
):
    edges = [
        *pairwise(range(14)),
        (13, 11),
        *((id, 0) for id in range(20, 60)),
        (70, 0),
    ]
    data_dir = write_tables(
        tmp_path,
        observed_nodes=[node(id) for id in range(20, 60)],
        observed_actions=[
            action(*edge) for edge in edges + [(id, 99) for id in range(8)] * 9
        ],
    )
    assert_rows_equal(
        structure.walk_rank(spark, data_dir),
        brute_force.walk_rank(data_dir),
        tolerance=0.01,
    )
