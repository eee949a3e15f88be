import math
import random
import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support.brute_force import is_match
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, to_row_tuples
from tests.support.events import recorded
from tests.support.settings import LARGE_SCALE_CONF, configured
from walkmatch.functions.similarity import (
    band_cells_sql,
    cell_sql,
    match_radius,
    similarity_score,
    tolerance_sql,
    with_band,
)
from walkmatch.operators import matching
from walkmatch.operators.edge_matching import confirm_edges

VERTICES_SCHEMA = "id bigint, stored_value double, valuable boolean"
EDGES_SCHEMA = "src bigint, dst bigint"


def vertices(spark, values):
    return frame(
        spark,
        VERTICES_SCHEMA,
        [(i, value, i % 3 == 0) for i, value in enumerate(values)],
    )


def generate_skewed_values(seed: int, count: int) -> list[float | None]:
    """Return skewed values (about a third zero, a third within one band of it) plus edge cases."""
    rng = random.Random(seed)
    candidates = [
        (0.0, rng.uniform(-0.0015, 0.0015), rng.randrange(40) / 1000)
        for _ in range(count)
    ]
    return [*map(rng.choice, candidates), None, math.nan, math.inf, 1e300, -5.0 - seed]


def test_score_is_unclamped_and_null_for_missing_or_non_finite_values(spark):
    cases = [
        (0.01, 0.01, 1.0),
        (0.0, 0.0005, 0.9995),
        (0.0, 3.0, -2.0),
        (math.nan, 0.5, None),
        (math.inf, math.inf, None),
        (None, 0.5, None),
    ]
    values = frame(spark, "a double, b double", cases)
    assert_rows_equal(values.select("*", similarity_score("a", "b")), cases)


@given(st.floats(max_value=1.0, exclude_max=True, allow_infinity=False))
def test_radius_is_largest_matching_distance(threshold):
    radius = match_radius(threshold)
    assert 1.0 - radius > threshold >= 1.0 - math.nextafter(radius, math.inf)


def test_threshold_of_one_has_no_radius_unless_inclusive():
    assert match_radius(1.0) is None
    assert 1.0 - match_radius(1.0, inclusive=True) == 1.0


@pytest.mark.parametrize(
    "threshold", [0.999, 0.9999, 0.75, 0.0, 1 - 2**-53, -1e29, -1e308]
)
def test_band_bounds_are_outermost_matching_doubles(spark, threshold):
    rng = random.Random(1)
    radius = match_radius(threshold)
    values = [0.0, 5e-324, sys.float_info.max, *(n / 1000 for n in range(2000))]
    values += [
        radius * rng.random() * 2.0**power
        for power in range(-60, 60)
        for _ in range(40)
    ]
    values += [
        k * radius + n * math.ulp(radius) for k in (0.5, 1, 2) for n in range(-20, 20)
    ]
    values += [
        2.0**power + sign * radius for power in range(-20, 60) for sign in (-1, 0, 1)
    ]
    rows = [
        (sign * value,) for value in values if math.isfinite(value) for sign in (1, -1)
    ]
    bands = with_band(frame(spark, "v double", rows), "v", tolerance_sql(threshold))
    cells = bands.selectExpr("*", cell_sql("v", threshold), band_cells_sql(threshold))
    for value, low, high, cell, band_cells in to_row_tuples(cells):
        assert is_match(value, low, threshold) and is_match(value, high, threshold)
        assert not is_match(value, math.nextafter(low, -math.inf), threshold)
        assert not is_match(value, math.nextafter(high, math.inf), threshold)
        assert cell in band_cells


def test_threshold_is_exclusive_in_double_precision(spark):
    left = vertices(spark, [0.01, 0.0, -0.0002])
    right = vertices(spark, [0.011, 0.001, 0.0003])
    assert_rows_equal(
        matching.similarity_join(left, right).select("id", "match_id"), [(1, 2), (2, 2)]
    )
    assert matching.similarity_join(left, left, threshold=1.0).isEmpty()


def test_empty_inputs_have_no_matches(spark):
    assert matching.similarity_join(vertices(spark, []), vertices(spark, [])).isEmpty()


def test_join_and_match_counts_are_exact_for_skewed_values(spark, either_size):
    observed = generate_skewed_values(1, 200)
    baseline = generate_skewed_values(2, 700)
    matches = [[j for j, b in enumerate(baseline) if is_match(a, b)] for a in observed]
    left = vertices(spark, observed)
    right = vertices(spark, baseline)
    assert_rows_equal(
        matching.similarity_join(left, right, how="left").select("id", "match_id"),
        [(i, j) for i, match_ids in enumerate(matches) for j in match_ids or [None]],
    )
    assert_rows_equal(
        matching.count_matches(left, right).select("id", "n_matches", "n_valuable"),
        [
            (i, len(match_ids), sum(j % 3 == 0 for j in match_ids))
            for i, match_ids in enumerate(matches)
        ],
    )


@pytest.mark.parametrize("sizes", [(200, 300), (0, 20), (20, 0)])
def test_sweep_counts_all_vertices_including_special_values(spark, either_size, sizes):
    special_values = [
        None,
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1e-30,
        1e300,
    ]
    observed, baseline = (
        (special_values + generate_skewed_values(seed, 300))[:size]
        for seed, size in enumerate(sizes)
    )
    thresholds = [-math.inf, 0.9, 0.999, 0.999, 1.0]

    def build_expected_row(threshold: float) -> tuple:
        counts = [sum(is_match(a, b, threshold) for b in baseline) for a in observed]
        return (
            threshold,
            sum(counts),
            counts.count(0),
            counts.count(1),
            sum(k > 1 for k in counts),
            max(counts, default=0),
        )

    result = matching.sweep_thresholds(
        vertices(spark, observed), vertices(spark, baseline), thresholds
    )
    assert_rows_equal(result, map(build_expected_row, set(thresholds)))


def test_sweep_sorts_each_band_bound_once_and_skips_empty_bands(
    spark, as_if_large, tmp_path
):
    observed = vertices(spark, [n / 7 for n in range(5000)])
    baseline = vertices(spark, [0.0])
    with recorded(spark, tmp_path / "log") as metrics:
        result = matching.sweep_thresholds(observed, baseline, [0.99, 1.0]).toArrow()
    assert_rows_equal(result, [(0.99, 1, 4999, 1, 0, 1), (1.0, 0, 5000, 0, 0, 0)])
    # Each value shuffles four rows: one to count it, two for its bounds, one for its match count.
    assert metrics.rows_shuffled < 5 * 5000


def test_sweep_distributes_duplicate_points_and_bounds_across_tasks(spark, tmp_path):
    ids = spark.range(8000, numPartitions=8)
    near_zero_vertices = ids.selectExpr(
        "id", "id * 1e-30D AS stored_value", "true AS valuable"
    )
    zero_vertices = ids.selectExpr("id", "0D AS stored_value", "true AS valuable")
    eight_partitions_conf = {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "8"}
    with configured(spark, eight_partitions_conf), recorded(
        spark, tmp_path / "log"
    ) as metrics:
        result = matching.sweep_thresholds(
            near_zero_vertices, zero_vertices, [0.9]
        ).toArrow()
    assert_rows_equal(result, [(0.9, 8000 * 8000, 0, 0, 8000, 8000)])
    assert metrics.most_task_rows < 5000


def test_nearest_match_breaks_ties_by_lower_value_then_lowest_id(spark, either_size):
    left = vertices(spark, [2.0, 1.0, 9.0, math.inf])
    right = vertices(spark, [3.0, 1.0, 1.0])
    nearest = matching.find_nearest_match(left, right).select("id", "match_id", "score")
    assert_rows_equal(
        nearest, [(0, 1, 0.0), (1, 1, 1.0), (2, 0, -5.0), (3, None, None)]
    )


def test_transitively_similar_vertices_form_one_group(spark, as_if_large):
    groups = matching.group_similar_vertices(
        vertices(spark, [-n * 0.0009 for n in range(500)] + [1.0])
    )
    assert_rows_equal(groups.drop("id").distinct(), [(0, 500, True), (500, 1, False)])


@pytest.mark.parametrize("sparse_cell_points", [0, 6])
def test_edge_support_is_exact_for_dense_cells(spark, sparse_cell_points):
    rng = random.Random(3)
    observed_values = generate_skewed_values(3, 60)
    baseline_values = generate_skewed_values(4, 60)
    observed_edges, baseline_edges = (
        [tuple(rng.choices(range(67), k=2)) for _ in range(500)] for _ in range(2)
    )
    get_observed = dict(enumerate(observed_values)).get
    get_baseline = dict(enumerate(baseline_values)).get

    def count_support(src: int, dst: int) -> int:
        return sum(
            is_match(get_observed(src), get_baseline(x))
            and is_match(get_observed(dst), get_baseline(y))
            for x, y in set(baseline_edges)
        )

    expected = [
        (*edge, count_support(*edge), edge in baseline_edges)
        for edge in set(observed_edges)
    ]
    observed = vertices(spark, observed_values), frame(
        spark, EDGES_SCHEMA, observed_edges
    )
    baseline = vertices(spark, baseline_values), frame(
        spark, EDGES_SCHEMA, baseline_edges
    )
    assert_rows_equal(
        confirm_edges(*observed, *baseline, 0.999, sparse_cell_points), expected
    )
