"""Tests that approximate jobs stay within their documented error bounds."""

from collections import defaultdict

from tests.support.brute_force import Network, is_match, load, search
from tests.support.builders import write_tables
from tests.support.compare import assert_rows_equal, to_row_tuples
from walkmatch.plans.logs import approx_daily_coverage
from walkmatch.plans.matches import approx_score_quantiles
from walkmatch.plans.structure import approx_reach_size


def test_reach_sizes_are_within_error_bound(spark, sample_dir, either_size):
    network = Network.load(sample_dir)
    estimates = dict(to_row_tuples(approx_reach_size(spark, sample_dir)))
    assert sorted(estimates) == network.ids
    for id, estimate in estimates.items():
        exact_size = len(search([id], network.targets, limit=4))
        assert abs(estimate - exact_size) <= 0.2 * exact_size


def test_daily_coverage_groups_by_utc_date(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        visits_by_day, cumulative_ids = defaultdict(dict), set()
        for row in load(data_dir, "visit_log"):
            if row["visited_at"]:
                visits_by_day[row["visited_at"].date()][row["event_id"]] = row["id"]
        rows = sorted(to_row_tuples(approx_daily_coverage(spark, data_dir)))
        assert [row[:2] for row in rows] == [
            (day, len(visits_by_day[day])) for day in sorted(visits_by_day)
        ]
        for day, _, day_vertices, total_vertices in rows:
            daily_ids = set(visits_by_day[day].values())
            cumulative_ids |= daily_ids
            assert abs(day_vertices - len(daily_ids)) <= 0.03 * len(daily_ids)
            assert abs(total_vertices - len(cumulative_ids)) <= 0.03 * len(
                cumulative_ids
            )


def test_score_quantiles_are_within_rank_error_bound(spark, sample_dir, awkward_dir):
    for data_dir in (sample_dir, awkward_dir):
        network = Network.load(data_dir)
        pairs = [
            (network.observed[id]["stored_value"], network.baseline[id]["stored_value"])
            for id in network.observed.keys() & network.baseline.keys()
        ]
        scores = sorted(
            1 - abs(b - a) for a, b in pairs if is_match(a, b, float("-inf"))
        )
        rows = to_row_tuples(approx_score_quantiles(spark, data_dir))
        assert len(rows) == 5
        for probability, n, score in rows:
            ranks = [rank for rank, s in enumerate(scores, 1) if s == score]
            assert n == len(scores)
            assert min(abs(rank - probability * n) for rank in ranks) <= 0.001 * n + 1


def test_quantiles_are_null_for_empty_input(spark, tmp_path):
    result = approx_score_quantiles(spark, write_tables(tmp_path), [0.1, 0.5])
    assert_rows_equal(result, [(0.1, 0, None), (0.5, 0, None)])
