import random

import pytest

from tests.support.builders import frame
from tests.support.compare import assert_rows_equal
from walkmatch.operators.ordering import (
    as_of_join,
    count_in_ranges,
    add_row_numbers,
    add_running_aggregates,
)

pytestmark = pytest.mark.usefixtures("either_size")


def generate_skewed_rows(seed: int, count: int) -> list[tuple[int, int, int]]:
    """Return (key, time, unique ID) rows with many tied times and about half on one hot key."""
    rng = random.Random(seed)
    return [
        (rng.choice([3, rng.randrange(8)]), rng.randrange(30), n) for n in range(count)
    ]


def test_row_numbers_follow_sort_order_across_partitions(spark):
    rows = [row[:2] for row in generate_skewed_rows(1, 400)]
    result = add_row_numbers(frame(spark, "k int, t int", rows), ["k", "t"], "number")
    assert result.rows == len(rows)
    assert_rows_equal(
        result.frame,
        [(*row, row_number) for row_number, row in enumerate(sorted(rows))],
    )


@pytest.mark.parametrize("size", [None, 0, 300, 30_000])
def test_running_aggregates_exclude_current_row(spark, size):
    rows = sorted(generate_skewed_rows(2, 300))
    result = add_running_aggregates(
        frame(spark, "k int, t int, n int", rows),
        ["k", "t", "n"],
        before={"total": ("sum", "n"), "most": ("max", "n")},
        after={"least": ("min", "n")},
        size=size,
    )
    values = [row[2] for row in rows]
    expected = [
        (
            *row,
            sum(values[:i]),
            max(values[:i], default=None),
            min(values[i + 1 :], default=None),
        )
        for i, row in enumerate(rows)
    ]
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("size", [None, 500])
def test_range_counts_are_per_group_with_inclusive_bounds(spark, size):
    points = generate_skewed_rows(3, 300)
    ranges = [(k, n, t, t + n % 5) for k, t, n in generate_skewed_rows(4, 100)]
    result = count_in_ranges(
        frame(
            spark, "k int, name int, low int, high int", [*ranges, (3, -1, None, None)]
        ),
        frame(spark, "k int, position int, weight int", points),
        ["weight"],
        by=["k"],
        size=size,
    )
    expected = [
        (
            name,
            sum(
                w for key, position, w in points if key == k and low <= position <= high
            ),
        )
        for k, name, low, high in ranges
    ]
    assert_rows_equal(result.select("name", "weight"), [*expected, (-1, 0)])


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_finds_nearest_row_with_same_key(spark, forward):
    left = generate_skewed_rows(5, 200)
    right = generate_skewed_rows(6, 60)

    def find_nearest_id(k: int, t: int) -> int | None:
        candidates = [
            row
            for row in right
            if row[0] == k and (row[1] >= t if forward else row[1] <= t)
        ]
        return (min if forward else max)(candidates)[2] if candidates else None

    dfs = [frame(spark, "k int, t int, n int", rows) for rows in (left, right)]
    result = as_of_join(*dfs, ["k"], "t", "found", forward)
    assert_rows_equal(
        result.selectExpr("n", "found.n AS m"),
        [(n, find_nearest_id(k, t)) for k, t, n in left],
    )
