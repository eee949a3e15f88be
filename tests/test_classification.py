import math

import pytest

from tests.support.builders import frame, node
from tests.support.compare import assert_rows_equal
from walkmatch.operators.graph import valuable_vertices
from walkmatch.operators.visits import (
    classify_visits,
    filter_watchlisted_vertices,
    mark_membership,
)
from walkmatch.schemas import NODE

ORDINARY = node(1)
VALUABLE = node(1, valuable=True)
OTHER = node(2, valuable=True)


@pytest.mark.parametrize(
    ("visited", "match", "watched", "outcome", "halt"),
    [
        (ORDINARY, ORDINARY, OTHER, "not_valuable", False),
        (VALUABLE, VALUABLE, VALUABLE, "success", False),
        (VALUABLE, VALUABLE, OTHER, "failure", True),
        (VALUABLE, None, OTHER, "no_match", False),
        (VALUABLE, ORDINARY, ORDINARY, "success", False),
    ],
)
def test_classifies_visit_outcome(spark, visited, match, watched, outcome, halt):
    visit = frame(spark, "id bigint, match_id bigint", [(1, match and match["id"])])
    baseline = frame(spark, NODE, [match] if match else [])
    watchlisted = filter_watchlisted_vertices(
        baseline, frame(spark, NODE, [watched, watched])
    )
    result = classify_visits(
        visit, valuable_vertices(frame(spark, NODE, [visited])), watchlisted
    )
    assert_rows_equal(result.select("outcome", "halt"), [(outcome, halt)])


def test_membership_compares_full_records_after_applying_defaults(spark, either_size):
    vertices = [node(1, math.nan, props=None), node(2, 0.0), node(3), node(4)]
    watchlist = [
        vertices[0],
        node(2, -0.0, None, current_depth=None),
        node(3, props=2),
        node(9),
    ]
    result = mark_membership(
        frame(spark, NODE, vertices), frame(spark, NODE, watchlist)
    )
    expected = [(1, True, True), (2, True, True), (3, True, False), (4, False, False)]
    assert_rows_equal(result.select("id", "id_listed", "member"), expected)
