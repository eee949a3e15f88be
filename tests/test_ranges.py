from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.builders import at, frame
from tests.support.compare import assert_rows_equal
from walkmatch.runtime.ranges import coalesce_boxes, key_range_filter_sql

INTERVAL_STRATEGY = (
    st.lists(st.integers(-3000, 3000), min_size=2, max_size=2).map(sorted).map(tuple)
)


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(INTERVAL_STRATEGY, INTERVAL_STRATEGY)), st.integers(0, 400))
def test_coalesced_boxes_cover_all_input_boxes(boxes, num_points):
    boxes += [((9 * n, 9 * n), (0, 0)) for n in range(num_points)]
    coalesced = coalesce_boxes(boxes)
    assert len(coalesced) <= 128
    for box in boxes:
        assert any(
            all(a <= c and d <= b for (a, b), (c, d) in zip(bounds, box))
            for bounds in coalesced
        )


def test_key_range_filter_keeps_extreme_keys_and_excludes_gaps(spark):
    keys = [(-(2**63), at(0), "a"), (2**63 - 1, at(-5), "b"), (7, at(9), None)]
    schema = "id bigint, moment timestamp, name string"
    df = frame(spark, schema, [*keys, (8, at(9), "a"), (7, at(0), "a")])
    assert_rows_equal(df.where(key_range_filter_sql(frame(spark, schema, keys))), keys)
    assert_rows_equal(df.where(key_range_filter_sql(frame(spark, schema, []))), [])
