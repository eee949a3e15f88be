"""Tests for task sizes when computing strongly connected components."""

from tests.support.events import recorded
from tests.support.settings import configured
from walkmatch.operators.components import _label_removed_vertices
from walkmatch.runtime import limits
from walkmatch.runtime.scratch import store


def test_labels_over_row_limit_are_not_broadcast_regardless_of_compression(
    spark, tmp_path
):
    labels = store(spark.range(1000).selectExpr("id", "0L AS label"))
    neighbor_exprs = [
        f"id AS {column}" for column in ("first_in", "last_in", "first_out", "last_out")
    ]
    removed_vertices = store(
        spark.range(1000).selectExpr(*neighbor_exprs, "id + 1000 AS id")
    ).frame
    with configured(spark, {limits.BROADCAST_ROWS_KEY: "9"}), recorded(
        spark, tmp_path / "log"
    ) as metrics:
        assert [
            row.label
            for row in _label_removed_vertices(removed_vertices, labels).collect()
        ] == [0] * 1000
    assert metrics.rows_read_to_broadcast == 0
