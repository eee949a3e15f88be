"""Performance tests for snapshot alignment."""

from tests.support.events import recorded
from walkmatch.operators.alignment import align


def test_resolved_pairs_are_not_broadcast_in_every_voting_iteration(spark, tmp_path):
    num_pairs, num_ambiguous = 5000, 3
    value_expr = f"CASE WHEN id BETWEEN 1 AND {num_ambiguous} THEN 0.5D ELSE id END AS stored_value"
    observed = spark.range(-1, num_pairs).selectExpr("id", value_expr)
    edges = spark.range(num_pairs).selectExpr(
        "id AS src", f"IF(id < {num_ambiguous}, id + 1, -1) AS dst"
    )
    with recorded(spark, tmp_path / "log") as metrics:
        pairs = align(observed, edges, observed.where("id >= 0"), edges).collect()
    assert sorted((row.id, row.match_id) for row in pairs) == [
        (id, id) for id in range(num_pairs)
    ]
    assert sum(row.evidence == "neighbors" for row in pairs) == num_ambiguous
    assert 0 < metrics.rows_read_to_broadcast < num_pairs
