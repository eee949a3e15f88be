"""Snapshot data quality checks and id-based diffs between snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.errors import SnapshotError
from walkmatch.functions.records import attribute_with_default_sql, record_sql
from walkmatch.functions.similarity import is_finite_sql
from walkmatch.operators.graph import Snapshot
from walkmatch.runtime.joins import lookup
from walkmatch.schemas import ATTRIBUTES


def require_nodes(**snapshots: DataFrame) -> None:
    """Raise :class:`SnapshotError` if any of the named node tables is empty."""
    for name, nodes in snapshots.items():
        if nodes.isEmpty():
            raise SnapshotError(f"the {name} snapshot has no nodes")


def profile_snapshot(snapshot: Snapshot) -> DataFrame:
    """Return a one-row profile counting records and quality issues in ids, values and endpoints."""
    attribute_exprs = [attribute_with_default_sql(name) for name in ATTRIBUTES]
    conflict_sql = " OR ".join(
        f"min({v}) != max({v}) OR count({v}) % count(1) > 0" for v in attribute_exprs
    )
    node_stats = snapshot.nodes.groupBy("id").agg(
        F.expr("count(1) AS records"),
        F.expr(f"{conflict_sql} AS conflicting"),
        F.expr("min_by(stored_value, seq) AS stored_value"),
    )
    endpoints = snapshot.actions.selectExpr(
        "stack(2, from_id, true, from_id = to_id, to_id, false, false) AS (id, leaves, loops)"
    )
    edge_stats = endpoints.groupBy("id").agg(
        F.expr("count_if(leaves) AS edges"), F.expr("count_if(loops) AS loops")
    )
    return node_stats.join(edge_stats, "id", "full").selectExpr(
        "coalesce(sum(records), 0) AS n_nodes",
        "coalesce(sum(edges), 0) AS n_edges",
        "count(records) AS n_vertices",
        "count_if(records > 1) AS repeated_ids",
        "count_if(conflicting) AS conflicting_ids",
        f"count(records) - count_if({is_finite_sql('stored_value')}) AS unusable_values",
        "count_if(records IS NULL) AS undeclared_ids",
        "coalesce(sum(loops), 0) AS self_loops",
        "count(records) > 0 AS valid",
    )


def audit_endpoints(actions: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return action endpoints whose embedded node copy fails validation, with the ``problem``."""
    endpoints = actions.selectExpr(
        "seq",
        "stack(2, 'from', from_id, from_node, 'to', to_id, to_node) AS (endpoint, id, copy)",
    )
    records = vertices.selectExpr("id", f"{record_sql()} AS record")
    audited = lookup(endpoints, records, "id").selectExpr(
        "seq",
        "endpoint",
        "id",
        f"""CASE WHEN copy.id IS NULL THEN 'missing_copy'
                 WHEN copy.id != id THEN 'wrong_id'
                 WHEN record IS NULL THEN 'undeclared'
                 WHEN record != {record_sql("copy.")} THEN 'stale_copy' END AS problem""",
    )
    return audited.where("problem IS NOT NULL")


def diff_vertices(baseline: DataFrame, observed: DataFrame) -> DataFrame:
    """Return added, removed and changed ids, with the names of the changed attributes."""
    old = baseline.selectExpr("id", f"{record_sql()} AS old")
    new = observed.selectExpr("id", f"{record_sql()} AS new")
    changed_fields_sql = ", ".join(
        f"IF(old.{name} <=> new.{name}, NULL, '{name}')" for name in ATTRIBUTES
    )
    diff = old.join(new, "id", "full").where("NOT (old <=> new)")
    return diff.selectExpr(
        "id",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change""",
        f"IF(old IS NULL OR new IS NULL, array(), array_compact(array({changed_fields_sql}))) AS fields",
        "new.valuable IS TRUE AND old.valuable IS NOT TRUE AS became_valuable",
    )


def diff_edges(baseline: DataFrame, observed: DataFrame) -> DataFrame:
    """Return the ``src, dst`` pairs whose edge count differs between two edge tables."""
    combined = baseline.selectExpr("src", "dst", "true AS old").unionByName(
        observed.selectExpr("src", "dst", "false AS old")
    )
    counts = combined.groupBy("src", "dst").agg(
        F.expr("count_if(old) AS baseline_edges"),
        F.expr("count_if(NOT old) AS observed_edges"),
    )
    return counts.where("baseline_edges != observed_edges").selectExpr(
        "*",
        """CASE WHEN baseline_edges = 0 THEN 'added'
                WHEN observed_edges = 0 THEN 'removed'
                ELSE 'reweighted' END AS change""",
    )
