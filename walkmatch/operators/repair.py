"""Reconciliation of a snapshot's node records with the copies embedded in its actions.

An action has two endpoints, each an id with an embedded copy of that machine's record. A copy whose
id matches its endpoint's id is a recovery candidate (``witness``). Defaults are applied to records
before they are compared.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.functions.records import record_sql
from walkmatch.operators.graph import Snapshot, to_vertices
from walkmatch.operators.ordering import add_row_numbers
from walkmatch.runtime.joins import lookup, split_by_bloom_filter
from walkmatch.runtime.scratch import Counted, store
from walkmatch.schemas import ATTRIBUTES, NODE

# A full node record counts as this many narrow rows toward the broadcast threshold.
_RECORD_WIDTH = 4


class RepairResult(NamedTuple):
    """A repaired snapshot and one finding per endpoint id that was undeclared or had a mismatched copy."""

    snapshot: Snapshot
    findings: DataFrame


def _join_records(
    df: DataFrame, records: DataFrame, max_records: int, on: str = "id"
) -> DataFrame:
    """Left-join a table of at most ``max_records`` records, which are far larger in memory than on disk."""
    lookup_table = Counted(records, _RECORD_WIDTH * max_records)
    return lookup(df, lookup_table if lookup_table.small else records.hint("merge"), on)


def _find_inconsistent_endpoints(actions: DataFrame, declared: Counted) -> DataFrame:
    """Return endpoints whose id is undeclared or whose copy does not exactly match its record.

    An exact match includes the sign of zero. Each row has the declared ``record`` and whether the
    copy ``differs`` from it. The copy itself is retained, as ``witness``, only if it is a recovery
    candidate for an undeclared id.
    """
    unpivot_sql = (
        "stack(2, 0, from_id, from_node, 1, to_id, to_node) AS (side, id, node)"
    )
    endpoints = actions.selectExpr("seq", unpivot_sql).selectExpr(
        "id", "seq", "side", f"IF(node IS NULL, NULL, {record_sql('node.')}) AS copy"
    )
    is_exact_match = """copy = record AND IF(record.stored_value = 0,
                                    string(copy.stored_value) = string(record.stored_value), true)"""
    joined = _join_records(
        endpoints, declared.frame.select("id", "record"), declared.rows
    )
    return joined.where(f"({is_exact_match}) IS NOT TRUE").selectExpr(
        "id",
        "struct(seq, side) AS place",
        "record",
        "(copy = record) IS NOT TRUE AS differs",
        "IF(record IS NULL AND copy.id = id, copy, NULL) AS witness",
    )


def _repair_actions(
    actions: DataFrame, inconsistent: Counted, records: Counted
) -> DataFrame:
    """Update ``inconsistent`` endpoints from ``records`` without shuffling unaffected actions.

    ``records`` has one row per inconsistent endpoint id. Copies for all other ids already match.
    """
    affected_seqs = Counted(inconsistent.frame.select("place.seq"), inconsistent.rows)
    candidates, unaffected = split_by_bloom_filter(actions, affected_seqs, "seq")
    for side in ("from", "to"):
        node_col = f"{side}_node"
        copy_sql = record_sql(f"{side}_node.")
        endpoint_records = records.frame.selectExpr(
            f"id AS {side}_id", "record", "true AS _listed"
        )
        joined = _join_records(candidates, endpoint_records, records.rows, f"{side}_id")
        repaired_node = F.expr(f"IF(_listed, coalesce(record, {node_col}), {copy_sql})")
        candidates = joined.withColumn(node_col, repaired_node).select(actions.columns)
        unaffected = unaffected.withColumn(node_col, F.expr(copy_sql))
    return candidates.unionByName(unaffected)


def _recover_records(inconsistent: DataFrame) -> DataFrame:
    """Return ``id, record, votes`` for each id's most frequent candidate copy, the earliest on a tie."""
    vote_counts = (
        inconsistent.where("witness IS NOT NULL")
        .groupBy("id", "witness")
        .agg(
            F.expr("count(1) AS votes"), F.expr("min(struct(place, witness)) AS first")
        )
    )
    return vote_counts.groupBy("id").agg(
        F.expr("min_by(first.witness, (-votes, first.place)) AS record"),
        F.expr("max(votes) AS votes"),
    )


def _summarize_repairs(inconsistent: DataFrame, recovered: DataFrame) -> DataFrame:
    """Return the ``record``, its ``source`` and the ``rewritten`` endpoint count per inconsistent id.

    All endpoints of a recovered id count as rewritten, except those that voted for its record. Each
    id has only one record, so aggregating it field by field avoids sorting a hub's endpoints.
    """
    endpoints = inconsistent.selectExpr(
        "id", "record", "false AS recovered", "bigint(differs) AS differing"
    )
    vote_adjustments = recovered.selectExpr("id", "record", "true", "-votes")
    fields = ", ".join(f"max(record.{name}) AS {name}" for name in NODE.names)
    is_unknown = "count(record) = 0"
    grouped = endpoints.union(vote_adjustments).groupBy("id")
    return grouped.agg(
        F.expr(f"IF({is_unknown}, NULL, struct({fields})) AS record"),
        F.expr(
            f"IF({is_unknown}, 'unknown', IF(any(recovered), 'recovered', 'declared')) AS source"
        ),
        F.expr(f"IF({is_unknown}, 0, sum(differing)) AS rewritten"),
    )


def repair(snapshot: Snapshot) -> RepairResult:
    """Recover undeclared ids from embedded copies, and update each endpoint with its id's record.

    The repaired nodes contain one record per declared or recovered id, with recovered records
    numbered last. No action is dropped, and endpoints whose id has no record are left unchanged.
    The operation is idempotent.

    Each finding has the ``source`` of the id's record (``declared``, ``recovered`` or ``unknown``),
    the number of its endpoints that were ``rewritten``, and the record's attributes.
    """
    vertices = to_vertices(snapshot.nodes.withColumn("position", F.col("seq")))
    declared = store(
        vertices.selectExpr("id", f"{record_sql()} AS record", "position"),
        last="max(position)",
    )
    inconsistent = store(_find_inconsistent_endpoints(snapshot.actions, declared))
    recovered = add_row_numbers(
        _recover_records(inconsistent.frame), ["id"], "number"
    ).frame
    repair_summary = store(_summarize_repairs(inconsistent.frame, recovered))

    position_sql = f"number + {declared.metrics['last'] or 0}L + 1"
    records = declared.frame.union(recovered.selectExpr("id", "record", position_sql))
    findings = repair_summary.frame.where("source != 'declared' OR rewritten > 0")
    nodes = records.selectExpr("position AS seq", "record.*")
    return RepairResult(
        Snapshot(
            nodes, _repair_actions(snapshot.actions, inconsistent, repair_summary)
        ),
        findings.select(
            "id", "source", "rewritten", *[f"record.{name}" for name in ATTRIBUTES]
        ),
    )
