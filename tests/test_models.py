"""Tests for the result quality of machine learning jobs."""

import random

import numpy as np
import pytest

from tests.support.brute_force import Network, is_match, load
from tests.support.builders import action, node, write_tables
from tests.support.compare import assert_rows_equal, to_row_tuples
from walkmatch.plans.matches import mutual_best_match, structural_alignment

SNAPSHOT_TABLES = ("baseline_nodes", "observed_nodes", "observed_actions")


def compute_auc(positives, negatives) -> float:
    return (np.mean(np.sign(np.subtract.outer(positives, negatives))) + 1) / 2


def write_relabelled_tables(source_dir: str, output_dir, labels: list[dict]) -> str:
    return write_tables(
        output_dir,
        node_labels=labels,
        **{t: load(source_dir, t) for t in SNAPSHOT_TABLES},
    )


def write_corrupted_holdout(source_dir: str, output_dir) -> str:
    labels = load(source_dir, "node_labels")
    for label in labels:
        if label["holdout"]:
            label.update(decoy=not label["decoy"], origin_id=7)
    return write_relabelled_tables(source_dir, output_dir, labels)


@pytest.mark.parametrize("unrelated", [0, 10_000])
def test_alignment_disambiguates_equal_values_by_neighbors(spark, tmp_path, unrelated):
    unrelated_ids = range(100, 100 + unrelated)
    baseline_ids = [1, 2, 3, 4]
    observed_ids = [10, 4, 2, 3]
    snapshots = {}
    for side, ids in (("baseline", baseline_ids), ("observed", observed_ids)):
        snapshots[f"{side}_nodes"] = [
            node(ids[0], 5.0),
            *(node(id, 0.5) for id in ids[1:]),
        ]
        snapshots[f"{side}_nodes"] += [node(id, float(id)) for id in unrelated_ids]
        snapshots[f"{side}_actions"] = [action(*edge) for edge in zip(ids, ids[1:])]
    pairs = structural_alignment(spark, write_tables(tmp_path, **snapshots))
    assert_rows_equal(
        pairs.select("id", "match_id"),
        [*zip(observed_ids, baseline_ids), *zip(unrelated_ids, unrelated_ids)],
    )


def test_alignment_is_one_to_one_and_outperforms_value_matching(spark, sample_dir):
    network = Network.load(sample_dir)
    rows = to_row_tuples(structural_alignment(spark, sample_dir))
    pairs = {id: match_id for id, match_id, *_ in rows}
    assert len(rows) == len(pairs) == len(set(pairs.values()))
    for id, match_id in pairs.items():
        observed_node = network.observed[id]
        baseline_node = network.baseline[match_id]
        assert is_match(observed_node["stored_value"], baseline_node["stored_value"])
    value_matches = {
        id: match_id
        for id, match_id, *_ in to_row_tuples(mutual_best_match(spark, sample_dir))
    }
    labels = load(sample_dir, "node_labels")
    error_counts = [
        sum(p.get(row["id"]) != row["origin_id"] for row in labels)
        for p in (pairs, value_matches)
    ]
    assert error_counts[0] <= error_counts[1] / 2
