"""Tests for query plan and scratch storage properties that matter on a cluster."""

import re
import tempfile
from contextlib import ExitStack

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql
from tests.support.events import recorded
from tests.support.settings import LARGE_SCALE_CONF, configured
from walkmatch.catalog import jobs
from walkmatch.operators.propagation import open_links
from walkmatch.operators.sampling import Adjacency
from walkmatch.runtime import limits
from walkmatch.runtime.files import exists
from walkmatch.runtime.joins import lookup, sparse_lookup
from walkmatch.runtime.scratch import (
    CHECKPOINT_DIR_KEY,
    new_scratch_path,
    scratch_scope,
    store,
    store_and_release_intermediates,
)
from walkmatch.runtime.session import run_concurrently, overridden

EIGHT_PARTITIONS_CONF = {**LARGE_SCALE_CONF, "spark.sql.shuffle.partitions": "8"}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def generate_skewed_edges(spark, count: int = 30_000) -> DataFrame:
    """Return edges where one third share the same source vertex."""
    ids = spark.range(count, numPartitions=8)
    return ids.selectExpr("IF(id % 3 = 0, 7, id) AS src", "id AS dst")


@pytest.mark.parametrize(
    "name",
    [
        "similarity_join",
        "threshold_sweep",
        "best_match",
        "edge_confirmation",
        "visit_classify",
        "visit_as_of_lookup",
        "independent_walks",
        "match_sample",
        "walk_until",
        "weak_components",
        "cheapest_route_to_valuable",
    ],
)
def test_plans_have_no_nested_loop_joins_or_python_udfs(
    spark, tiny_dir, as_if_large, tmp_path, name
):
    with recorded(spark, tmp_path / "log") as metrics:
        jobs()[name](spark, tiny_dir).write.format("noop").mode("overwrite").save()
    assert metrics.plans
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Pandas", "".join(metrics.plans)
    )


def test_scans_prune_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(jobs()["degree_distribution"](spark, tiny_dir))
    columns = set(re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan))))
    assert columns == {"seq", "id", "valuable", "from_id", "to_id"}


def test_skew_join_applies_between_aggregations_on_join_key(spark, plan_of):
    facts = generate_skewed_edges(spark)
    counts_by_src = facts.groupBy("src").count()
    low_skew_threshold_conf = {
        **EIGHT_PARTITIONS_CONF,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, low_skew_threshold_conf):
        result = lookup(facts, counts_by_src, "src").groupBy("src").sum("count", "dst")
        assert len(result.collect()) == 20_000
    assert "skew=true" in plan_of(result)


def test_hub_adjacency_slots_span_multiple_files(spark):
    with configured(spark, EIGHT_PARTITIONS_CONF):
        files = Adjacency.build(generate_skewed_edges(spark)).slots.frame.inputFiles()
    assert max(pq.read_metadata(file).num_rows for file in files) < 30_000 / 5


def test_hub_edges_span_multiple_partitions(spark):
    state = spark.range(30_000)
    with configured(spark, EIGHT_PARTITIONS_CONF), open_links(
        store(generate_skewed_edges(spark))
    ) as links:
        partition_ids = links.leaving(state).selectExpr("spark_partition_id() AS part")
        partition_sizes = [
            row["count"] for row in partition_ids.groupBy("part").count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 30_000 / 4


def test_report_matches_sql_with_few_walkers_and_graph_over_broadcast_limit(
    spark, sample_dir
):
    with configured(spark, {**LARGE_SCALE_CONF, limits.BROADCAST_ROWS_KEY: "500"}):
        counts = jobs()["walk_match_report"](spark, sample_dir)
        assert_matches_sql(counts, "walk_match_report", sample_dir)


def test_null_join_keys_do_not_cause_partition_skew(spark):
    facts = spark.range(30_000).selectExpr(
        "id AS number", "IF(id % 10 = 0, id, NULL) AS id"
    )
    with configured(spark, EIGHT_PARTITIONS_CONF):
        joined_df = sparse_lookup(
            facts, spark.range(100).selectExpr("id", "1 AS hit"), "id"
        )
        partition_counts = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.count("hit"))
            .collect()
        )
    assert [sum(row[column] for row in partition_counts) for column in (1, 2)] == [
        30_000,
        10,
    ]
    assert max(row[1] for row in partition_counts) < 30_000 / 6


def test_only_tables_within_row_limit_are_broadcast(spark, plan_of):
    with configured(spark, {**LARGE_SCALE_CONF, limits.BROADCAST_ROWS_KEY: "10"}):
        small_join, large_join = (
            lookup(spark.range(99), store(spark.range(n)), "id") for n in (10, 11)
        )
        assert "Broadcast" in plan_of(small_join) and "Broadcast" not in plan_of(
            large_join
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    (tmp_path / "keep").write_text("")
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR_KEY, str(tmp_path))
    with scratch_scope():
        (table,) = run_concurrently(
            session, lambda: store(session.range(5), total="sum(id)")
        )
        assert (table.rows, table.metrics) == (5, {"total": 10})
        assert all(str(tmp_path) in file for file in table.frame.inputFiles())
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["keep"]


def test_intermediate_tables_are_released(spark):
    intermediates = []

    def build() -> DataFrame:
        intermediates.append(store(spark.range(5)).frame)
        return intermediates[0].where("id > 1")

    assert store_and_release_intermediates(build).frame.count() == 3
    assert not any(exists(spark, file) for file in intermediates[0].inputFiles())


def test_metrics_are_recomputed_when_observation_is_empty(spark, monkeypatch):
    monkeypatch.setattr(Observation, "get", {})
    table = store(spark.range(5), total="sum(id)")
    assert (table.rows, table.metrics) == (5, {"total": 10})


def test_overlapping_overrides_restore_config_after_last_exit(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with ExitStack() as stack:
        with overridden(spark, key, "77"):
            stack.enter_context(overridden(spark, key, "77"))
        assert spark.conf.get(key) == "77"
    assert spark.conf.get(key) == original_value


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(spark, "table")


def test_local_session_without_checkpoint_dir_falls_back_to_temp_dir(
    spark, monkeypatch, tmp_path
):
    checkpoint_dirs = [None]
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr(
        spark.sparkContext, "getCheckpointDir", lambda: checkpoint_dirs[-1]
    )
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    assert new_scratch_path(spark, "table").startswith(str(tmp_path))
