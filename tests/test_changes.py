from tests.support.brute_force import load
from tests.support.builders import change, frame, node, write_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal, to_row_tuples
from walkmatch.operators.matching import similarity_join
from walkmatch.plans.changes import match_table_refresh
from walkmatch.schemas import NODE, NODE_CHANGES
from walkmatch.sinks.batches import UpsertTable
from walkmatch.sinks.network import PairTable, VertexTable
from walkmatch.sinks.output import OutputFolder
from walkmatch.sources.tables import DataFolder


def test_compaction_handles_upserts_deletes_and_replayed_batches(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "k int, v int", ["k"], compact_every=2)
    assert_rows_equal(table.read(), [])
    batches = [
        [(1, 1, False), (2, 1, False)],
        [(1, 2, True)],
        [(3, 3, False)],
        [],
        [(2, 4, False)],
    ]
    for batch_id in (0, 1, 1, 2, 3, 4, 4):
        table.merge(
            frame(spark, "k int, v int, deleted boolean", batches[batch_id]), batch_id
        )
        if batch_id == 1:
            assert_rows_equal(
                table.read(before=1, among=frame(spark, "k int", [(1,)])), [(1, 1)]
            )
    assert_rows_equal(table.read(), [(2, 4), (3, 3)])
    assert_rows_equal(table.read(before=4), [(2, 1), (3, 3)])
    remaining_dirs = {
        str(path.relative_to(tmp_path)) for path in tmp_path.rglob("batch=*")
    }
    assert remaining_dirs == {"compacted/compacted/batch=3", "changes/batch=4"}


def test_batches_from_previous_runs_are_compacted_but_not_deleted(spark, tmp_path):
    for value in range(3):
        table = UpsertTable(
            spark, str(tmp_path), "k int, v int", ["k"], compact_every=2
        )
        table.merge(frame(spark, "k int, v int", [(value % 2, value)]))
    assert_rows_equal(table.read(), [(0, 2), (1, 1)])
    assert table.batches() == [1, 2] and len(list(tmp_path.glob("changes/*"))) == 3


def test_out_of_order_upsert_does_not_restore_deleted_id(spark):
    table = VertexTable(OutputFolder(spark))
    table.initialize(frame(spark, NODE, [node(1), node(2)]))
    first_batch = [
        change(5, "delete", {"id": 1}, minutes=10),
        change(6, "Delete", {"id": 2}),
    ]
    table.apply(frame(spark, NODE_CHANGES, first_batch))
    table.apply(frame(spark, NODE_CHANGES, [change(9, "upsert", node(1), minutes=5)]))
    assert_rows_equal(table.read().select("id", "change_id"), [(2, None)])
    table.apply(
        frame(
            spark,
            NODE_CHANGES,
            [*first_batch, change(7, "upsert", node(1), minutes=10)],
        )
    )
    assert_rows_equal(table.read().select("id", "change_id"), [(1, 7), (2, None)])
    assert_rows_equal(table.quarantine.read().select("change_id"), [(6,)])


def test_incremental_pair_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    snapshots = {
        name: load(awkward_dir, name) for name in ("baseline_nodes", "observed_nodes")
    }
    changes = load(awkward_dir, "node_changes")
    output = OutputFolder(spark, str(tmp_path / "out"))
    batch_dirs = [
        write_tables(tmp_path / str(n), node_changes=changes[n::2], **snapshots)
        for n in (0, 1)
    ]
    reports = [
        match_table_refresh(spark, batch_dirs[n], output.folder) for n in (0, 1, 0)
    ]
    assert [report.isEmpty() for report in reports] == [False, False, True]
    vertices = VertexTable(output).read()
    assert_matches_sql(vertices, "vertex_upsert", awkward_dir)
    baseline = DataFolder(spark, awkward_dir).vertices("baseline")
    rebuilt_pairs = similarity_join(vertices, baseline).select(
        "id", "match_id", "score"
    )
    pair_table = PairTable(output, baseline)
    assert_rows_equal(pair_table.read(), to_row_tuples(rebuilt_pairs))
    pair_table.merge(reports[1])
    assert_rows_equal(pair_table.read(), to_row_tuples(rebuilt_pairs))
