import gzip
import random
import zlib

import pytest

from tests.support import brute_force
from tests.support.builders import (
    CORRUPT_LINES,
    IGNORED_LINES,
    action,
    make_component_lines,
    frame,
    node,
)
from tests.support.compare import assert_rows_equal
from tests.support.settings import configured
from walkmatch.errors import CorruptInputError, SnapshotError
from walkmatch.plans import ingest
from walkmatch.plans.runs import run_report
from walkmatch.runtime.files import write_text
from walkmatch.schemas import COMPONENT
from walkmatch.sources.archive import read_archive
from walkmatch.sources.object_stream import StreamError, read_list
from walkmatch.sources.snapshots import decode_location, read_snapshot

SNAPSHOT_LINES = make_component_lines(
    [node(1), node(2)], [action(1, 2, from_node=node(1), cost=0.5)]
)

# Serializes a binary snapshot on the JVM itself: a Scala list of synthetic nodes and actions.
JAVA_WRITER_SOURCE = """
public static class Node implements java.io.Serializable {
    int id, children = 2, props = 3, currentDepth = 4, propValueRange = 5, maxDepth = 6;
    int maxBranchingFactor = 7, maxProperties = 8;
    double storedValue;
    boolean valuableData;
}
public static class Edge implements java.io.Serializable {
    int actionType = 9, fromId, toId;
    double cost = 0.25;
    Node fromNode, toNode;
    scala.Option resultingValue;
}
public byte[] snapshot(int size) throws Exception {
    scala.collection.mutable.ListBuffer items = new scala.collection.mutable.ListBuffer();
    Node previous = null;
    for (int i = 0; i < size; i++) {
        Node node = new Node();
        node.id = i - 1;
        node.storedValue = i / 2.0;
        node.valuableData = i == size - 1;
        Edge edge = new Edge();
        edge.fromNode = previous;
        edge.toNode = previous = node;
        edge.fromId = i - 2;
        edge.toId = i - 1;
        edge.resultingValue = scala.Option.apply(i % 2 == 0 ? null : Integer.valueOf(-i));
        items.append(node);
        items.append(edge);
    }
    java.io.ByteArrayOutputStream bytes = new java.io.ByteArrayOutputStream();
    java.io.ObjectOutputStream stream = new java.io.ObjectOutputStream(bytes);
    stream.writeObject(items.toList());
    stream.close();
    return bytes.toByteArray();
}
"""


@pytest.fixture(scope="module")
def binary_snapshot(spark) -> bytes:
    compiler = spark._jvm.org.codehaus.janino.ClassBodyEvaluator()
    compiler.cook(JAVA_WRITER_SOURCE)
    return bytes(compiler.getClazz().newInstance().snapshot(3))


def test_reads_json_lines_across_splits_and_quarantines_corrupt_lines(spark, tmp_path):
    (tmp_path / "a.jsonl").write_bytes(
        "\r\n".join(SNAPSHOT_LINES + CORRUPT_LINES + IGNORED_LINES).encode()
    )
    (tmp_path / "b.txt").write_text(SNAPSHOT_LINES[0])
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        ingest.load_components(spark, str(tmp_path / "*.jsonl"), str(tmp_path / "out"))
    nodes, actions = read_snapshot(spark, str(tmp_path / "out"))
    assert_rows_equal(
        nodes.select("id", "stored_value"), [(1, 0.01), (2, 0.01), (99, 3.0)]
    )
    assert_rows_equal(actions, [(2, None, node(1), None, 1, 2, None, 0.5)])
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "path", "text"
    )
    assert_rows_equal(
        quarantine, [(f"file:{tmp_path}/a.jsonl", line) for line in CORRUPT_LINES]
    )


def test_reports_corrupt_parquet_file_and_loads_valid_files(spark, tmp_path):
    rows = [
        (0, "node", node(1), None),
        (1, "edge", None, action(1, 2)),
        (2, "edge", None, None),
    ]
    frame(spark, COMPONENT, rows).write.parquet(str(tmp_path / "in"))
    # Add a synthetic, intentionally corrupt file.
    (tmp_path / "in" / "damaged.parquet").write_text("made-up garbage")
    components = ingest.load_components(spark, str(tmp_path / "in"), format="parquet")
    assert_rows_equal(
        components.select("kind", "seq"),
        [("node", 0), ("edge", 1), *[("corrupt", None)] * 2],
    )
    assert components.where("endswith(path, 'damaged.parquet')").count() == 1


def write_corrupt_files(directory) -> set[str]:
    """Write synthetic compressed files that are truncated or invalid, and return their URIs."""
    text = "\n".join(
        make_component_lines([node(id, id / 7) for id in range(5000)])
    ).encode()
    contents = {
        "a cut.jsonl.gz": gzip.compress(text)[:-9000],
        "a-garbage.jsonl.gz": b"made-up garbage",
        "a-other.jsonl.deflate": zlib.compress(text)[:-9000],
    }
    directory.mkdir()
    for name, content in contents.items():
        (directory / name).write_bytes(content)
    return {f"file:{directory}/{name}".replace(" ", "%20") for name in contents}


def test_each_file_is_fully_loaded_or_reported_as_corrupt(spark, tmp_path):
    corrupt_paths = write_corrupt_files(tmp_path / "in")
    (tmp_path / "in/b.jsonl.gz").write_bytes(
        gzip.compress("\n".join(SNAPSHOT_LINES).encode())
    )
    components = ingest.load_components(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    valid_rows = [
        (f"file:{tmp_path}/in/b.jsonl.gz", kind) for kind in ("node", "node", "edge")
    ]
    assert_rows_equal(
        components.select("path", "kind"),
        valid_rows + [(path, "corrupt") for path in corrupt_paths],
    )
    quarantine = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert quarantine.where("problem LIKE 'unreadable file: _%'").count() == len(
        corrupt_paths
    )
    with pytest.raises(CorruptInputError):
        ingest.load_components(spark, str(tmp_path / "in/*.gz"), strict=True)


def test_io_error_marks_file_unreadable_in_all_raw_formats(spark, tmp_path):
    directory = tmp_path / "in/site-1/observed"
    # Overwrite the file without updating its checksum to force a checksum error.
    write_text(spark, str(directory / "a"), SNAPSHOT_LINES[0])
    (directory / "a").write_text(SNAPSHOT_LINES[1])
    for format in ("json", "native"):
        decoded = decode_location(spark, str(directory), format)
        assert_rows_equal(
            decoded.selectExpr("problem LIKE 'unreadable file: %Checksum%'"), [(True,)]
        )
    (directory / "b").write_text(SNAPSHOT_LINES[0])
    archive = read_archive(spark, str(tmp_path / "in"), "json")
    assert_rows_equal(
        archive.select("site_id", "content"), [(1, None), (1, SNAPSHOT_LINES[0])]
    )


def test_run_report_skips_corrupt_files_but_fails_on_empty_file(spark, tmp_path):
    corrupt_paths = write_corrupt_files(tmp_path / "in")
    input_dir = str(tmp_path / "in")
    valid_path = tmp_path / "in/b.jsonl"
    valid_path.write_text(
        "\n".join(make_component_lines([node(1, valuable=True)], [action(1, 1)]))
    )
    assert_rows_equal(
        run_report(spark, str(valid_path), input_dir, str(tmp_path), format="json"),
        [(3, 0)],
    )
    skipped = spark.read.parquet(str(tmp_path / "skipped")).select("path", "side")
    assert_rows_equal(skipped, [(path, "observed") for path in corrupt_paths])
    (tmp_path / "in/a.jsonl").write_text("")
    with pytest.raises(SnapshotError, match="has no nodes"):
        run_report(
            spark,
            str(valid_path),
            f"{input_dir}/*.jsonl",
            str(tmp_path / "no"),
            format="json",
        )
    assert not (tmp_path / "no").exists()


def test_reads_parquet_part_files_as_one_snapshot(spark, tmp_path):
    for name, ids in (("a", [1, 2]), ("b", [3, 4]), ("c", [5])):
        df = frame(spark, COMPONENT, [(id, "node", node(id), None) for id in ids])
        df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / name))
    # Add a synthetic, intentionally corrupt part file.
    (tmp_path / "a" / "part-9.parquet").write_text("made-up garbage")
    assert_rows_equal(
        read_snapshot(spark, str(tmp_path), "parquet").nodes.select("id"), [(3,), (4,)]
    )


def test_validates_only_the_record_matching_the_line_kind(spark, tmp_path):
    lines = [
        '{"edge":["x",{}],"seq":1,"kind":"node","node":{"id":4}}',
        '{"seq":2,"kind":"edge","node":{"id":"x","props":{}},"edge":{"from_id":4,"to_id":5}}',
    ]
    (tmp_path / "a.jsonl").write_text("\n".join(lines))
    nodes, actions = read_snapshot(spark, str(tmp_path), "json")
    assert_rows_equal(nodes.select("id").union(actions.select("to_id")), [(4,), (5,)])


def test_strict_mode_writes_nothing_on_corrupt_input(spark, awkward_dir, tmp_path):
    with pytest.raises(CorruptInputError):
        ingest.component_scan(spark, awkward_dir, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_read_snapshot_loads_first_readable_file(spark, tmp_path):
    (tmp_path / "1.jsonl").write_text("\n".join([*SNAPSHOT_LINES, CORRUPT_LINES[0]]))
    for location in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(SnapshotError):
            read_snapshot(spark, str(location), "json")
    (tmp_path / "2.jsonl").write_text(SNAPSHOT_LINES[1])
    (tmp_path / "3.jsonl").write_text(SNAPSHOT_LINES[0])
    assert_rows_equal(
        read_snapshot(spark, str(tmp_path), "json").nodes.select("id"), [(2,)]
    )


def test_read_archive_accepts_glob_of_raw_files(spark, tmp_path):
    for site_id, content in ((1, SNAPSHOT_LINES[0]), (-2, "")):
        for side in ("baseline", "observed"):
            (tmp_path / f"site-{site_id}" / side).mkdir(parents=True)
            (tmp_path / f"site-{site_id}" / side / "export 1.jsonl").write_text(content)
    archive = read_archive(spark, str(tmp_path / "site-*/observed/*.jsonl"), "json")
    expected = [(1, "observed", SNAPSHOT_LINES[0]), (-2, "observed", "")]
    assert_rows_equal(archive.select("site_id", "side", "content"), expected)


def test_skipped_and_unusable_files_are_reported(spark, awkward_dir, tmp_path):
    files = brute_force.load_archive(awkward_dir)
    ingest.scan_skip_corrupt(spark, awkward_dir, str(tmp_path))
    ingest.first_snapshot(spark, awkward_dir, str(tmp_path))

    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    skipped = read_output("skipped").where("problem IS NOT NULL").select("path")
    assert_rows_equal(skipped, [(file.path,) for file in files if not file.readable])
    component_paths = [
        (file.path,) for file in files if file.readable for _ in file.nodes + file.edges
    ]
    assert_rows_equal(read_output("components").select("path"), component_paths)
    first_readable = {
        file.place: file for file in reversed(files) if file.readable
    }.values()
    edges = [
        (file.path, e["from_id"], e["to_id"])
        for file in first_readable
        for e in file.edges
    ]
    assert_rows_equal(read_output("edges").select("path", "src", "dst"), edges)
    unusable = {file.place for file in files} - {
        file.place for file in first_readable if file.nodes
    }
    assert_rows_equal(read_output("unusable").select("site_id", "side"), unusable)


def test_converts_binary_snapshots_and_skips_corrupt_files(
    spark, binary_snapshot, tmp_path
):
    (tmp_path / "in").mkdir()
    # The first two files are synthetic and intentionally corrupt.
    contents = {
        "a-cut": binary_snapshot[:-40],
        "b-text": b"made up",
        "c": binary_snapshot,
    }
    for name, content in contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    ingest.load_components(spark, str(tmp_path / "in"), str(tmp_path), format="native")
    nodes, actions = read_snapshot(spark, str(tmp_path))
    assert_rows_equal(
        nodes, [(2 * i, i - 1, 2, 3, 4, 5, 6, 7, 8, i / 2, i == 2) for i in range(3)]
    )
    assert_rows_equal(
        actions.selectExpr(
            "* EXCEPT (from_node, to_node)", "from_node.id AS a", "to_node.id AS b"
        ),
        [
            (1, 9, -2, -1, None, 0.25, None, -1),
            (3, 9, -1, 0, -1, 0.25, -1, 0),
            (5, 9, 0, 1, None, 0.25, 0, 1),
        ],
    )
    errors = spark.read.parquet(str(tmp_path / "quarantine")).select("problem")
    assert_rows_equal(
        errors, [("truncated or malformed stream",), ("not an object stream",)]
    )
    counts = run_report(
        spark, str(tmp_path / "in"), str(tmp_path / "in/c"), format="native"
    )
    assert_rows_equal(counts, [(2, 0)])


def test_corrupt_binary_snapshot_raises_only_stream_error(binary_snapshot):
    for length in range(len(binary_snapshot)):
        with pytest.raises(StreamError):
            read_list(binary_snapshot[:length])
    rng, num_rejected = random.Random(1), 0
    for _ in range(3000):
        corrupted = bytearray(binary_snapshot)
        corrupted[rng.randrange(len(corrupted))] = rng.choice(
            [rng.randrange(256), *range(0x70, 0x7F)]
        )
        try:
            read_list(bytes(corrupted))
        except StreamError:
            num_rejected += 1
    assert num_rejected > 0
