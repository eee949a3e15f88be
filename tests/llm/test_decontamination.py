import random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, to_row_tuples
from walkmatch.llm import decontamination, words
from walkmatch.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from walkmatch.llm.queries import benchmark_overlap, get_reference_sql, table

BENCHMARK_SCHEMA = "item_id bigint, text string"


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    items = [
        generate_text(rng, count)
        for count in (3, 12, 13, 14, 40, 40, 5, 20, 20, 20, 20)
    ]
    items += [items[4], "again again", "WORD", *EDGE_CASE_TEXTS]
    texts = [
        *EDGE_CASE_TEXTS,
        items[4][:50],
        items[4][50:],
        f"{items[10]} {items[9]} {items[2]}",
    ]
    texts += [f"{items[0]} {'zz ' * count}" for count in (57, 58)]
    for item in items[:11]:
        reformatted = item.title().replace(" ", rng.choice([" ", ",\n", " -- "]))
        texts.append(
            f"{generate_text(rng, 30)} 😀 {reformatted}. {generate_text(rng, rng.choice([0, 900]))}"
        )
    return write_corpus(tmp_path_factory.mktemp("planted"), texts, items)


@pytest.mark.parametrize("folder", ["planted_dir", "tiny_dir"])
def test_overlap_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(get_reference_sql("benchmark_overlap")).fetchall()
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(benchmark_overlap(spark, data_dir), expected)


def test_matches_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, planted_dir
):
    docs, benchmark = (
        table(spark, planted_dir, name) for name in ("documents", "benchmark")
    )
    benchmark = benchmark.where("length(text) < 1000")
    columns = ("spans", "items", "contaminated")
    chunked_df = find_contamination(docs, benchmark, broadcast_bytes=400)
    assert collect_ordered_by_id(chunked_df, *columns) == collect_ordered_by_id(
        find_contamination(docs, benchmark), *columns
    )


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(words, "mix", np.zeros_like)
    window_index = decontamination._build_window_index(
        pa.table({"item": ["7"], "text": ["a b"]}), 13
    )
    matches = decontamination._scan_texts(pa.array(["c d", "c a b"]), window_index)
    assert matches == [(2, [], []), (3, [(1, 3, 2, 5)], ["7"])]


def test_removes_contaminated_spans_or_documents(spark):
    benchmark = frame(spark, BENCHMARK_SCHEMA, [(None, "two plus two"), (1, None)])
    texts = [
        "😀 Two, plus two? é two plus two",
        f"two plus two{' x' * 60}",
        "two plus",
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "spans", "items", "contaminated"
    )
    cleaned_df = remove_contaminated_spans(docs, benchmark)
    assert cleaned_df.columns == docs.columns
    assert collect_ordered_by_id(cleaned_df, "text") == [
        "😀 ? é ",
        " x" * 60,
        "two plus",
        None,
    ]
    assert_rows_equal(
        drop_contaminated(docs.union(docs), benchmark),
        to_row_tuples(docs.where("doc_id > 0")) * 2,
    )
    assert (
        collect_ordered_by_id(find_contamination(docs, benchmark), "items") == [[]] * 4
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark).isEmpty()
