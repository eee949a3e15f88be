import random

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal
from walkmatch import cli
from walkmatch.llm.__main__ import JOBS
from walkmatch.llm.queries import QUERIES
from walkmatch.runtime.scratch import store

RNG = random.Random(1)
CLEAN_TEXTS = [generate_text(RNG, 100) for _ in range(4)]
BENCHMARK_ITEM = generate_text(RNG, 20)
# The email address is synthetic test data.
DIRTY_TEXTS = [
    f"{CLEAN_TEXTS[0]} again",
    f"{generate_text(RNG, 80)} {BENCHMARK_ITEM}",
    f"{generate_text(RNG, 99)} a@example.org",
]
REDACTED_TEXT = DIRTY_TEXTS[2].replace("a@example.org", "[EMAIL]")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_TEXTS + DIRTY_TEXTS + EDGE_CASE_TEXTS,
        [BENCHMARK_ITEM],
    )


def test_pipeline_applies_all_stages(spark, data_dir):
    mixed_df = corpus_pipeline.run(spark, data_dir)
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in [*enumerate(CLEAN_TEXTS), (6, REDACTED_TEXT)]
    ]
    assert_rows_equal(
        mixed_df.where("copy = 1").select("doc_id", "text", "n_chars"), expected
    )
    assert mixed_df.count() in (7, 8)


@pytest.mark.parametrize(
    "name, rows",
    [
        ("quality_rules", 3),
        ("near_dedup", 10),
        ("decontamination", 12),
        ("pii", 12),
        ("mixing", 8),
    ],
)
def test_stages_handle_edge_cases_extra_columns_and_empty_tables(
    spark, data_dir, name, rows
):
    edge_case_rows = [
        {"doc_id": doc_id, "text": text, "source": "web"}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        {},
        {"text": CLEAN_TEXTS[0]},
        *[{"doc_id": 99, "text": CLEAN_TEXTS[1]}] * 2,
    ]
    conflicting_names = (
        "kept",
        "n_words",
        "class_id",
        "spans",
        "pii",
        "size",
        "copies",
    )
    docs = store(
        with_conflicting_columns(
            frame(spark, DOCUMENTS_SCHEMA, edge_case_rows), *conflicting_names
        )
    ).frame
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, data_dir)
    assert result.drop("copy").dtypes == docs.dtypes
    assert (
        len((result.where("copy = 1") if name == "mixing" else result).toArrow())
        == rows
    )
    assert stage(spark, docs.limit(0), data_dir).isEmpty()


@pytest.mark.parametrize("query", QUERIES)
def test_queries_handle_empty_tables(spark, tmp_path, query):
    assert not query(spark, write_corpus(tmp_path, [])).collect()


def test_cli_saves_report(spark, data_dir, tmp_path):
    assert (
        cli.main(["personal_data", data_dir, "--save", str(tmp_path / "found")], JOBS)
        == 0
    )
    pii_df = spark.read.parquet(str(tmp_path / "found")).where("spans != ''")
    assert_rows_equal(pii_df.select("doc_id", "n_email"), [(6, 1)])
