import random

import pyarrow.compute as pc
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.brute_force import load
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, to_row_tuples
from walkmatch.llm.model_files import load_model, save_model
from walkmatch.llm.quality_classifier import QualityClassifier
from walkmatch.llm.queries import quality_scores, table, toxicity_scores
from walkmatch.llm.toxicity import ToxicityClassifier
from walkmatch.llm.training import SampleLimits, sample_labelled_docs

LABELS_SCHEMA = "doc_id bigint, mark int"
CLASSIFIERS = [QualityClassifier, ToxicityClassifier]


@pytest.mark.parametrize(
    "query, label, recall",
    [(quality_scores, "quality", 0.85), (toxicity_scores, "toxic", 0.75)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, recall
):
    result = query(spark, sample_dir).toArrow()
    held_out = {row["doc_id"]: row for row in result.to_pylist() if row["held_out"]}
    labels = [row for row in load(sample_dir, "labels") if row["doc_id"] in held_out]
    for value in (0, 1):
        correct = [
            held_out[row["doc_id"]]["predicted"] == value
            for row in labels
            if row[label] == value
        ]
        assert sum(correct) >= recall * len(correct)

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flip_expr = (
        f"IF(crc32(CAST(doc_id AS STRING)) % 3 = 1, 1 - {label}, {label}) AS {label}"
    )
    flipped_df = (
        table(spark, sample_dir, "labels")
        .selectExpr("doc_id", flip_expr)
        .repartition(3)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(query(spark, str(tmp_path)), to_row_tuples(result))


def test_detects_toxic_windows_at_end_of_long_text(spark):
    rng = random.Random(1)

    def generate_toxic_text(count: int) -> str:
        # These insults are synthetic test data.
        parts = (
            f"{generate_text(rng, 25)} {rng.choice(['Zork', 'grumvix', 'yuck!'])}"
            for _ in range(count)
        )
        return " ".join(parts)

    texts = [
        (
            generate_toxic_text(rng.randint(1, 6))
            if n % 4 == 0
            else generate_text(rng, 100)
        )
        for n in range(300)
    ]
    labels = frame(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(300)])
    model = ToxicityClassifier.fit(
        sample_labelled_docs(documents(spark, texts), labels, "mark")
    )
    long_text = generate_text(rng, 30_000)
    scores = collect_ordered_by_id(
        model.score(
            documents(spark, [f"{long_text} {generate_toxic_text(8)}", long_text, None])
        ),
        "score",
    )
    assert scores[0] > 0.7 and max(scores[1:]) < 0.3


def test_sampling_deduplicates_and_respects_limits_without_truncating(spark):
    rng = random.Random(2)
    texts = (
        [generate_text(rng, 20) for _ in range(200)]
        + ["one copy"] * 50
        + ["long " * 9000]
    )
    docs = documents(spark, texts)
    labels = frame(spark, LABELS_SCHEMA, [(n, int(n >= 100)) for n in range(300)])
    assert len(sample_labelled_docs(docs, labels, "mark").labels) == 202
    assert (
        len(sample_labelled_docs(docs, labels, "mark", SampleLimits(rows=10)).labels)
        <= 20
    )
    limited_sample = sample_labelled_docs(
        docs, labels, "mark", SampleLimits(bytes=3200)
    )
    assert 4000 < pc.sum(pc.binary_length(limited_sample.texts)).as_py() <= 6400
    assert set(limited_sample.texts.to_pylist()) <= set(texts)


@pytest.mark.parametrize("classifier", CLASSIFIERS)
@pytest.mark.parametrize("marks", [[], [1, 1], [0, None, 7], [0, 1, 1, 0, 1, 0, 1, 0]])
def test_returns_probabilities_for_edge_cases_and_few_labels(
    spark, tmp_path, classifier, marks
):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS * 2), "score")
    labels = frame(
        spark, LABELS_SCHEMA, [*enumerate(marks), *enumerate(marks), (None, 1)]
    )
    model = classifier.fit(sample_labelled_docs(docs, labels, "mark"))
    save_model(spark, model, str(tmp_path / "model.json"))
    assert load_model(spark, classifier, str(tmp_path / "model.json")) == model
    scores = collect_ordered_by_id(model.score(docs), "score")
    assert all(0 <= score <= 1 for score in scores) and scores[0] == scores[1]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert marks or set(scores) == {0.5}
