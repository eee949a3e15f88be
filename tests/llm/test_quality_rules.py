import random
import re
from collections import defaultdict

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.brute_force import load
from tests.support.compare import assert_rows_equal, to_row_tuples
from walkmatch.llm.quality_rules import Rule, apply_rules, drop_rejected
from walkmatch.llm.queries import rule_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measured(text: str | None) -> tuple:
    words = split_words(text)
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 7):
        ngram_starts[tuple(words[start : start + 8])].append(start)
    repeated_positions = {
        start + i
        for starts in ngram_starts.values()
        if starts[1:]
        for start in starts
        for i in range(8)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return *counts, len(lines) - len(set(lines)), len(repeated_positions), base_failed


def test_metrics_match_brute_force_on_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a ", "A ", "b\n", "b\r\n", " \n", "#é "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 6)], k=n)) for n in range(120)
    ]
    passage = " ".join(f"w{n}" for n in range(15))
    long_text = generate_text(rng, 150_000)
    texts += [f"{passage} {generate_text(rng, n)} {passage}" for n in (69, 70)]
    texts += [*EDGE_CASE_TEXTS, f"{long_text} {long_text[:2000]}"]
    result = rule_verdicts(spark, write_corpus(tmp_path, texts))
    assert collect_ordered_by_id(result, *METRIC_COLUMNS) == list(map(measured, texts))
    assert result.where("kept AND base_failed").isEmpty()


def test_rule_verdicts_match_quality_labels(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in load(sample_dir, "documents")}
    rows = {
        row["doc_id"]: row
        for row in rule_verdicts(spark, sample_dir).toArrow().to_pylist()
    }
    assert all(
        tuple(map(rows[doc_id].get, METRIC_COLUMNS)) == measured(text)
        for doc_id, text in texts.items()
    )
    eval_labels = [
        row
        for row in load(sample_dir, "labels")
        if not rows[row["doc_id"]]["base_failed"]
    ]
    assert (
        sum(rows[row["doc_id"]]["kept"] != row["quality"] for row in eval_labels)
        < len(eval_labels) / 100
    )


def test_rejects_on_one_strong_or_two_weak_rule_violations(spark):
    clean = generate_text(random.Random(2), 60)
    non_english = " ".join(f"sana{n}" for n in range(60))
    texts = [
        clean,
        clean.upper(),
        clean.replace(" ", "# "),
        non_english,
        non_english.replace(" ", "\n"),
    ]
    assert collect_ordered_by_id(
        apply_rules(documents(spark, texts)), "kept", "broken_rules"
    ) == [
        (True, []),
        (False, ["shouting"]),
        (False, ["symbols", "few_stop_words"]),
        (True, ["few_stop_words"]),
        (False, ["few_stop_words", "short_lines"]),
    ]


def test_custom_rules_compile_to_single_pass_without_python_udfs(spark, capsys):
    docs = spark.range(3).selectExpr(
        "id AS doc_id", "repeat('x ', CAST(id AS INT)) AS text"
    )
    result = apply_rules(docs, [Rule("exactly_one", "n_words", 1, 1)])
    assert collect_ordered_by_id(result, "kept") == [False, True, False]
    assert collect_ordered_by_id(apply_rules(docs, []), "kept") == [True] * 3
    result.where("kept").explain()
    plan = capsys.readouterr().out
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("split(") == 1


def test_drop_rejected_preserves_duplicate_rows_and_extra_columns(spark):
    docs = documents(spark, [generate_text(random.Random(3), 50), *EDGE_CASE_TEXTS])
    docs = with_conflicting_columns(docs.union(docs), "kept", "n_words")
    assert_rows_equal(drop_rejected(docs), to_row_tuples(docs.where("doc_id = 0")))
    assert apply_rules(docs).where("kept").count() == 2
    assert drop_rejected(docs.limit(0)).isEmpty()
