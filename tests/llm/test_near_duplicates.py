import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.brute_force import load
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal
from walkmatch.llm import verification
from walkmatch.llm.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from walkmatch.llm.probminhash import Shingles
from walkmatch.llm.queries import duplicate_classes


def shingles(text: str | None) -> Counter:
    words = split_words(ascii_lower(text))
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def similarity(x: Counter, y: Counter) -> float:
    weights = Counter((x[key], y[key]) for key in x | y)
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in weights.items())
        for (a, b), n in weights.items()
        if a and b
    )


def compute_reference_classes(texts: list) -> list[int]:
    doc_shingles, inverted_index, classes = (
        list(map(shingles, texts)),
        defaultdict(list),
        list(range(len(texts))),
    )
    for doc_index, shingle_counts in enumerate(doc_shingles):
        for shingle in shingle_counts:
            inverted_index[shingle].append(doc_index)
    groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for group in groups for pair in combinations(group, 2)}:
        if (
            classes[a] != classes[b]
            and similarity(doc_shingles[a], doc_shingles[b]) >= 0.8 - 1e-12
        ):
            low, high = sorted([classes[a], classes[b]])
            classes = [low if class_id == high else class_id for class_id in classes]
    return classes


def generate_adversarial_texts() -> list:
    """Generate transitive chains, near-threshold groups, a widely shared passage and edge cases."""
    rng = random.Random(1)
    words = [f"w{n}" for n in range(500)]
    passage = generate_text(rng, 70)
    texts = [" ".join(words[start : start + 104]) for start in range(0, 300, 9)]
    texts += [" ".join(f"v{n}" for n in range(count)) for count in (104, 84, 67)]
    texts += [
        f"{passage} {generate_text(rng, rng.choice([2, 8, 12, 16, 25, 40]))}"
        for _ in range(200)
    ]
    base_words = generate_text(rng, 200).split()
    for _ in range(80):
        edit_positions = rng.sample(range(200), rng.randint(1, 6))
        texts.append(
            " ".join(
                generate_text(rng, 1) if i in edit_positions else w
                for i, w in enumerate(base_words)
            )
        )
    texts += [
        texts[0].upper().replace(" ", "\n"),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "again " * 20 + "once",
    ]
    rng.shuffle(texts)
    return texts


def test_signature_match_rate_approximates_exact_similarity():
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("ab", [n, 1], k=size))
        for n in (1, 3, 6)
        for size in (9, 4000)
    ]
    doc_shingles = Shingles.of(pa.array(texts), 5)
    signatures = doc_shingles.signatures(4000)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(shingles(texts[a]), shingles(texts[b]))
        assert doc_shingles.similarity(a, b) == pytest.approx(expected)
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )
    assert (
        Shingles.of(pa.array(texts[3:4]), 5).signatures(4000) == signatures[3]
    ).all()


def test_classes_match_brute_force(spark, tiny_dir):
    rows = sorted(load(tiny_dir, "documents"), key=lambda row: row["doc_id"])
    expected = [
        rows[index]["doc_id"]
        for index in compute_reference_classes([row["text"] for row in rows])
    ]
    assert (
        collect_ordered_by_id(duplicate_classes(spark, tiny_dir), "class_id")
        == expected
    )


def test_pruning_and_tiling_preserve_duplicate_classes(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(verification, "PROBE_BLOCK", 2000)
    monkeypatch.setattr(verification, "MEMBER_BLOCK", 1000)
    monkeypatch.setattr(verification, "CROWD", 10)
    texts = generate_adversarial_texts()
    classes = near_duplicate_classes(documents(spark, texts))
    assert collect_ordered_by_id(classes, "class_id") == compute_reference_classes(
        texts
    )


def test_large_group_with_dissimilar_min_id_doc_avoids_quadratic_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(verification, "PROBE_BLOCK", 3000)
    base_words = [f"w{n}" for n in range(100)]
    texts = [
        " ".join([*base_words, *(f"x{i}_{n}" for n in range(25))]) for i in range(40)
    ]
    texts += [" ".join([*base_words, f"y{i}"]) for i in range(600)]
    original_links, calls = verification.links, []

    def links_spy(groups, *args):
        calls.append(
            {"thorough": args[-1], "large": verification.has_many_tiles(groups)}
        )
        return original_links(groups, *args)

    monkeypatch.setattr(verification, "links", links_spy)
    classes = near_duplicate_classes(documents(spark, texts))
    assert collect_ordered_by_id(classes, "class_id") == [*range(40), *[40] * 600]
    assert {call["thorough"] for call in calls if call["large"]} == {False}


def test_prunes_probes_that_only_share_a_common_passage(spark):
    rng = random.Random(3)
    passage = generate_text(rng, 60)
    docs = documents(
        spark,
        [
            f"{passage} only{n} {generate_text(rng, 40 if n > 1 else 1)}"
            for n in range(99)
        ],
    )
    group_exprs = (
        "0L AS group",
        "doc_id AS id",
        "doc_id AS class_id",
        "99L AS size",
        "true AS probe",
    )
    remaining_df = verification.prune_unmatchable_probes(
        docs.selectExpr(*group_exprs), docs.toDF("id", "text"), shingle=5, threshold=0.8
    )
    assert_rows_equal(remaining_df.select("id"), [(0,), (1,)])


def test_keeps_one_row_per_duplicate_class(spark):
    rows = [
        (5, "a b"),
        (-3, "A  b"),
        (-3, "A  b"),
        (None, "a b"),
        (7, None),
        (8, None),
        (9, "c"),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id int, text string", rows), "class_id"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[2:])


def test_settings_are_validated():
    with pytest.raises(ValueError):
        DedupSettings(threshold=0)
