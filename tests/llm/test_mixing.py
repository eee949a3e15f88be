import math
import random

import pandas as pd
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_words,
    write_corpus,
)
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, to_row_tuples
from tests.support.settings import LARGE_SCALE_CONF, configured
from walkmatch.llm.mixing import MixSettings, mix_sources, plan_mix
from walkmatch.llm.queries import source_mix

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, words bigint"


def targets(sizes: dict) -> dict:
    """Compute per-source target sizes by water-filling, with weights 5, 2 and 1 in rotation.

    Targets above twice the source size are capped and the excess redistributed until all fit.
    """
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source in weights
            if size_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: size_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 2.0 * sizes[source]
            del weights[source]


def test_sources_meet_their_capped_targets(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "w " * int(rng.lognormvariate(4, 1)) for _ in range(600)
    ] + EDGE_CASE_TEXTS[:7]
    source_names = ["B", "a", "", "é", "😀", "～", None]
    sources = [
        *rng.choices(source_names, [1, 9, 2, 3, 1, 4, 5], k=600),
        "void",
        *["a"] * 6,
    ]
    rows = (
        source_mix(spark, write_corpus(tmp_path, texts, sources=sources))
        .toArrow()
        .to_pylist()
    )
    sizes = dict.fromkeys(sources, 0)
    sampled_sizes = dict.fromkeys(sources, 0)
    for text, source in zip(texts, sources):
        sizes[source] += len(split_words(text))
    target_sizes = targets(sizes)
    assert sorted(row["doc_id"] for row in rows) == list(range(len(texts)))
    for row in rows:
        source = sources[row["doc_id"]]
        size = len(split_words(texts[row["doc_id"]]))
        assert (row["size"], row["source_size"]) == (size, sizes[source])
        assert row["target"] == pytest.approx(target_sizes[source])
        assert row["taken"] in (0, size, 2 * size)
        sampled_sizes[source] += row["taken"]
    assert sampled_sizes == pytest.approx(target_sizes, rel=0.005)


def test_skewed_sources_use_exponential_tilting_and_deterministic_rounding(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "hot" if doc_id % 3 else "rest", rng.randint(1, 500))
        for doc_id in range(9000)
    ]
    docs = frame(spark, SIZED_DOCS_SCHEMA, rows)
    settings = MixSettings(scale=1.0, max_copies=3)
    plan = plan_mix(docs, {"hot": 1, "rest": 2}, settings, size="words").toArrow()
    for _, group in plan.to_pandas().groupby("source"):
        uncapped = group[group.rate < 3]
        tilts = uncapped.rate.map(math.log) / uncapped.words
        assert tilts.min() == pytest.approx(tilts.max())
        assert (group.rate * group.words).sum() == pytest.approx(
            group.target.iloc[0], rel=1e-5
        )
        assert group.taken.sum() == pytest.approx(group.target.iloc[0], rel=1e-3)
        errors = group.copies - group.rate
        assert errors.abs().max() < 1
        assert (
            errors.groupby(pd.qcut(group.words, 3), observed=True).mean().abs().max()
            < 0.05
        )
    with configured(spark, LARGE_SCALE_CONF):
        rerun_plan = plan_mix(
            docs.repartition(5), {"hot": 1, "rest": 2}, settings, size="words"
        )
        assert_rows_equal(rerun_plan, to_row_tuples(plan))


def test_zero_length_power_gives_uniform_rate_per_source(spark):
    docs = frame(
        spark,
        SIZED_DOCS_SCHEMA,
        [(doc_id, "ab"[doc_id % 2], 10 + doc_id // 2) for doc_id in range(40)],
    )
    plan = plan_mix(
        docs, {"a": 3, "b": 1}, MixSettings(scale=1, length_power=0), size="words"
    )
    assert_rows_equal(
        plan.select("source", "rate").distinct(),
        [("a", 1.5), ("b", 0.5)],
        tolerance=1e-4,
    )


def test_upsampled_rows_preserve_all_columns(spark):
    rows = [
        (1, None, "x y"),
        (1, None, "x y"),
        (None, None, "z"),
        (2, "unwanted", "x"),
        (3, None, ""),
    ]
    docs = with_conflicting_columns(
        frame(spark, "doc_id bigint, source string, text string", rows), "size"
    )
    mixed_df = mix_sources(docs, {None: 1}, MixSettings(scale=9))
    assert mixed_df.columns == [*docs.columns, "copy"]
    expected = [(doc_id, "size", copy) for doc_id in (1, 1, None) for copy in (1, 2)]
    assert_rows_equal(mixed_df.select("doc_id", "size", "copy"), expected)


def test_settings_and_weights_are_validated(spark):
    with pytest.raises(ValueError):
        MixSettings(max_copies=0)
    with pytest.raises(ValueError):
        plan_mix(frame(spark, SIZED_DOCS_SCHEMA, []), [-1], size="words")
