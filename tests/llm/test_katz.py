import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    ascii_lower,
    with_conflicting_columns,
    split_words,
)
from tests.support.builders import frame
from tests.support.compare import assert_rows_equal, to_row_tuples
from tests.support.events import recorded
from walkmatch.llm.katz import KatzModel, compute_good_turing_discounts
from walkmatch.llm.queries import language_model_scores


def grams(text: str | None, order: int) -> list[tuple]:
    tokens = [" start"] * (order - 1) + split_words(ascii_lower(text)) + [" end"]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


class ReferenceKatzModel:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.after = defaultdict(dict)
        self.seen = {}
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in grams(text, n))
            self.seen[n] = Counter(counts.values())
            for ngram, count in counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count

    def discounted(self, n: int, count: int) -> float:
        count_freqs = self.seen[n]
        if count > 5 or count_freqs[1] in (0, 6 * count_freqs[6]):
            return count
        correction = 6 * count_freqs[6] / count_freqs[1]
        adjusted_count = (count + 1) * count_freqs[count + 1] / count_freqs[count]
        discount = (adjusted_count / count - correction) / (1 - correction)
        return count * discount if 0 < discount < 1 else count

    def probability(self, context: tuple, token: str) -> float:
        next_counts = self.after.get(context)
        if not next_counts:
            return self.probability(context[1:], token)
        discounted_counts = {
            word: self.discounted(len(context) + 1, n)
            for word, n in next_counts.items()
        }
        total = sum(next_counts.values()) + (discounted_counts == next_counts)
        if token in discounted_counts:
            return discounted_counts[token] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        normalizer = 1 - sum(
            self.probability(context[1:], word) for word in discounted_counts
        )
        return backoff_mass * self.probability(context[1:], token) / normalizer

    def row(self, text: str | None) -> tuple:
        unigrams = self.after[()]
        counts = [unigrams.get(token, 0) for (token,) in grams(text, 1)]
        base_score = sum(
            math.log10((n + 1) / (sum(unigrams.values()) + len(unigrams) + 1))
            for n in counts
        )
        ngram_counts = Counter(grams(text, self.order)).items()
        score = sum(
            n * math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram, n in ngram_counts
        )
        return len(counts), sum(map(bool, counts)), base_score, score


def generate_zipf_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.8))}" for _ in range(rng.randrange(20)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("order, fan_out", [(1, 99), (2, 99), (3, 99), (2, 2)])
def test_scores_match_reference_model_regardless_of_fan_out(
    spark, monkeypatch, order, fan_out
):
    monkeypatch.setattr("walkmatch.llm.ngram_tables.FAN_OUT", fan_out)
    train_texts = generate_zipf_texts(1, 60) + EDGE_CASE_TEXTS[:6] * 2
    texts = train_texts[:20] + generate_zipf_texts(2, 20) + EDGE_CASE_TEXTS
    model = KatzModel.fit(documents(spark, train_texts), order, chunk_tokens=100)
    scores = model.score(
        with_conflicting_columns(documents(spark, texts), "score"), chunk_tokens=100
    )
    reference = ReferenceKatzModel(train_texts, order)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert model.summary.shards > 4
    assert_rows_equal(scores.drop("perplexity"), expected, tolerance=1e-9)
    vocabulary = [*reference.after[()], " unknown"]
    for context in random.Random(order).choices(list(reference.after), k=5):
        assert sum(
            reference.probability(context, token) for token in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, fan_out", [(1, 99), (3, 99), (2, 2)])
def test_training_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr("walkmatch.llm.ngram_tables.FAN_OUT", fan_out)
    texts = generate_zipf_texts(1, 60) + EDGE_CASE_TEXTS[:6] * 2
    model = KatzModel.fit(
        documents(spark, texts), order, chunk_tokens=100, score_training=True
    )
    reference = ReferenceKatzModel(texts, order)
    expected = [(doc_id, *reference.row(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(
        model.training_scores.drop("perplexity"), expected, tolerance=1e-9
    )


def test_fit_shuffles_ngrams_only_once(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        " ".join(f"w{rng.randrange(1000)}" for _ in range(1000)) for _ in range(100)
    ]
    num_bigrams = len({ngram for text in texts for ngram in grams(text, 2)})
    with recorded(spark, tmp_path / "log") as metrics:
        KatzModel.fit(documents(spark, texts).coalesce(1))
    # Shuffle size is about 7 bytes per key, plus 2 per token sent to meet its lookup results.
    assert metrics.bytes_shuffled < 12 * num_bigrams


def test_scores_each_row_once_including_nulls_and_duplicates(spark, tmp_path):
    rows = [*enumerate(generate_zipf_texts(5, 40) + [None, ""])]
    rows += [*rows[:15], (None, "w1 unheard"), (None, None)]
    docs = frame(spark, "doc_id bigint, text string", rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {
        doc_id: None if doc_id is None else zlib.crc32(b"%d" % doc_id) % 7 == 2
        for doc_id, _ in rows
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if held_out[doc_id] is False], 2
    )
    assert_rows_equal(
        language_model_scores(spark, str(tmp_path)).drop("train_tokens", "perplexity"),
        [(doc_id, held_out[doc_id], *reference.row(text)) for doc_id, text in rows],
        tolerance=1e-9,
    )


def test_discounted_mass_equals_singleton_count():
    count_freqs = [1000, 300, 150, 90, 60, 40]
    discounted_mass = sum(
        (1 - compute_good_turing_discounts(count_freqs)[count]) * count * n
        for count, n in enumerate(count_freqs, 1)
    )
    assert discounted_mass == pytest.approx(count_freqs[0])
    assert compute_good_turing_discounts([0] * 6) == [1.0] * 7


def test_reloaded_model_returns_same_scores_with_null_and_duplicate_ids(
    spark, tmp_path
):
    model = KatzModel.fit(documents(spark, generate_zipf_texts(3, 30)))
    model.save(str(tmp_path))
    assert (tmp_path / "tables" / "kind=contexts" / "n=2").is_dir()
    docs = frame(
        spark, "doc_id string, text string", [(None, "w1"), ("a", "w2 w1"), ("a", None)]
    )
    scores = KatzModel.load(spark, str(tmp_path)).score(docs)
    assert_rows_equal(scores, to_row_tuples(model.score(docs)))
    assert_rows_equal(
        scores.select("doc_id", "n_tokens"), [(None, 2), ("a", 3), ("a", 1)]
    )


def test_model_fit_on_empty_input_treats_all_tokens_as_unknown(spark):
    docs = documents(spark, ["some words"])
    assert collect_ordered_by_id(
        KatzModel.fit(docs.limit(0)).score(docs), "n_known", "score"
    ) == [(0, 0.0)]
    assert KatzModel.fit(docs.limit(0), score_training=True).training_scores.isEmpty()


def test_held_out_scores_beat_add_one_unigram_baseline(spark, sample_dir):
    scores = language_model_scores(spark, sample_dir).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.95
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
