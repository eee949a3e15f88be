"""Score toxicity by comparing how text windows compress under a toxic and a non-toxic dictionary.

A toxic text is mostly non-toxic words, so dictionaries of each class's most frequent substrings
would be nearly identical. Each dictionary is instead trained contrastively, on the discriminative
terms of its class. Before compression every word is replaced by a fixed-width hash, so that
zstandard matches whole words rather than coincidental substrings, and a short insult has the same
weight as a long one.
"""

from dataclasses import dataclass
from itertools import compress
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from walkmatch.llm.columns import map_texts, sanitize_text
from walkmatch.llm.training import Calibration, Sample, CompressedSizeEstimator
from walkmatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    TokenizedTexts,
    slice_texts,
    concat_ranges,
)

_WINDOW_WORDS = 32
_CODE_BYTES = 8
# zstandard leaves a block uncompressed unless the saving exceeds a minimum. Padding ensures it does.
_PADDING = bytes(64)
_GAIN_THRESHOLDS = (2, 4, 7, 10)
# Span lengths for the scan statistic, in consecutive windows.
_SCAN_LENGTHS = (8, 64)
_NUM_FOLDS = 4
# Minimum log-likelihood ratio for a term, relative to the highest expected by chance among terms
# that are at least as frequent.
_SHRINKAGE_FACTOR = 0.7


def _count_terms(sample: Sample) -> tuple[np.ndarray, np.ndarray]:
    """Return a sample's distinct terms and their [non-toxic, toxic] document frequencies."""
    doc_terms = []
    for batch in slice_texts(sample.texts):
        words = TokenizedTexts(batch, PUNCTUATION_SPLIT_TABLE)
        for hashes in np.split(words.hashes(), words.first[1:]):
            doc_terms.append(np.unique(hashes, return_counts=True)[0])
    class_counts = []
    for is_toxic in (False, True):
        class_terms = [
            terms for terms, label in zip(doc_terms, sample.labels) if label == is_toxic
        ]
        terms, doc_freqs = np.unique(
            np.concatenate([np.zeros(0, np.uint64), *class_terms]), return_counts=True
        )
        class_counts.append((terms, np.outer(doc_freqs, [not is_toxic, is_toxic])))
    return _merge_term_counts(class_counts)


def _merge_term_counts(
    term_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    terms, inverse = np.unique(
        np.concatenate([terms for terms, _ in term_counts]), return_inverse=True
    )
    counts = np.concatenate([counts for _, counts in term_counts])
    return terms, np.column_stack([np.bincount(inverse, column) for column in counts.T])


def _build_dictionary(
    terms: np.ndarray, class_counts: np.ndarray, other_counts: np.ndarray, size: int
) -> bytes:
    """Build a dictionary of the term hashes that are far more frequent in one class than the other.

    A term must be at least ten times as frequent, with a log-likelihood ratio (Dunning, 1993) above
    a threshold that grows with its frequency rank. The highest-scoring terms come last, where
    zstandard can reference them most cheaply.
    """
    total = class_counts + other_counts
    prior = (class_counts.sum() + 1) / (total.sum() + 2)
    llr = sum(
        observed * np.log(np.maximum(observed, 1) / (total * expected_rate))
        for observed, expected_rate in (
            (class_counts, prior),
            (other_counts, 1 - prior),
        )
    )
    freq_rank = len(total) - np.searchsorted(np.sort(total), total)
    selected = (class_counts * (1 - prior) >= 10 * other_counts * prior) & (
        llr > _SHRINKAGE_FACTOR * np.log(freq_rank)
    )
    ranked = terms[selected][np.argsort(llr[selected], kind="stable")]
    return _PADDING + ranked.tobytes()[-size:] + _PADDING


def _build_dictionaries(
    term_counts: list[tuple[np.ndarray, np.ndarray]], size: int
) -> tuple[bytes, bytes]:
    terms, counts = _merge_term_counts(term_counts)
    nontoxic, toxic = counts.T
    return _build_dictionary(terms, toxic, nontoxic, size), _build_dictionary(
        terms, nontoxic, toxic, size
    )


def _compute_window_gains(
    texts: pa.Array, toxic_dict: bytes, nontoxic_dict: bytes
) -> list[np.ndarray]:
    """Return, for each text, the bytes saved per window by using the toxic dictionary."""
    toxic_estimator, nontoxic_estimator = (
        CompressedSizeEstimator(d, level=5, min_match=6)
        for d in (toxic_dict, nontoxic_dict)
    )
    gains = []
    for batch in slice_texts(texts):
        words = TokenizedTexts(batch, PUNCTUATION_SPLIT_TABLE)
        encoded = words.hashes().tobytes()
        counts = -(-words.counts // _WINDOW_WORDS)
        starts = (
            np.repeat(words.first, counts)
            + concat_ranges(0 * counts, counts) * _WINDOW_WORDS
        )
        ends = np.minimum(
            starts + _WINDOW_WORDS, np.repeat(words.first + words.counts, counts)
        )
        spans = zip((starts * _CODE_BYTES).tolist(), (ends * _CODE_BYTES).tolist())
        windows = [_PADDING + encoded[start:end] + _PADDING for start, end in spans]
        bytes_saved = nontoxic_estimator.sizes(windows) - toxic_estimator.sizes(windows)
        gains += np.split(bytes_saved, np.cumsum(counts)[:-1])
    return gains


def _count_hits(gains: list[np.ndarray], threshold: int) -> list[np.ndarray]:
    """Count the hits per window of each text, one for every ``threshold`` bytes saved."""
    return [np.maximum(gain, 0) // threshold for gain in gains]


def _compute_scan_statistic(hits: np.ndarray, base_rate: float) -> float:
    """Measure how unlikely a text's hits would be in a non-toxic text of the same length.

    The statistic is the highest Poisson log-likelihood ratio over the whole text or any scanned
    span, minus a multiple-comparison penalty for the number of such spans. A single toxic passage
    in a long text therefore scores high, while a few isolated hits do not.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(hits)])
    best = 0.0
    for width in {min(length, len(hits)) for length in (*_SCAN_LENGTHS, len(hits))}:
        observed = (prefix_sums[width:] - prefix_sums[:-width]).max()
        expected = base_rate * width
        if observed > expected:
            llr = observed * log(observed / expected) - observed + expected
            best = max(best, llr - log(len(hits) / width))
    return best


def _compute_features(hits: list[np.ndarray], base_rate: float) -> np.ndarray:
    return np.log1p(
        [_compute_scan_statistic(h, base_rate) if h.any() else 0 for h in hits]
    ).reshape(-1, 1)


@dataclass(frozen=True)
class ToxicityClassifier:
    """Predicts toxicity from a text's compressed sizes under two zstandard dictionaries.

    Attributes:
        threshold: the bytes that the toxic dictionary must save in a window for each hit.
        chance: the baseline rate of hits per window in non-toxic text.
    """

    toxic: bytes
    ordinary: bytes
    threshold: int
    chance: float
    calibration: Calibration

    @classmethod
    def fit(
        cls, sample: Sample, dictionary_bytes: int = 1 << 16
    ) -> "ToxicityClassifier":
        """Train on a bounded sample from ``training.sample_labelled_docs``, where label 1 is toxic.

        The threshold and calibration are chosen by cross-validation on out-of-fold texts. With only
        one class every text gets the smoothed label rate, and with no rows it gets 0.5.
        """
        folds = [fold for _, fold in sample.folds(_NUM_FOLDS)]
        counts = [_count_terms(fold) for fold in folds]
        gains = []
        for i, fold in enumerate(folds):
            train_counts = counts[:i] + counts[i + 1 :]
            gains += _compute_window_gains(
                fold.texts, *_build_dictionaries(train_counts, dictionary_bytes)
            )
        labels = np.concatenate([fold.labels for fold in folds])
        trials = []
        for threshold in _GAIN_THRESHOLDS:
            hits = _count_hits(gains, threshold)
            base_rate = float(np.concatenate([[0, 1], *compress(hits, ~labels)]).mean())
            features = _compute_features(hits, base_rate)
            calibration = Calibration.fit(features, labels, penalty=0.02)
            trials.append(
                (calibration.error(features, labels), threshold, base_rate, calibration)
            )
        return cls(*_build_dictionaries(counts, dictionary_bytes), *min(trials)[1:])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        gains = _compute_window_gains(texts, self.toxic, self.ordinary)
        return self.calibration.probability(
            _compute_features(_count_hits(gains, self.threshold), self.chance)
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column from 0 to 1, computed over all text windows without a shuffle.

        A null or empty text is scored as having no toxic windows. Rows are scored independently, so
        duplicates are preserved and empty input gives empty output. An existing ``score`` column is
        replaced.
        """
        return docs.withColumn(
            "score", map_texts(sanitize_text(text), self.probabilities, "double")
        )
