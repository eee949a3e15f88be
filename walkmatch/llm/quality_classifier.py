"""Text quality scoring that compares compressed sizes under two Zstandard dictionaries."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from walkmatch.llm.columns import map_texts, sanitize_text
from walkmatch.llm.training import Calibration, Sample, CompressedSizeEstimator

# Compress in segments of about this size. In a long text, back-references to the text itself soon
# outweigh the dictionary.
_SEGMENT_BYTES = 1 << 14
_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 3


def _split_into_segments(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Split each text into evenly sized byte segments, and return them with their text indices."""
    segments, text_indices = [], []
    for text_index, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        count = len(text) // _SEGMENT_BYTES + 1
        segments += [
            text[len(text) * i // count : len(text) * (i + 1) // count]
            for i in range(count)
        ]
        text_indices += [text_index] * count
    return segments, np.array(text_indices, np.int64)


def _train_dictionary(texts: pa.Array, size: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    segments, _ = _split_into_segments(texts)
    try:
        return zstandard.train_dictionary(
            size, segments, k=256, d=8, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join([b"", *segments])[:size]


def _train_dictionaries(sample: Sample, size: int) -> tuple[bytes, bytes]:
    good_sample = sample.where(sample.labels)
    bad_sample = sample.where(~sample.labels)
    return _train_dictionary(good_sample.texts, size), _train_dictionary(
        bad_sample.texts, size
    )


def _compute_features(
    texts: pa.Array, good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Compute each text's normalised compressed size difference, repetition and length features."""
    segments, text_indices = _split_into_segments(texts)
    raw_sizes = np.bincount(text_indices, [len(segment) for segment in segments])
    good_sizes, bad_sizes, baseline_sizes = (
        np.bincount(
            text_indices,
            CompressedSizeEstimator(dictionary, _COMPRESSION_LEVEL).sizes(segments),
        )
        for dictionary in (good_dictionary, bad_dictionary, b"\n")
    )
    difference = (bad_sizes - good_sizes) / np.maximum(good_sizes, bad_sizes)
    repetition = np.maximum(1 - baseline_sizes / np.maximum(raw_sizes, 1), 0) ** 4
    length = np.log1p(np.minimum(raw_sizes, _SEGMENT_BYTES)) / np.log1p(_SEGMENT_BYTES)
    return np.column_stack([difference, repetition, length])


@dataclass(frozen=True)
class QualityClassifier:
    """A calibrated classifier based on Zstandard dictionaries trained on good and bad text.

    The main feature is ``(bad size - good size) / larger size``. Repetitive text compresses well
    under both dictionaries, so repetition cancels out of that ratio. Calibration therefore also
    uses the text's length and its compression savings without a dictionary, with the savings raised
    to a power to suppress values in the normal range.
    """

    good: bytes
    bad: bytes
    calibration: Calibration

    @classmethod
    def fit(
        cls, sample: Sample, dictionary_bytes: int = 1 << 16
    ) -> "QualityClassifier":
        """Fit on a bounded sample from ``training.sample_labelled_docs``, where label 1 is good.

        Calibration uses out-of-fold features. If the sample has only one class, every text gets
        that class's smoothed rate. If the sample is empty, every text scores 0.5.
        """
        features, labels = [], []
        for train, holdout in sample.folds(_NUM_FOLDS):
            features.append(
                _compute_features(
                    holdout.texts, *_train_dictionaries(train, dictionary_bytes)
                )
            )
            labels.append(holdout.labels)
        calibration = Calibration.fit(np.concatenate(features), np.concatenate(labels))
        return cls(*_train_dictionaries(sample, dictionary_bytes), calibration)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is of good quality."""
        return self.calibration.probability(
            _compute_features(texts, self.good, self.bad)
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``score`` column from 0 to 1, computed over each full text without a shuffle.

        Null texts are scored as empty strings. Rows are scored independently, so duplicates are
        preserved and empty input gives empty output. An existing ``score`` column is replaced.
        """
        return docs.withColumn(
            "score", map_texts(sanitize_text(text), self.probabilities, "double")
        )
