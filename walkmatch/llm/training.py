"""Sampling, size estimation and calibration shared by the two compression classifiers."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.llm.columns import named, sanitize_text
from walkmatch.llm.words import WindowHashes, TokenizedTexts, slice_texts
from walkmatch.runtime.ranges import any_sql
from walkmatch.runtime.scratch import store

_MAX_TEXT_BYTES_DIVISOR = 16
_GROUP_SHINGLE_SIZE = 5


@dataclass(frozen=True)
class SampleLimits:
    """The maximum rows and bytes of text to sample from each of the two classes.

    Texts are never truncated. A text larger than a sixteenth of the byte limit is skipped.
    """

    rows: int = 8000
    bytes: int = 24 << 20


@dataclass(frozen=True)
class Sample:
    """Labelled texts in a deterministic order that depends only on their content."""

    texts: pa.Array
    labels: np.ndarray

    def where(self, mask: np.ndarray) -> "Sample":
        """Return the rows where ``mask`` is true."""
        return Sample(self.texts.filter(mask), self.labels[mask])

    def folds(self, num_folds: int) -> Iterator[tuple["Sample", "Sample"]]:
        """Yield a (training, validation) split for each of ``num_folds`` equal folds."""
        fold_ids = np.arange(len(self.labels)) % num_folds
        for fold in range(num_folds):
            yield self.where(fold_ids != fold), self.where(fold_ids == fold)


def _compute_group_keys(texts: pa.Array) -> np.ndarray:
    """Return each text's minimum shingle hash, shared by its exact and most near duplicates."""
    min_hashes = [np.zeros(0, np.uint64)]
    for batch in slice_texts(texts):
        words = TokenizedTexts(batch)
        text_indices, first, lengths = words.shingles(_GROUP_SHINGLE_SIZE)
        min_hashes.append(np.full(len(batch), np.iinfo(np.uint64).max, np.uint64))
        np.minimum.at(
            min_hashes[-1], text_indices, WindowHashes(words).of(first, lengths)
        )
    return np.concatenate(min_hashes)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    limits: SampleLimits = SampleLimits(),
    id: str = "doc_id",
    text: str = "text",
) -> Sample:
    """Draw a reproducible, bounded sample of the documents whose ``label`` is 0 or 1.

    Null and other labels are ignored, as are labels without a document. Null text is treated as
    empty. Texts are deduplicated within each class to avoid leakage between training and
    calibration. The ids are sampled first, so ``docs`` is only scanned and never shuffled.
    """
    label_df = labels.select(
        named(id).alias("id"), named(label).cast("double").alias("label")
    )
    label_df = label_df.withColumn("draw", F.xxhash64("id"))
    negatives, positives = (
        label_df.where(f"label = {v}").orderBy("draw").limit(limits.rows)
        for v in (0, 1)
    )
    sampled = store(
        docs.select(named(id).alias("id"), sanitize_text(text).alias("text"))
        .join(F.broadcast(negatives.union(positives)), "id")
        .selectExpr(
            "label = 1 AS label", "draw", "text", "octet_length(text) + 1 AS bytes"
        )
        .where(F.col("bytes") <= limits.bytes // _MAX_TEXT_BYTES_DIVISOR)
    )
    sizes = sampled.frame.groupBy("label", "draw").sum("bytes").collect()
    cumulative_bytes, cutoffs = Counter(), {}
    for value, draw, size in sorted(sizes):
        cumulative_bytes[value] += size
        if cumulative_bytes[value] <= limits.bytes:
            cutoffs[value] = draw
    within_limit = any_sql(
        [f"label = {value} AND draw <= {draw}L" for value, draw in cutoffs.items()]
    )
    rows = sampled.frame.where(within_limit).toArrow()
    sampled.release()
    rows = rows.sort_by([("text", "ascending"), ("label", "ascending")])
    texts = rows["text"].combine_chunks()
    values = rows["label"].to_numpy().astype(bool)
    _, unique_idx = np.unique(
        _compute_group_keys(texts) ^ values.astype(np.uint64), return_index=True
    )
    return Sample(texts.take(unique_idx), values[unique_idx])


class CompressedSizeEstimator:
    """Measures the zstandard-compressed size of data under a given dictionary."""

    def __init__(self, dictionary: bytes, level: int, **zstd_options: int) -> None:
        params = zstandard.ZstdCompressionParameters.from_level(
            level,
            source_size=1 << 14,
            dict_size=len(dictionary),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
            write_dict_id=False,
            **zstd_options,
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )

    def sizes(self, chunks: Iterable[bytes]) -> np.ndarray:
        """Return the size in bytes of each chunk when compressed independently."""
        return np.fromiter(map(len, map(self._compressor.compress, chunks)), np.int64)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic model that maps a few features to a probability (Platt, 1999)."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3
    ) -> "Calibration":
        """Fit by damped Newton steps. Label smoothing handles single-class and empty input."""
        n_pos, n_neg = labels.sum(), (~labels).sum()
        targets = np.where(labels, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
        inputs = np.column_stack(
            [np.ones(len(labels)), features * bool(n_pos and n_neg)]
        )
        weights = np.zeros(inputs.shape[1])

        def loss(w: np.ndarray) -> float:
            logits = inputs @ w
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalty * w @ w / 2

        for _ in range(100):
            probs = sigmoid(inputs @ weights)
            gradient = inputs.T @ (probs - targets) + penalty * weights
            hessian = (inputs.T * probs * (1 - probs)) @ inputs + penalty * np.eye(
                len(weights)
            )
            step = np.linalg.solve(hessian, gradient)
            if gradient @ step < 1e-10:
                break
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
        return cls(tuple(weights.tolist()))

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return sigmoid(self.weights[0] + (features * self.weights[1:]).sum(axis=1))

    def error(self, features: np.ndarray, labels: np.ndarray) -> float:
        """Return the sum of squared errors of the predicted probabilities."""
        return float(((self.probability(features) - labels) ** 2).sum())
