"""Weighted word shingles, probability Jaccard similarity, and ProbMinHash signatures.

Each text is represented as a distribution over its shingles, weighted by frequency. The probability
Jaccard similarity of two distributions (Moulton and Jiang, 2018) equals the ordinary Jaccard index
if no shingle repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from walkmatch.llm.words import (
    GOLDEN_RATIO_64,
    SLICE_ROWS,
    WindowHashes,
    TokenizedTexts,
    mix,
    slice_texts,
)

# Pack the text index into the high bits of each shingle key, so one sort groups by text and hash.
_TEXT_BITS = np.uint64((SLICE_ROWS - 1).bit_length())
_KEY_BITS = np.uint64(64) - _TEXT_BITS
# The low bits of a random draw select a register; the remaining bits set the inter-arrival time.
_REGISTER_BITS = 24


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of a batch of texts, sorted by text and then by key.

    The entries for text ``t`` span ``bounds[t]`` to ``bounds[t + 1]``, and their masses sum to 1.
    """

    owners: np.ndarray
    keys: np.ndarray
    masses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles of ``size`` lowercased words from a non-empty array of texts.

        A text with fewer than ``size`` words produces a single shingle.
        """
        parts, offset = [], 0
        for batch in slice_texts(texts):
            words = TokenizedTexts(batch)
            text_indices, starts, lengths = words.shingles(size)
            hashes = WindowHashes(words).of(starts, lengths) >> _TEXT_BITS
            composite_keys = text_indices.astype(np.uint64) << _KEY_BITS | hashes
            distinct_keys, counts = np.unique(composite_keys, return_counts=True)
            key_text_indices = (distinct_keys >> _KEY_BITS).astype(np.int64)
            keys = distinct_keys << _TEXT_BITS >> _TEXT_BITS
            parts.append(
                (
                    key_text_indices + offset,
                    keys,
                    counts / np.bincount(text_indices)[key_text_indices],
                )
            )
            offset += len(batch)
        text_indices, keys, masses = map(np.concatenate, zip(*parts))
        return cls(
            text_indices,
            keys,
            masses,
            np.searchsorted(text_indices, np.arange(offset + 1)),
        )

    def of_text(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle keys and probability masses of one text."""
        text_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
        return self.keys[text_slice], self.masses[text_slice]

    def similarity(self, left: int, right: int) -> float:
        """Compute the exact probability Jaccard similarity of two texts.

        This is the sum over shared shingles i of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. After
        sorting by x / y, the maximum is the y term for j < i and the x term for j >= i.
        """
        (left_keys, x), (right_keys, y) = self.of_text(left), self.of_text(right)
        _, left_indices, right_indices = np.intersect1d(
            left_keys, right_keys, assume_unique=True, return_indices=True
        )
        order = np.argsort(x[left_indices] / y[right_indices])
        x = x[left_indices][order]
        y = y[right_indices][order]
        x_suffix_sum = 1 - np.cumsum(x) + x
        y_prefix_sum = 1 - y.sum() + np.cumsum(y) - y
        return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())

    def signatures(self, num_registers: int) -> np.ndarray:
        """Compute one signature per text. Registers match with probability equal to the similarity.

        Each shingle drives a Poisson process whose rate is its mass and whose seed is its key. Each
        arrival is assigned to a random register, which keeps the earliest shingle. A shingle is
        pruned once its arrival time exceeds those in all registers of its text (ProbMinHash1a;
        Ertl, 2020), which takes about two arrivals in a long text.
        """
        min_arrivals = np.full((len(self.bounds) - 1) * num_registers, np.inf)
        register_keys = np.zeros(len(min_arrivals), np.uint64)
        text_indices = self.owners
        keys = self.keys
        masses = self.masses
        last_arrivals, num_draws = np.zeros(len(keys)), 0
        while len(keys):
            draw_indices = np.arange(
                num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64
            )[:, None]
            draws = mix(keys + draw_indices * GOLDEN_RATIO_64)
            uniform = ((draws >> np.uint64(_REGISTER_BITS)) + 0.5) / 2.0 ** (
                64 - _REGISTER_BITS
            )
            arrivals = last_arrivals - np.cumsum(np.log(uniform), axis=0) / masses
            low_bits = (draws & np.uint64(2**_REGISTER_BITS - 1)).astype(np.int64)
            slots = text_indices * num_registers + (
                low_bits * num_registers >> _REGISTER_BITS
            )
            np.minimum.at(min_arrivals, slots.ravel(), arrivals.ravel())
            is_earliest = min_arrivals[slots] == arrivals
            register_keys[slots[is_earliest]] = np.broadcast_to(
                keys, is_earliest.shape
            )[is_earliest]
            is_active = (
                arrivals[-1]
                < min_arrivals.reshape(-1, num_registers).max(axis=1)[text_indices]
            )
            text_indices = text_indices[is_active]
            keys = keys[is_active]
            masses = masses[is_active]
            last_arrivals = arrivals[-1][is_active]
            num_draws = num_draws + len(draw_indices)
        return register_keys.reshape(-1, num_registers)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into ``num_bands`` equal LSH bands and hash each with its band index."""
    keys = np.arange(num_bands, dtype=np.uint64)
    for column in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix(keys * GOLDEN_RATIO_64 + column)
    return keys.view(np.int64)
