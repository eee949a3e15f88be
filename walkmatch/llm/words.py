"""Vectorized tokenization and word-window hashing, using numpy arrays over a shared buffer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Byte translation tables that lower-case A-Z and map word delimiters to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    32 if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

SLICE_ROWS = 1024
_SLICE_BYTES = 1 << 20

GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers beginning at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield batches of whole texts, sized to keep intermediate arrays small."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        byte_limit_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + _SLICE_BYTES
        )
        stop = min(max(int(byte_limit_stop), start + 1), start + SLICE_ROWS)
        yield texts[start:stop]
        start = stop


def slice_batches(
    batches: Iterator[pa.RecordBatch], text: str
) -> Iterator[pa.RecordBatch]:
    """Split record batches at the boundaries :func:`slice_texts` picks for the ``text`` column."""
    for batch in batches:
        offset = 0
        for text_slice in slice_texts(batch[text]):
            yield batch.slice(offset, len(text_slice))
            offset += len(text_slice)


class TokenizedTexts:
    """The lower-cased words of a batch of non-null texts, indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``offsets[t]`` and has
    ``counts[t]`` words, starting at word index ``first[t]``.
    """

    def __init__(
        self, texts: pa.Array, split_table: bytes = WHITESPACE_SPLIT_TABLE
    ) -> None:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        # Pad the buffer so an eight-byte read from any position in a word stays in bounds.
        self.data = b" ".join([b"", *encoded, b" " * 8]).translate(split_table)
        in_word = np.frombuffer(self.data, np.uint8) != 32
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = word_bounds[::2].copy()
        self.ends = word_bounds[1::2].copy()
        self.offsets = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        text_bounds = np.searchsorted(self.starts, self.offsets)
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        u64_view = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        prefix = u64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(lengths.astype(np.uint64) * GOLDEN_RATIO_64 ^ prefix)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                u64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i, start in zip(pending, self.starts[pending]):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[start : start + lengths[i]])
        return hashes

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and length of each ``size``-word shingle.

        A text with at least one but fewer than ``size`` words produces a single shorter shingle.
        """
        lengths = np.minimum(self.counts, size)
        shingle_counts = np.where(lengths > 0, self.counts - lengths + 1, 0)
        text_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
        return (
            text_indices,
            concat_ranges(self.first, shingle_counts),
            lengths[text_indices],
        )


class WindowHashes:
    """Polynomial rolling hashes of word windows, computed in constant time from prefix sums."""

    def __init__(self, words: TokenizedTexts) -> None:
        hashes = words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_RATIO_64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(len(hashes), _GOLDEN_RATIO_64_INVERSE))

    def of(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the hash of the ``length``-word window starting at each index in ``first``."""
        return mix(
            (self._sums[first + length] - self._sums[first]) * self._unshift[first]
        )
