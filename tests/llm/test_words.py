import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import ascii_lower, split_words
from walkmatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    WindowHashes,
    TokenizedTexts,
    slice_texts,
)

TEXT_FRAGMENTS = ["a", "B", "é", "😀", " ", "\n", "\x00", ".", "_", "a" * 7, "a" * 63]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), min_size=1
)


def decode_words(tokens: TokenizedTexts) -> list[list[str]]:
    words = [
        tokens.data[start:end].decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ]
    return [
        words[offset : offset + count]
        for offset, count in zip(tokens.first, tokens.counts)
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    assert decode_words(TokenizedTexts(pa.array(texts))) == [
        split_words(ascii_lower(text)) for text in texts
    ]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
        for text in texts
    ]
    assert (
        decode_words(TokenizedTexts(pa.array(texts), PUNCTUATION_SPLIT_TABLE))
        == expected
    )


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts):
    tokens = TokenizedTexts(pa.array(texts))
    words = [word for doc_words in decode_words(tokens) for word in doc_words]
    _, starts, lengths = tokens.shingles(3)
    shingles = [
        tuple(words[start : start + length]) for start, length in zip(starts, lengths)
    ]
    hashes = WindowHashes(tokens).of(starts, lengths).tolist()
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_slice_texts_never_splits_a_text():
    texts = ["", "x" * 3_000_000, *["y"] * 2500, "z" * 700_000, "z" * 700_000]
    batches = [batch.to_pylist() for batch in slice_texts(pa.array(texts))]
    assert sum(batches, []) == texts and len(batches) > 4
