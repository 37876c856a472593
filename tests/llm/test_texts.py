"""Tests that the words, shingles and hashes of text blocks match a pure-Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm.arrays import mix64, find_duplicate_indices
from loglens.llm.texts import TextBlock, iter_text_blocks
from tests.llm.corpus import WORD

texts = st.lists(
    st.none() | st.text("ab\x00é😀 \n\x0b\x1c", max_size=60), min_size=1, max_size=6
)


def hashes_are_one_to_one(values, hashes):
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@settings(deadline=None)
@given(texts)
def test_words_and_shingles_map_one_to_one_to_hashes(rows):
    words = TextBlock(pa.array(["sliced off", *rows])[1:]).words
    expected = [WORD.findall(text or "") for text in rows]
    assert words.counts.tolist() == [len(row_words) for row_words in expected]
    assert hashes_are_one_to_one(
        [word for row_words in expected for word in row_words], words.hashes.tolist()
    )
    shingles = [
        tuple(row_words[start : start + 3])
        for row_words in expected
        if row_words
        for start in range(max(len(row_words) - 2, 1))
    ]
    assert hashes_are_one_to_one(
        shingles, words.shingles(3, whole_if_short=True)[1].tolist()
    )


@settings(deadline=None)
@given(texts)
def test_blocks_do_not_split_or_drop_texts(rows):
    blocks = [
        block
        for _, block in iter_text_blocks(pa.array(rows, pa.string()), block_bytes=16)
    ]
    assert [text for block in blocks for text in block.texts.to_pylist()] == [
        text or "" for text in rows
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 30)))
def test_finds_duplicate_indices(values):
    expected = [index for index, value in enumerate(values) if values.count(value) > 1]
    assert (
        find_duplicate_indices(mix64(np.array(values, np.int64))).tolist() == expected
    )
