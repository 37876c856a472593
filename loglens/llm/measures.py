"""Per-text metrics used by the quality rules. Each takes a text block and returns one count per text."""

import numpy as np

from loglens.llm.arrays import (
    run_start_mask,
    hash_spans,
    mix64,
    sum_segments,
    find_duplicate_indices,
    run_offsets,
)
from loglens.llm.texts import SHINGLE_WORDS, TextBlock, Words

SYMBOLS = b"#*$%&|<>"


def n_words(block: TextBlock) -> np.ndarray:
    """Count the words, delimited by ASCII whitespace."""
    return block.words.counts


def word_chars(block: TextBlock) -> np.ndarray:
    """Count the Unicode code points in words."""
    words = block.words
    return sum_segments(words.ends - words.starts, words.offsets) - block.count(
        block.data & 0xC0 == 0x80
    )


def n_symbols(block: TextBlock) -> np.ndarray:
    """Count occurrences of the characters in ``SYMBOLS``."""
    return block.count(
        np.logical_or.reduce([block.data == symbol for symbol in SYMBOLS])
    )


def n_capitals(block: TextBlock) -> np.ndarray:
    """Count the uppercase letters A-Z."""
    return block.count(_between(block.data, "A", "Z"))


def n_digits(block: TextBlock) -> np.ndarray:
    """Count the digits 0-9."""
    return block.count(_between(block.data, "0", "9"))


def n_letter_words(block: TextBlock) -> np.ndarray:
    """Count the words that contain an ASCII letter or a non-ASCII character."""
    is_letter = _between(block.data | 0x20, "a", "z") | (block.data >= 0x80)
    return sum_segments(
        np.logical_or.reduceat(is_letter, block.words.starts), block.words.offsets
    )


def n_lines(block: TextBlock) -> np.ndarray:
    """Count the non-blank lines."""
    return np.bincount(_nonblank_lines(block)[0], minlength=len(block))


def n_dup_lines(block: TextBlock) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    text_indices, starts, ends = _nonblank_lines(block)
    line_hashes = hash_spans(block.data, starts, ends) + mix64(text_indices)
    order = np.argsort(line_hashes)
    return np.bincount(
        text_indices[order[~run_start_mask(line_hashes[order])]], minlength=len(block)
    )


def n_repeat_words(block: TextBlock) -> np.ndarray:
    """Count the words covered by a five-word shingle that repeats in the same text, including its first occurrence."""
    words = block.words
    shingle_starts, shingles = words.shingles(SHINGLE_WORDS)
    duplicate_starts = shingle_starts[
        find_duplicate_indices(shingles + mix64(words.text[shingle_starts]))
    ]
    covered = np.zeros(len(words.starts), bool)
    covered[duplicate_starts[:, None] + np.arange(SHINGLE_WORDS)] = True
    return sum_segments(covered, words.offsets)


def top_word_count(block: TextBlock) -> np.ndarray:
    """Count occurrences of the most frequent word."""
    # Build a composite key with the word hash in the high bits and the text index in the low bits.
    text_bits = len(block).bit_length()
    keys = np.sort(block.words.hashes << text_bits | block.words.text.astype(np.uint64))
    offsets = run_offsets(keys)
    counts = np.zeros(len(block), np.int64)
    np.maximum.at(
        counts, (keys[offsets[:-1]] % 2**text_bits).view(np.int64), np.diff(offsets)
    )
    return counts


def _between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return (data >= ord(first)) & (data <= ord(last))


def _nonblank_lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start offset and end offset of each line that contains a word."""
    lines = Words(block, block.data != ord("\n"))
    has_words = np.searchsorted(block.words.starts, lines.ends) > np.searchsorted(
        block.words.starts, lines.starts
    )
    return lines.text[has_words], lines.starts[has_words], lines.ends[has_words]
