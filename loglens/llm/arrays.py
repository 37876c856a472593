"""NumPy helpers used inside tasks: ragged arrays, hashing and membership tests."""

import numpy as np

# The increment and the multipliers of SplitMix64 (Steele et al., 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit word.
LOW_BYTE_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``lengths[i]`` consecutive integers beginning at each ``starts[i]``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the end offset of the last one."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian 64-bit word at each byte offset of ``data``, including the end offset."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full span, reading eight bytes at a time."""
    words = sliding_uint64(data)

    def hash_at(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix64(
            (words[positions] & LOW_BYTE_MASKS.take(bytes_left, mode="clip"))
            + bytes_left.astype(np.uint64) * GOLDEN_GAMMA
        )

    lengths = ends - starts
    hashes = hash_at(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_words = (lengths[long_spans] - 1) // 8
    byte_offsets = 8 * ranges(np.ones_like(long_spans), n_extra_words)
    span_ids = np.repeat(long_spans, n_extra_words)
    hashes[long_spans] += sum_segments(
        hash_at(starts[span_ids] + byte_offsets, lengths[span_ids] - byte_offsets),
        lengths_to_offsets(n_extra_words),
        np.uint64,
    )
    return hashes


class HashSet:
    """A set of sorted, distinct 64-bit hashes with a prefilter on the leading bits that rejects most non-members."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        prefix_bits = min(len(keys).bit_length() + 5, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``hashes`` that are in the set, and the index of each in the sorted keys."""
        candidates = np.flatnonzero(
            self._occupied.take((hashes >> self._shift).view(np.int64))
        )
        key_indices = np.searchsorted(self._keys, hashes[candidates])
        is_match = self._keys.take(key_indices, mode="clip") == hashes[candidates]
        return candidates[is_match], key_indices[is_match]


def find_duplicate_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the indices, in ascending order, of the hashes that occur more than once."""
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[~run_start_mask(sorted_hashes)]
    return HashSet(duplicates[run_start_mask(duplicates)]).find(hashes)[0]
