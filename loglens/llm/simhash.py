"""64-bit SimHash fingerprints of word windows (Charikar, 2002) and exact Hamming distance search."""

from itertools import combinations

import numpy as np

from loglens.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, ranges

N_BLOCKS = 8


def compute_fingerprints(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute each window's SimHash fingerprint as the bitwise majority of its word hashes.

    Prefix sums over the bits make the cost per window independent of its length.
    """
    n_words = len(word_hashes)
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_words + 1)
        - np.bincount(ends, minlength=n_words + 1)
    )
    is_covered = coverage[:n_words] > 0
    bits = np.unpackbits(word_hashes[is_covered].view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.zeros((len(bits) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=prefix_sums[1:])
    rank = lengths_to_offsets(is_covered)
    thresholds = ((ends - starts) // 2).astype(np.int32)
    return np.packbits(
        prefix_sums[rank[ends]] - prefix_sums[rank[starts]] > thresholds[:, None]
    ).view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012) over fingerprints partitioned by small integer ``partition_ids``.

    Two fingerprints within ``radius`` differ by at most ``radius // 8`` bits in at least one of their eight blocks.
    Each fingerprint is indexed under all values within that distance of each block, so eight lookups find every match.
    """

    def __init__(
        self, fingerprints: np.ndarray, partition_ids: np.ndarray, radius: int
    ) -> None:
        self._prints, self._radius = fingerprints, radius
        flip_masks = [
            sum(bits)
            for n in range(radius // N_BLOCKS + 1)
            for bits in combinations(2 ** np.arange(8), n)
        ]
        slots = (
            self._slots(fingerprints, partition_ids)[:, :, None] ^ np.array(flip_masks)
        ).ravel()
        self._entries = (
            np.argsort(slots, kind="stable") // (N_BLOCKS * len(flip_masks))
        ).astype(np.int32)
        self._offsets = lengths_to_offsets(
            np.bincount(
                slots, minlength=(partition_ids.max(initial=0) + 1) * N_BLOCKS * 256
            )
        )

    def search(
        self, fingerprints: np.ndarray, partition_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all distinct (query index, entry index) pairs in the same partition and within the Hamming radius."""
        pairs = []
        for slots in self._slots(fingerprints, partition_ids).T:
            sizes = self._offsets[slots + 1] - self._offsets[slots]
            queries = offsets_to_segment_ids(lengths_to_offsets(sizes))
            entries = self._entries[ranges(self._offsets[slots], sizes)]
            within_radius = (
                np.bitwise_count(fingerprints[queries] ^ self._prints[entries])
                <= self._radius
            )
            pairs.append(
                queries[within_radius] * len(self._prints) + entries[within_radius]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), len(self._prints))

    @staticmethod
    def _slots(fingerprints: np.ndarray, partition_ids: np.ndarray) -> np.ndarray:
        return (
            partition_ids[:, None] * N_BLOCKS + np.arange(N_BLOCKS)
        ) * 256 + fingerprints.view(np.uint8).reshape(-1, N_BLOCKS)
