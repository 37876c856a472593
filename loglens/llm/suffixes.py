"""A sparse suffix array that finds every repeated window, stored as sorted, front-coded runs.

Each window of the text selects one of its positions by content alone: the minimizer, as in winnowing
(Schleimer et al., 2003). Equal windows select the same relative position, and adjacent windows usually share a
minimizer, so only one suffix in about ``window / 2`` is sorted. A suffix stores the left context (``behind``)
and right context (``ahead``) that its windows cover. Every window maps to exactly one suffix, and the suffixes
of equal windows share a prefix, the *seed*, so they sort together.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from loglens.llm import loser_tree
from loglens.llm.arrays import (
    GOLDEN_GAMMA,
    LOW_BYTE_MASKS,
    run_start_mask,
    sliding_uint64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)
from loglens.llm.exchange import compress_records, decompress_records
from loglens.llm.texts import TextBlock

MAX_WINDOW = 4096
SEED_BYTES = 24
# Windows per scan batch, limited so that a position and a hash can be packed into 32 bits.
_SCAN_STEP = 2**16 - MAX_WINDOW

# A suffix record: the key of its text, its position in that text, the lengths of its left and right context,
# and the length of its longest common prefix (LCP) with the previous suffix.
SUFFIX_DTYPE = np.dtype(
    [
        ("owner", "<i8"),
        ("check", "<i4"),
        ("position", "<i4"),
        ("behind", "<i2"),
        ("ahead", "<i2"),
        ("common", "<i2"),
    ]
)


def seed_bytes(window: int) -> int:
    """Return the minimum prefix length, in bytes, shared by the suffixes of equal windows."""
    return min(SEED_BYTES, window)


def choose_suffixes(block: TextBlock, window: int) -> Iterator[np.ndarray]:
    """Yield batches of (block position, bytes behind, bytes ahead) rows that cover each window of each text once."""
    n_candidates = window - seed_bytes(window) + 1
    lengths = np.diff(block.offsets)
    n_windows = np.maximum(lengths - window + 1, 0)
    out_of_bounds = np.repeat(
        np.tile([False, True], len(block)),
        np.column_stack((n_windows, lengths - n_windows)).ravel(),
    )
    ngrams = sliding_uint64(block.data)
    for start in range(0, len(block.data) - window + 1, _SCAN_STEP):
        end = min(start + _SCAN_STEP, len(block.data) - window + 1)
        hashes = (
            (ngrams[start : end + n_candidates - 1] & LOW_BYTE_MASKS[min(window, 8)])
            * GOLDEN_GAMMA
            >> 48
        ).astype(np.uint32)
        minima = hashes << 16 | np.arange(len(hashes), dtype=np.uint32)
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        minimizers = (minima & 0xFFFF).view(np.int32)
        minimizers[out_of_bounds[start:end]] = -1
        offsets = run_offsets(minimizers)
        positions = minimizers[offsets[:-1]]
        yield np.column_stack(
            (
                start + positions,
                positions - offsets[:-1],
                offsets[1:] - 1 + window - positions,
            )
        )[positions >= 0]


def expand_sparse_suffixes(suffixes: np.ndarray, window: int) -> np.ndarray:
    """Expand sparse suffixes into one suffix at the start of each window they cover."""
    positions, behind, ahead = suffixes.T
    starts = ranges(positions - behind, behind + ahead - window + 1)
    return np.column_stack(
        (starts, np.zeros_like(starts), np.full_like(starts, window))
    )


class ContextReader:
    """Reads the bytes around buffer positions as fixed-width, zero-padded rows."""

    def __init__(self, data: np.ndarray, width: int) -> None:
        self._rows = sliding_window_view(np.pad(data, width), width)
        self._width = width
        self._columns = np.arange(width, dtype=np.int16)

    def ahead(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return ``lengths`` bytes starting at each position."""
        return self._rows[positions + self._width] * self.first(lengths)

    def behind(self, positions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the ``lengths`` bytes before each position, in reverse order."""
        return self._rows[positions][:, ::-1] * self.first(lengths)

    def first(self, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the first ``lengths`` columns of each row."""
        return self._columns < lengths.astype(np.int16)[:, None]


def build_sort_keys(*parts: np.ndarray) -> np.ndarray:
    """Build a fixed-width composite sort key per row from byte matrices and non-negative integer arrays."""
    columns = [
        part if part.ndim == 2 else part.astype(">u4")[:, None].view(np.uint8)
        for part in parts
    ]
    keys = np.hstack(columns)
    return keys.view(f"S{keys.shape[1]}")[:, 0]


def common_prefix_lengths(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP length of each row with the previous row, capped by both rows' ``lengths``."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths, np.roll(lengths, 1))
    )


def encode_runs(
    reader: ContextReader,
    positions: np.ndarray,
    records: np.ndarray,
    offsets: np.ndarray,
) -> list[bytes]:
    """Front-code and compress each sorted run, omitting the prefix each suffix shares with the previous one."""
    ahead = reader.ahead(positions, records["ahead"])
    records["common"] = common_prefix_lengths(ahead, records["ahead"])
    records["common"][offsets[:-1]] = 0
    behind = reader.ahead(positions - records["behind"], records["behind"])
    is_unshared = reader.first(records["ahead"]) & ~reader.first(records["common"])
    text = np.hstack((behind, ahead))[
        np.hstack((reader.first(records["behind"]), is_unshared))
    ]
    text_offsets = lengths_to_offsets(
        records["behind"] + records["ahead"] - records["common"]
    )

    compressor = zstandard.ZstdCompressor()
    bodies = (
        compressor.compress(text[start:end])
        for start, end in pairwise(text_offsets[offsets].tolist())
    )
    headers = compress_records(records, offsets[:-1], offsets[1:])
    return [
        len(header).to_bytes(4) + header + body
        for header, body in zip(headers, bodies, strict=True)
    ]


@dataclass(frozen=True)
class MergedSuffixes:
    """A bucket's ``records`` in suffix order. ``places`` holds the offset in ``text`` where each left context ends."""

    records: np.ndarray
    places: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, runs: Iterator[bytes]) -> "MergedSuffixes":
        """Merge front-coded runs with a loser tree, which also yields the LCP array of the merged order."""
        decompressor = zstandard.ZstdDecompressor()
        headers, text, starts = [], bytearray(), []
        for run in runs:
            body_offset = 4 + int.from_bytes(run[:4])
            headers.append(decompress_records(run[4:body_offset], SUFFIX_DTYPE))
            starts.append(len(text))
            text += decompressor.decompress(run[body_offset:])
        run_ids, lcp = loser_tree.merge(
            [_decode_run(*run, text) for run in zip(headers, starts, strict=True)]
        )

        records = np.concatenate([np.empty(0, SUFFIX_DTYPE), *headers])
        positions = (
            lengths_to_offsets(
                records["behind"] + records["ahead"] - records["common"]
            )[:-1]
            + records["behind"]
        )
        order = np.empty(len(records), np.int64)
        order[np.argsort(run_ids, kind="stable")] = np.arange(len(records))
        records = records[order]
        records["common"] = lcp
        return cls(records, positions[order], np.frombuffer(text, np.uint8))

    def repeated(self, window: int) -> np.ndarray:
        """Return the records with repeated windows, trimming ``behind`` and ``ahead`` to the span of those windows."""
        matches_previous = self.records["common"] >= seed_bytes(window)
        shares_seed = matches_previous | np.roll(matches_previous, -1)
        records = self.records[shares_seed]
        positions = self.places[shares_seed]
        behind, ahead, lcp_ahead = (
            records[name].astype(np.int32) for name in ("behind", "ahead", "common")
        )

        left_contexts = np.zeros((len(records), window - seed_bytes(window)), np.uint8)
        for shift in range(left_contexts.shape[1]):
            left_contexts[:, shift] = self.text.take(
                positions - shift - 1, mode="clip"
            ) * (shift < behind)
        order_behind = np.argsort(
            build_sort_keys(
                np.cumsum(~matches_previous[shares_seed]), left_contexts, behind
            ),
            kind="stable",
        )
        lcp_behind = common_prefix_lengths(
            left_contexts[order_behind], behind[order_behind]
        )
        rank_behind = np.argsort(order_behind)

        # Windows starting ``shift`` bytes before their suffixes are equal if they share a group in both sort orders.
        min_shift = np.full(len(records), window)
        max_shift = np.full(len(records), -1)
        for shift in range(window - seed_bytes(window) + 1):
            candidates = np.flatnonzero((behind >= shift) & (ahead >= window - shift))
            group_ahead = np.cumsum(lcp_ahead < window - shift)[candidates]
            group_behind = np.cumsum(lcp_behind < shift)[rank_behind[candidates]]
            duplicates = candidates[
                _find_duplicates(group_ahead * (len(records) + 1) + group_behind)
            ]
            min_shift[duplicates] = np.minimum(min_shift[duplicates], shift)
            max_shift[duplicates] = shift
        records["behind"], records["ahead"] = max_shift, window - min_shift
        return records[max_shift >= 0]


def _decode_run(
    records: np.ndarray, offset: int, text: Sequence[int]
) -> Iterator[tuple[int, bytes]]:
    """Yield (LCP length, suffix) pairs from the front-coded run that starts at ``offset`` in ``text``."""
    suffix = b""
    for behind, ahead, lcp in zip(
        *(records[name].tolist() for name in ("behind", "ahead", "common")), strict=True
    ):
        start = offset + behind
        offset = start + ahead - lcp
        suffix = suffix[:lcp] + text[start:offset]
        yield lcp, suffix


def _find_duplicates(nearly_sorted: np.ndarray) -> np.ndarray:
    order = np.argsort(nearly_sorted, kind="stable")
    matches_previous = ~run_start_mask(nearly_sorted[order])
    return order[matches_previous | np.roll(matches_previous, -1)]
