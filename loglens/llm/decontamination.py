"""Benchmark decontamination: detect benchmark items in documents so that a model is not trained on its test data.

A window of each item length slides over every document, word by word. The windows' SimHash fingerprints are
looked up in a ``HammingIndex`` of the items, and each hit is verified on weighted shingles. Windows with too little
benchmark overlap to pass verification are pruned before fingerprinting, which saves time without losing matches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import (
    HashSet,
    run_start_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
    ranges,
    run_offsets,
)
from loglens.llm.simhash import HammingIndex, compute_fingerprints
from loglens.llm.texts import (
    SHINGLE_WORDS,
    Fields,
    TextBlock,
    Words,
    map_text_blocks,
    to_valid_utf8,
    expand_struct,
)
from loglens.sources.scratch import materialize_scratch_table

# A larger benchmark is split into shards of about this many shingles (roughly 30 MB each), with one pass per shard.
SHINGLES_PER_PASS = 2_000_000
# Windows are searched in batches to keep the number of window-item comparisons within this limit.
_MAX_COMPARISONS = 2**24
_MAX_WINDOWS = 2**14
# Weights are integer multiples of this unit, so their sums are exact.
_WEIGHT_UNIT = 1 / 1024

_LEAKS = "leaks array<struct<item_id long, first_word long, n_words long, similarity double>>"


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    A window matches an item if its fingerprint is within ``radius`` bits and its similarity reaches ``threshold``.
    Disabling ``skip_hopeless`` turns off pruning, so every window is fingerprinted; the result is the same.
    """

    threshold: float = 0.75
    radius: int = 15
    shingle_words: int = SHINGLE_WORDS
    skip_hopeless: bool = True

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 <= self.radius <= 64
            and self.shingle_words > 0
        ):
            raise ValueError(
                "needs a threshold in (0, 1], a radius from 0 to 64 and a shingle of at least one word"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add ``leaks``, the items of ``benchmark`` (item_id, text) found in each text, and a ``contaminated`` flag.

    Case and punctuation are ignored. Similarity is the weighted fraction of an item's distinct shingles that occur
    in the window; shingles shared by many items, such as boilerplate instructions, get a low weight. Each leak
    reports its best window, or the earliest one on a tie. Windows are truncated at the end of the text.

    Null and empty texts are not contaminated, long texts are searched in full, and duplicate rows get the same
    result. Items that are null or shorter than one shingle never match, and duplicate items count once. All rows
    are preserved, even with an empty benchmark, and existing columns with the output names are overwritten.
    """
    items = materialize_scratch_table(
        _build_weighted_items(benchmark, settings.shingle_words), "benchmark"
    )
    n_shards = math.ceil(
        (items.agg(F.sum(F.size("shingles"))).first()[0] or 1) / SHINGLES_PER_PASS
    )
    for shard in range(n_shards):
        shard_items = (
            items.filter(F.pmod("item", F.lit(n_shards)) == shard)
            .toArrow()
            .combine_chunks()
        )
        matcher = _LeakMatcher(
            docs.sparkSession.sparkContext.broadcast(shard_items), settings
        )
        matches = map_text_blocks(matcher.leaks_in, _LEAKS, to_valid_utf8("text"))
        if shard:
            docs = materialize_scratch_table(docs, "leaks-so-far")
            matches = F.struct(F.concat("leaks", matches["leaks"]).alias("leaks"))
        docs = expand_struct(docs, matches)
    return docs.withColumns(
        {"leaks": F.sort_array("leaks"), "contaminated": F.size("leaks") > 0}
    )


def _normalize_words(block: TextBlock) -> Words:
    """Tokenize a block into lowercase words, dropping ASCII, Latin-1, general and CJK punctuation."""
    lowercased = TextBlock(pc.utf8_lower(block.texts))
    data = lowercased.data
    is_word_byte = (
        (data >= 0x80)
        | ((data >= ord("a")) & (data <= ord("z")))
        | ((data >= ord("0")) & (data <= ord("9")))
    )
    lead_positions = np.flatnonzero((data == 0xC2) | (data == 0xE2) | (data == 0xE3))
    prefixes = data[lead_positions].astype(np.int64) << 8 | data[lead_positions + 1]
    punctuation_starts = lead_positions[
        (prefixes < 0xC300) | np.isin(prefixes, (0xE280, 0xE281, 0xE380))
    ]
    is_word_byte[
        ranges(punctuation_starts, np.where(data[punctuation_starts] == 0xC2, 2, 3))
    ] = False
    return Words(lowercased, is_word_byte)


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each usable item's length, fingerprint and distinct shingles, weighted by inverse document frequency."""

    def extract_features(block: TextBlock) -> Fields:
        words = _normalize_words(block)
        shingle_starts, hashes = words.shingles(shingle_words)
        return {
            "n_words": words.counts,
            "fingerprint": compute_fingerprints(
                words.hashes, words.offsets[:-1], words.offsets[1:]
            ).view(np.int64),
            "hashes": pa.ListArray.from_arrays(
                np.searchsorted(shingle_starts, words.offsets), hashes.view(np.int64)
            ),
        }

    texts = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8("text").alias("text")
    ).distinct()
    items = expand_struct(
        texts,
        map_text_blocks(
            extract_features,
            "n_words long, fingerprint long, hashes array<long>",
            F.col("text"),
        ),
    )
    item_columns = ["item", "item_id", "n_words", "fingerprint"]
    item_shingles = items.withColumn("item", F.xxhash64("item_id", "text")).select(
        *item_columns, F.explode(F.array_distinct("hashes")).alias("hash")
    )
    weights = item_shingles.groupBy("hash").agg(
        F.ceil(F.log1p(texts.count() / F.count("*")) / _WEIGHT_UNIT).alias("weight")
    )
    shingles = F.collect_list(F.struct("hash", "weight")).alias("shingles")
    return item_shingles.join(weights, "hash").groupBy(*item_columns).agg(shingles)


class _BenchmarkIndex:
    """Search index over one benchmark shard, with items bucketed by length."""

    def __init__(self, items: pa.Table, radius: int) -> None:
        shingle_lists = items["shingles"].combine_chunks()
        hashes, weights = (
            column.to_numpy() for column in shingle_lists.flatten().flatten()
        )
        unique_hashes, first_indices, self.shingles = np.unique(
            hashes.view(np.uint64), return_index=True, return_inverse=True
        )
        self.known = HashSet(unique_hashes)
        self.weights = weights[first_indices]
        self.ids = items["item_id"].to_pylist()
        self.offsets = lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
        self.totals = sum_segments(weights, self.offsets)
        self.lengths, buckets = np.unique(
            items["n_words"].to_numpy(), return_inverse=True
        )
        self.lightest = [
            self.totals[buckets == bucket].min() for bucket in range(len(self.lengths))
        ]
        self.index = HammingIndex(
            items["fingerprint"].to_numpy().view(np.uint64), buckets, radius
        )
        self.windows_at_once = min(
            _MAX_COMPARISONS // np.bincount(buckets).max(initial=1) + 1, _MAX_WINDOWS
        )


class _LeakMatcher:
    """Searches blocks of documents for the broadcast items, building the index once per task."""

    def __init__(self, items: Broadcast, settings: LeakSettings) -> None:
        self._broadcast, self._settings = items, settings

    @cached_property
    def _items(self) -> _BenchmarkIndex:
        return _BenchmarkIndex(self._broadcast.value, self._settings.radius)

    def leaks_in(self, block: TextBlock) -> Fields:
        """Return the verified benchmark matches for each text."""
        words = _normalize_words(block)
        shingle_starts, hashes = words.shingles(self._settings.shingle_words)
        matched_indices, shingles = self._items.known.find(hashes)
        positions = shingle_starts[matched_indices]
        best_matches: list[dict[int, tuple[float, int, int]]] = [
            {} for _ in range(len(block))
        ]
        for starts, ends, buckets in self._windows(
            words, positions, self._items.weights[shingles]
        ):
            windows, items = self._items.index.search(
                compute_fingerprints(words.hashes, starts, ends), buckets
            )
            starts, ends = starts[windows], ends[windows]
            similarity = self._similarity(items, starts, ends, positions, shingles)
            text_ids = words.text[starts]
            order = np.lexsort((starts, -similarity, items, text_ids))
            for hit in order[
                run_start_mask(text_ids[order], items[order])
                & (similarity[order] >= self._settings.threshold)
            ]:
                match = (
                    similarity[hit],
                    words.offsets[text_ids[hit]] - starts[hit],
                    ends[hit] - starts[hit],
                )
                best_matches[text_ids[hit]][items[hit]] = max(
                    match, best_matches[text_ids[hit]].get(items[hit], match)
                )
        item_ids = self._items.ids
        return {
            "leaks": [
                [
                    (item_ids[item], -neg_start, n_words, score)
                    for item, (score, neg_start, n_words) in matches.items()
                ]
                for matches in best_matches
            ]
        }

    def _windows(
        self, words: Words, positions: np.ndarray, weights: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of (starts, ends, buckets), given the ``positions`` and ``weights`` of matched shingles."""
        items, settings = self._items, self._settings
        weight_at = np.zeros(len(words.starts), np.int64)
        weight_at[positions] = weights
        prefix_sums = lengths_to_offsets(weight_at)
        starts = np.arange(len(words.starts))
        if settings.skip_hopeless:
            starts = starts[
                prefix_sums.take(starts + items.lengths.max(initial=0), mode="clip")
                > prefix_sums[:-1]
            ]
        text_ends = words.offsets[words.text[starts] + 1]

        pending = np.empty((3, 0), np.int64)
        for bucket, (length, min_item_weight) in enumerate(
            zip(items.lengths, items.lightest, strict=True)
        ):
            windows = np.stack(
                (
                    starts,
                    np.minimum(starts + length, text_ends),
                    np.full_like(starts, bucket),
                )
            )
            if settings.skip_hopeless:
                window_weights = (
                    prefix_sums.take(
                        windows[1] - settings.shingle_words + 1, mode="clip"
                    )
                    - prefix_sums[starts]
                )
                windows = windows[
                    :, window_weights / min_item_weight >= settings.threshold
                ]
            pending = np.hstack((pending, windows))
            while pending.shape[1] >= items.windows_at_once:
                batch, pending = np.hsplit(pending, [items.windows_at_once])
                yield batch
        if pending.size:
            yield pending

    def _similarity(
        self,
        candidates: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        positions: np.ndarray,
        shingles: np.ndarray,
    ) -> np.ndarray:
        """Compute the exact weighted fraction of each candidate item's shingles that occur in its window."""
        items = self._items
        first_indices = np.searchsorted(positions, starts)
        shingle_counts = np.maximum(
            np.searchsorted(positions, ends - self._settings.shingle_words, "right")
            - first_indices,
            0,
        )
        matched_weights = np.zeros(len(candidates))
        by_item = np.argsort(candidates)
        for group in np.split(by_item, run_offsets(candidates[by_item])[1:])[:-1]:
            item = candidates[group[0]]
            window_shingles = shingles[
                ranges(first_indices[group], shingle_counts[group])
            ]
            is_in_item = np.isin(
                window_shingles,
                items.shingles[items.offsets[item] : items.offsets[item + 1]],
            )
            pairs = (
                offsets_to_segment_ids(lengths_to_offsets(shingle_counts[group]))
                * len(items.weights)
                + window_shingles
            )
            window_ids, shingle_ids = np.divmod(
                np.unique(pairs[is_in_item]), len(items.weights)
            )
            matched_weights[group] = np.bincount(
                window_ids, items.weights[shingle_ids], len(group)
            )
        return matched_weights / items.totals[candidates]
