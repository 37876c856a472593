"""Exact substring deduplication: remove long repeated passages using a distributed merge sort of suffixes.

The sort follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Splitters are
chosen from a sample, each task sorts its suffixes locally and emits front-coded runs, and each bucket merges its
runs with a loser tree. Repeats are detected from the common prefixes computed during the merge. See ``suffixes``
for why a sparse subset of suffixes finds every repeat.
"""

import zlib
from collections import Counter
from collections.abc import Generator, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.arrays import hash_spans, run_offsets
from loglens.llm.exchange import (
    batch_of,
    choose_bucket_count,
    sort_deterministically,
    total_text_bytes,
)
from loglens.llm.suffixes import (
    MAX_WINDOW,
    SUFFIX_DTYPE,
    ContextReader,
    MergedSuffixes,
    choose_suffixes,
    encode_runs,
    expand_sparse_suffixes,
    seed_bytes,
    build_sort_keys,
)
from loglens.llm.texts import (
    Fields,
    TextBlock,
    arrow_schema,
    iter_text_blocks,
    passthrough_columns,
    passthrough_text,
    restore_passthrough_columns,
    map_text_blocks,
    expand_struct,
)

WINDOW_BYTES = 200
# Approximate bytes of suffix data that a task sorts at a time, and that each bucket merges.
RUN_BYTES = 12 * 2**20
BUCKET_BYTES = 32 * 2**20
SAMPLES_PER_BUCKET = 64
MAX_SAMPLES = 2_000_000
# A seed is treated as a hot key if its suffixes would fill more than this many buckets.
HOT_SEED_BUCKETS = 2

_SPANS = "owner long, check int, start long, end long"
_RUNS = "bucket int, run binary, settled binary"


def remove_repeats(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Remove every byte covered by a ``window``-byte UTF-8 substring that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches never cross
    document boundaries. Adds ``removed`` (the maximal removed byte ranges as start and end), ``kept_bytes`` (the
    remaining bytes, concatenated) and ``kept_text`` (those bytes as a string, with U+FFFD for split characters).

    Null text is treated as empty. Texts shorter than the window are unchanged, and long texts are searched in full.
    Duplicate rows count as repeats of each other. Null and duplicate IDs are supported. All rows are preserved,
    existing columns with the output names are overwritten, and empty input returns an empty result.
    """
    grouped_spans = find_repeated_spans(docs, window).groupBy("owner", "check")
    spans_df = grouped_spans.agg(F.collect_set(F.array("start", "end")).alias("spans"))
    joined_df = docs.select(*_text_key(), *passthrough_columns(docs)).join(
        spans_df.hint("merge"), ["owner", "check"], "left"
    )
    schema = "removed array<struct<start long, end long>>, kept_bytes binary"
    deduped_df = expand_struct(
        joined_df,
        map_text_blocks(_remove_spans, schema, passthrough_text(), F.col("spans")),
    )
    deduped_df = deduped_df.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )
    return restore_passthrough_columns(deduped_df, "removed", "kept_bytes", "kept_text")


def find_repeated_spans(docs: DataFrame, window: int = WINDOW_BYTES) -> DataFrame:
    """Return byte ranges that cover exactly the repeated windows, keyed by ``(owner, check)``. Ranges may overlap."""
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must have 1 to {MAX_WINDOW} bytes")
    texts = docs.select(*_text_key(), F.col("text").cast("string"))
    buckets = _Buckets.sampled(texts, window)
    runs_schema = arrow_schema(_RUNS)
    spans_schema = arrow_schema(_SPANS)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, block in iter_text_blocks(batch["text"], RUN_BYTES // 3):
                for fields in _BlockSorter(
                    batch[row_slice], block, buckets, window
                ).runs():
                    yield batch_of(runs_schema, fields)

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_duplicates = []

        def read_runs() -> Iterator[bytes]:
            for batch in batches:
                local_duplicates.extend(batch["settled"].drop_null().to_pylist())
                yield from (run.as_py() for run in batch["run"] if run.is_valid)

        repeated_suffixes = MergedSuffixes.of(read_runs()).repeated(window)
        for records in (
            repeated_suffixes,
            np.frombuffer(b"".join(local_duplicates), SUFFIX_DTYPE),
        ):
            start = records["position"] - records["behind"]
            end = records["position"] + records["ahead"]
            join_key = {name: records[name].copy() for name in ("owner", "check")}
            yield batch_of(spans_schema, join_key | {"start": start, "end": end})

    shuffled_df = (
        sort_deterministically(texts)
        .mapInArrow(sort_runs, _RUNS)
        .repartitionById(buckets.count, "bucket")
    )
    return shuffled_df.mapInArrow(merge_runs, _SPANS)


def _text_key() -> tuple[Column, Column]:
    """Build a composite join key that distinguishes texts even when IDs are null or duplicated."""
    text = F.col("text").cast("string")
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text)).alias(
        "owner"
    ), F.hash(text).alias("check")


@dataclass(frozen=True)
class _Buckets:
    """Range partitioning of seeds by ``splitters``, plus the ``hot`` seeds too frequent to fit in a single range.

    Sampling only affects which bucket matching suffixes are sent to, never whether a match is found.
    """

    count: int
    splitters: np.ndarray
    hot: np.ndarray

    @classmethod
    def sampled(cls, texts: DataFrame, window: int) -> "_Buckets":
        seed_length = seed_bytes(window)
        n_bytes = max(total_text_bytes(texts), 1)
        windows_per_suffix = (window - seed_length + 2) / 2
        n_suffixes = n_bytes / windows_per_suffix
        n_ranges = choose_bucket_count(texts, n_suffixes * window, BUCKET_BYTES)
        sample_rate = min(
            min(n_ranges * SAMPLES_PER_BUCKET, MAX_SAMPLES) / n_suffixes, 1
        )
        ddl = "seed binary, context long, n_windows long"
        schema = arrow_schema(ddl)

        def sample_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rng = np.random.default_rng(abs(batch["owner"][0].as_py()))
                for _, block in iter_text_blocks(batch["text"], RUN_BYTES):
                    sampled = [
                        chunk[rng.random(len(chunk)) < sample_rate]
                        for chunk in choose_suffixes(block, window)
                    ]
                    positions, behind, ahead = np.concatenate(
                        [np.empty((0, 3), np.int64), *sampled]
                    ).T
                    seeds = [
                        block.data[position : position + seed_length].tobytes()
                        for position in positions
                    ]
                    context_hashes = hash_spans(
                        block.data, positions - behind, positions + ahead
                    ).view(np.int64)
                    yield pa.record_batch(
                        [seeds, context_hashes, behind + ahead - window + 1],
                        schema=schema,
                    )

        # Identical suffixes are deduplicated before the shuffle, so count each only once.
        sample_df = (
            texts.mapInArrow(sample_suffixes, ddl)
            .distinct()
            .orderBy("context")
            .limit(MAX_SAMPLES)
        )
        sample = sorted((bytes(row.seed), row.n_windows) for row in sample_df.collect())
        samples_per_range = max(len(sample) / n_ranges, SAMPLES_PER_BUCKET)
        hot_seeds = {
            seed
            for seed, n in Counter(seed for seed, _ in sample).items()
            if n > HOT_SEED_BUCKETS * samples_per_range
        }
        cold_seeds = np.array(
            [seed for seed, _ in sample if seed not in hot_seeds], f"S{seed_length}"
        )
        splitters = np.unique(
            cold_seeds[
                np.arange(1, n_ranges if len(cold_seeds) else 0)
                * len(cold_seeds)
                // n_ranges
            ]
        )
        n_hot_windows = (
            sum(n_windows for seed, n_windows in sample if seed in hot_seeds)
            / sample_rate
        )
        n_buckets = max(
            n_ranges, choose_bucket_count(texts, n_hot_windows * window, BUCKET_BYTES)
        )
        return cls(n_buckets, splitters, np.array(sorted(hot_seeds), f"S{seed_length}"))


class _BlockSorter:
    """Sorts a text block's suffixes into runs, one per bucket for every ``RUN_BYTES`` of suffix data."""

    def __init__(
        self, rows: pa.RecordBatch, block: TextBlock, buckets: _Buckets, window: int
    ) -> None:
        self._rows = rows
        self._block = block
        self._buckets = buckets
        self._window = window
        self._contexts = ContextReader(block.data, window)
        self._run_size = max(RUN_BYTES // window, 1)

    def runs(self) -> Iterator[Fields]:
        """Yield runs range-partitioned by seed. Suffixes of hot seeds are expanded to windows and hash-partitioned."""
        for suffix_batch in self._in_runs(choose_suffixes(self._block, self._window)):
            suffixes = yield from self._sort(suffix_batch)
            seeds = build_sort_keys(
                self._contexts.ahead(suffixes[:, 0], suffixes[:, 2])[
                    :, : seed_bytes(self._window)
                ]
            )
            is_hot = np.isin(seeds, self._buckets.hot)
            yield self._encode(
                suffixes[~is_hot],
                np.searchsorted(self._buckets.splitters, seeds[~is_hot]),
            )

            hot_chunks = np.array_split(
                suffixes[is_hot], is_hot.sum() * self._window // self._run_size + 1
            )
            for window_batch in self._in_runs(
                expand_sparse_suffixes(chunk, self._window) for chunk in hot_chunks
            ):
                windows = yield from self._sort(window_batch)
                bucket_ids = self._spread(windows)
                order = np.argsort(bucket_ids, kind="stable")
                yield self._encode(windows[order], bucket_ids[order])

    def _in_runs(self, batches: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        buffer = np.empty((0, 3), np.int64)
        for batch in batches:
            buffer = np.concatenate((buffer, batch))
            while len(buffer) > self._run_size:
                yield buffer[: self._run_size]
                buffer = buffer[self._run_size :]
        if len(buffer):
            yield buffer

    def _sort(self, suffixes: np.ndarray) -> Generator[Fields, None, np.ndarray]:
        """Return the sorted, deduplicated suffixes. Duplicates are known repeats and are yielded as ``settled``."""
        positions, behind, ahead = suffixes.T
        keys = build_sort_keys(
            self._contexts.ahead(positions, ahead),
            ahead,
            self._contexts.behind(positions, behind),
            behind,
        )
        order = np.argsort(keys, kind="stable")
        offsets = run_offsets(keys[order])
        counts = np.diff(offsets)
        if len(duplicates := suffixes[order[np.repeat(counts > 1, counts)]]):
            records = self._records(duplicates).tobytes()
            yield {
                "bucket": [zlib.crc32(records) % self._buckets.count],
                "settled": [records],
            }
        return suffixes[order[offsets[:-1]]]

    def _spread(self, windows: np.ndarray) -> np.ndarray:
        return (
            hash_spans(self._block.data, windows[:, 0], windows[:, 0] + self._window)
            % self._buckets.count
        )

    def _encode(self, suffixes: np.ndarray, bucket_ids: np.ndarray) -> Fields:
        offsets = run_offsets(bucket_ids)
        runs = encode_runs(
            self._contexts, suffixes[:, 0], self._records(suffixes), offsets
        )
        return {"bucket": bucket_ids[offsets[:-1]], "run": runs}

    def _records(self, suffixes: np.ndarray) -> np.ndarray:
        records = np.zeros(len(suffixes), SUFFIX_DTYPE)
        positions, records["behind"], records["ahead"] = suffixes.T
        doc_indices = np.searchsorted(self._block.offsets, positions, "right") - 1
        records["position"] = positions - self._block.offsets[doc_indices]
        for name in ("owner", "check"):
            records[name] = self._rows[name].to_numpy()[doc_indices]
        return records


def _remove_spans(block: TextBlock, spans: pa.Array) -> Fields:
    """Merge each text's overlapping or adjacent ``spans`` and return them along with the remaining bytes."""
    removed_spans, kept_bytes = [], []
    for text, text_spans in zip(
        block.texts.cast(pa.large_binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        merged = []
        for start, end in sorted(text_spans or ()):
            if merged and start <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(merged[-1][1], end))
            else:
                merged.append((start, end))
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join(
                text[start:end]
                for (_, start), (end, _) in pairwise([(0, 0), *merged, (None, None)])
            )
        )
    return {"removed": removed_spans, "kept_bytes": kept_bytes}
