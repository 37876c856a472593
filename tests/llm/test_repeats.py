"""Tests that substring deduplication by suffix merge sort matches a brute-force count of every window."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import loser_tree, queries, repeats
from loglens.llm.repeats import remove_repeats
from tests.helpers import to_multiset, read_table_rows, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_substring_dedup(texts, window):
    """Yield the removed byte ranges and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[start : start + window])
        for data in encoded
        for start in range(len(data) - window + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[hash(data[start : start + window])] > 1:
                duplicate_mask[start : start + window] = b"x" * window
        kept_bytes = b"".join(
            data[slice(*gap.span())] for gap in re.finditer(b"\0+", duplicate_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], kept_bytes


def assert_matches_brute_force(spark, rows, window):
    docs = create_documents_df(spark, rows)
    ids, texts = zip(*collect_tuples(docs), strict=True)
    result = remove_repeats(with_conflicting_columns(docs).repartition(3), window)
    expected = [
        (doc_id, *outcome)
        for doc_id, outcome in zip(
            ids, brute_force_substring_dedup(texts, window), strict=True
        )
    ]
    assert to_multiset(
        collect_tuples(result, "doc_id", "removed", "kept_bytes")
    ) == to_multiset(expected)


def generate_overlapping_texts(seed, window):
    """Generate texts from roughly window-sized substrings of a shared source, joined by per-text filler."""
    rng = random.Random(seed)
    source = generate_text(seed, 4 * window, "de")
    offsets_per_text = [
        [rng.randrange(len(source)) for _ in range(rng.randint(1, 4))]
        for _ in range(25)
    ]
    return [
        generate_text(offsets[0], 2).join(
            source[start : start + rng.randint(window // 2, 2 * window)]
            for start in offsets
        )
        for offsets in offsets_per_text
    ]


def with_common_prefix_lengths(strings):
    return [
        (len(os.path.commonprefix(pair)), pair[1])
        for pair in zip([b"", *strings], strings, strict=False)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode)).map(sorted), max_size=9
    )
)
def test_loser_tree_merges_runs_and_computes_common_prefix_lengths(runs):
    run_indices, prefix_lengths = loser_tree.merge(
        [iter(with_common_prefix_lengths(run)) for run in runs]
    )
    run_iterators = [iter(run) for run in runs]
    merged = [
        (prefix_len, next(run_iterators[run_index]))
        for run_index, prefix_len in zip(run_indices, prefix_lengths, strict=True)
    ]
    assert merged == with_common_prefix_lengths(
        sorted(string for run in runs for string in run)
    )


def test_loser_tree_does_not_reread_known_prefixes():
    accessed_indices = []

    class TrackedBytes(bytes):
        def __getitem__(self, index):
            accessed_indices.append(index)
            return super().__getitem__(index)

    runs = [
        [b"x" * 1000 + b"%03d" % n for n in range(start, 400, 4)] for start in range(4)
    ]
    loser_tree.merge(
        [
            iter(
                [
                    (prefix_len, TrackedBytes(string))
                    for prefix_len, string in with_common_prefix_lengths(run)
                ]
            )
            for run in runs
        ]
    )
    assert accessed_indices.count(0) == 2 * (len(runs) - 1)


def test_handles_edge_case_texts_and_window_boundaries(spark):
    passage = generate_text("p", 90)
    other = generate_text("o", 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_overlapping_texts(1, 200),
        LONG_TEXT[61_300:61_600],
        f"<{passage[:200]}>",
        f"({passage[:200]})",
        f"<{other[:199]}>",
        f"({other[:199]})",
        passage[200:350],
        passage[350:500],
        passage[200:500],
        "a" * 200,
        "b" * 201,
        "cd" * 5000,
        "\0" * 300,
        f"é{other[200:420]}é",
        f"ũ{other[200:420]}è",
    ]
    assert_matches_brute_force(spark, texts, 200)


@pytest.mark.parametrize("window", [5, 40])
def test_custom_window_sizes_with_many_small_runs(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "RUN_BYTES", 1500)
    assert_matches_brute_force(spark, generate_overlapping_texts(2, window), window)


def test_splitting_hot_seed_across_buckets_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(repeats, "HOT_SEED_BUCKETS", 0.25)
    texts = [
        f"{generate_text(n % 150, 12)} {generate_text('common', 25)} {generate_text(n % 140 + 500, 12)}"
        for n in range(400)
    ]
    keyed_df = create_documents_df(spark, texts).selectExpr("doc_id AS owner", "text")
    assert len(repeats._Buckets.sampled(keyed_df, 200).hot)
    assert_matches_brute_force(spark, texts, 200)


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 60) for seed in "abc")
    assert_matches_brute_force(
        spark,
        [
            (1, a),
            (1, a),
            (1, b),
            (None, c),
            (None, f"{generate_text('d', 50)} {a}"),
            (None, None),
        ],
        200,
    )


def test_splitting_multibyte_character_yields_valid_text(spark):
    result = remove_repeats(create_documents_df(spark, ["1abcdé", "2abcdè"]), window=5)
    assert sorted(collect_tuples(result, "kept_text")) == [("1\ufffd",), ("2\ufffd",)]


def test_empty_table(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []


def test_query_on_sample_corpus(spark, small_tables):
    docs = read_table_rows(small_tables, "documents")
    expected = []
    for doc, (spans, kept_bytes) in zip(
        docs,
        brute_force_substring_dedup([doc["text"] for doc in docs], 200),
        strict=True,
    ):
        size = len(doc["text"].encode())
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert to_multiset(
        collect_tuples(queries.repeated_passages(spark, small_tables))
    ) == to_multiset(expected)
