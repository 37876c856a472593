"""Tests for benchmark contamination detection, checked against a brute-force sliding-window search."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loglens.llm import decontamination, queries
from loglens.llm.decontamination import LeakSettings, find_leaks
from loglens.llm.simhash import HammingIndex, compute_fingerprints
from tests.helpers import create_df, read_table_rows, collect_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [generate_text(f"item {n}", 8 + 3 * n) for n in range(25)]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    rows = [
        item if isinstance(item, tuple) else (n, item) for n, item in enumerate(items)
    ]
    return create_df(spark, rows, "item_id long, text string")


def brute_force_contamination(texts, items):
    """Return (text, item) index pairs where some window contains at least 75% of the item's IDF-weighted shingles."""

    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    shingles_by_item = [get_shingles(item) for item in items]
    frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in set(item_shingles)
    )

    def sum_weights(shingles):
        return sum(
            math.ceil(1024 * math.log1p(len(items) / frequency[shingle]))
            for shingle in shingles
        )

    return {
        (doc_index, item_index)
        for doc_index, doc_shingles in enumerate(map(get_shingles, texts))
        if not frequency.keys().isdisjoint(doc_shingles)
        for item_index, item_shingles in enumerate(shingles_by_item)
        if not set(item_shingles).isdisjoint(doc_shingles)
        and any(
            4
            * sum_weights(
                set(item_shingles) & set(doc_shingles[i : i + len(item_shingles)])
            )
            >= 3 * sum_weights(set(item_shingles))
            for i in range(len(doc_shingles))
        )
    }


@pytest.fixture(scope="module")
def edited_leaks():
    rng, texts = random.Random(3), []
    for doc_id in range(300):
        words = rng.choice(BENCHMARK_ITEMS).split()
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 2)] = ["changed"] * rng.randint(0, 2)
        texts.append(
            " ".join(
                [
                    generate_text(doc_id, doc_id % 40),
                    *words[rng.choice([0, 0, 5]) :],
                    generate_text(-doc_id, doc_id % 7),
                ]
            )
        )
    return texts


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 23])
def test_hamming_index_finds_all_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    buckets = rng.integers(0, 3, 200)
    noise = np.packbits(rng.random((200, 64)) < rng.random((200, 1)) * 0.4).view(
        np.uint64
    )
    within_radius = (
        np.bitwise_count((fingerprints ^ noise)[:, None] ^ fingerprints) <= radius
    )
    matches = HammingIndex(fingerprints, buckets, radius).search(
        fingerprints ^ noise, buckets
    )
    assert np.array_equal(
        matches, np.nonzero(within_radius & (buckets[:, None] == buckets))
    )


def test_fingerprint_is_bitwise_majority_of_word_hashes():
    hashes = np.array([0b0011, 0b0101, 0b1001, 0b1111, 0b0110], np.uint64)
    assert compute_fingerprints(
        hashes, np.array([0, 1, 4]), np.array([3, 3, 5])
    ).tolist() == [0b0001, 0b0001, 0b0110]


def test_detects_edited_items_without_false_positives(spark, edited_leaks):
    leaks = collect_by_doc_id(
        find_leaks(
            create_documents_df(spark, edited_leaks), create_benchmark_df(spark)
        ),
        "leaks",
    )
    actual = {
        (doc_id, leak.item_id)
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    expected = brute_force_contamination(edited_leaks, BENCHMARK_ITEMS)
    assert 100 < len(expected) < len(edited_leaks)
    assert actual <= expected
    assert len(actual) >= 0.97 * len(expected)


def test_window_pruning_and_benchmark_chunking_preserve_results(
    spark, monkeypatch, edited_leaks
):
    docs = create_documents_df(spark, edited_leaks)
    exhaustive = collect_by_doc_id(
        find_leaks(docs, create_benchmark_df(spark), LeakSettings(skip_hopeless=False)),
        "leaks",
    )
    monkeypatch.setattr(decontamination, "SHINGLES_PER_PASS", 400)
    assert (
        collect_by_doc_id(find_leaks(docs, create_benchmark_df(spark)), "leaks")
        == exhaustive
    )


def test_handles_edge_case_documents_and_items(spark):
    item = "Où est la gare, s'il vous plaît? Elle est là."
    items = [
        (1, item),
        (1, item),
        (None, BENCHMARK_ITEMS[3]),
        (2, None),
        (3, ""),
        (4, "12 34"),
    ]
    uppercase_variant = "one two «" + item.upper().replace(" ", "!! — ") + "»"
    texts = [
        *EDGE_CASE_TEXTS,
        uppercase_variant,
        f"{item} {item}",
        f"{LONG_TEXT} {BENCHMARK_ITEMS[3]}",
        item[:20],
        item[20:],
    ]
    result = find_leaks(
        with_conflicting_columns(create_documents_df(spark, texts)),
        with_conflicting_columns(create_benchmark_df(spark, items)),
    )
    expected = [[]] * len(EDGE_CASE_TEXTS) + [
        [(1, 2, 11, 1.0)],
        [(1, 0, 11, 1.0)],
        [(None, 120_000, 17, 1.0)],
        [],
        [],
    ]
    assert collect_by_doc_id(result, "leaks") == expected


def test_boilerplate_instruction_alone_is_not_flagged(spark):
    instruction = generate_text("instruction", 30)
    items = [f"{instruction} {generate_text(n, 6)}" for n in range(50)]
    docs = create_documents_df(
        spark,
        [
            (None, f"{instruction} {generate_text('own', 6)}"),
            (1, items[7]),
            (1, items[7]),
        ],
    )
    assert sorted(
        collect_tuples(
            find_leaks(docs, create_benchmark_df(spark, items)), "contaminated"
        )
    ) == [(False,), (True,), (True,)]


def test_empty_tables(spark):
    assert (
        find_leaks(create_documents_df(spark, []), create_benchmark_df(spark)).collect()
        == []
    )
    assert collect_by_doc_id(
        find_leaks(
            create_documents_df(spark, BENCHMARK_ITEMS[:1]),
            create_benchmark_df(spark, []),
        ),
        "contaminated",
    ) == [False]


def test_query_matches_brute_force_on_sample_corpus(spark, small_tables):
    docs = read_table_rows(small_tables, "documents")
    items = read_table_rows(small_tables, "benchmark")
    pairs = brute_force_contamination(
        [doc["text"] for doc in docs], [item["text"] for item in items]
    )
    flagged = queries.benchmark_leaks(spark, small_tables).filter("contaminated")
    assert pairs
    assert {row.doc_id for row in flagged.collect()} == {
        docs[doc_index]["doc_id"] for doc_index, _ in pairs
    }
