"""Tests that the prefix-tree similarity join matches a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loglens.llm import queries
from loglens.llm.arrays import lengths_to_offsets
from loglens.llm.prefix_tree import OrderedSets, PrefixTree
from tests.helpers import collect_tuples
from tests.llm.corpus import WORD, assert_matches_sql, generate_text

COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_near_duplicates(texts, threshold=0.75, shingle_size=5):
    tokenized = [WORD.findall((text or "").encode().lower().decode()) for text in texts]
    shingle_sets = [
        {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenized
    ]
    component_ids, n_links = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and overlap >= Fraction(str(threshold)) * (
            len(a) + len(b) - overlap
        ):
            n_links[i], n_links[j] = n_links[i] + 1, n_links[j] + 1
            merged = {component_ids[i], component_ids[j]}
            component_ids = [
                min(merged) if label in merged else label for label in component_ids
            ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            component_ids,
            n_links,
            strict=True,
        )
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate clusters by repeatedly editing base texts, with some passages shared across clusters."""
    rng, texts = random.Random(seed), []
    for cluster in range(12):
        variants = [
            (
                generate_text(cluster % 3, 30)
                + " "
                + generate_text(f"{seed} {cluster}", rng.choice([0, 5, 40, 150]))
            ).split()
        ]
        for _ in range(rng.choice([1, 4, 60])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    ["Alpha", "alpha", "beta"], k=rng.randint(0, 2)
                )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 6)), st.integers(0, 3)),
        min_size=1,
        max_size=12,
    ),
    st.lists(st.integers(1, 9), min_size=7, max_size=7),
    st.lists(st.booleans(), min_size=7, max_size=7),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
)
def test_prefix_tree_join_matches_brute_force(
    rows, run_lengths, can_start_match, threshold
):
    def sum_lengths(runs):
        return sum(run_lengths[run] for run in runs)

    sizes = [sum_lengths(runs) + n_unique for runs, n_unique in rows]
    flat_runs = np.array([run for runs, _ in rows for run in sorted(runs)], np.int64)
    sets = OrderedSets(
        flat_runs,
        lengths_to_offsets([len(runs) for runs, _ in rows]),
        np.array(sizes),
        np.array(run_lengths),
    )
    set_ids = np.arange(len(rows))
    actual = PrefixTree(sets, set_ids).join(
        set_ids, threshold, np.array(can_start_match)
    )
    expected = [
        (i, j)
        for i in set_ids
        for j in set_ids[i:]
        if (common := rows[i][0] & rows[j][0])
        and can_start_match[min(common)]
        and sum_lengths(common)
        >= threshold * (sizes[i] + sizes[j] - sum_lengths(common))
    ]
    assert sorted(zip(*actual, strict=True)) == expected
