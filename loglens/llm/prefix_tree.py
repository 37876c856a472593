"""Task-local set similarity join that indexes ordered sets in a path-compressed trie and probes it in batches."""

from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np

from loglens.llm.arrays import ranges

# Probes are batched to limit the run-by-probe membership matrix to roughly this many cells.
MAX_PROBE_CELLS = 2**22


@dataclass(frozen=True)
class OrderedSets:
    """Sets encoded as ascending run ids: set ``i`` has ``runs[offsets[i]:offsets[i + 1]]`` and ``sizes[i]`` elements.

    Run ``r`` represents ``lengths[r]`` elements. A set's size also includes the elements unique to that set.
    """

    runs: np.ndarray
    offsets: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray


@dataclass
class _Node:
    """Trie node with its incoming ``edge`` runs, its subtree's ``sets``, and their size and suffix length bounds."""

    edge: np.ndarray
    sets: list[int]
    smallest: int
    largest: int
    shortest_rest: int
    longest_rest: int
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """Trie over the sets in ``indexed_ids``. Sets with a common prefix share a path, which is probed only once."""

    def __init__(self, sets: OrderedSets, indexed_ids: np.ndarray) -> None:
        self._sets = sets
        # Every path starts with a shared empty run and ends with a unique empty run, so each set is a leaf.
        self._lengths = np.concatenate(([0], sets.lengths, [0]), dtype=np.int32)
        self._all_after = self._lengths.sum() - self._lengths.cumsum()
        terminal_run = len(self._lengths) - 1
        runs = {
            i: sets.runs[sets.offsets[i] : sets.offsets[i + 1]] + 1
            for i in indexed_ids.tolist()
        }
        paths = {
            i: [0, *set_runs.tolist(), terminal_run + i] for i, set_runs in runs.items()
        }
        path_lengths = {
            i: int(self._lengths[set_runs].sum()) for i, set_runs in runs.items()
        }

        self._roots: list[_Node] = []
        stack = [(self._roots, sorted(paths, key=paths.get), 0, 0)] if paths else []
        while stack:
            siblings, set_ids, depth, prefix_length = stack.pop()
            first, last = paths[set_ids[0]], paths[set_ids[-1]]
            split_depth = next(
                (pos for pos in range(depth, len(first)) if first[pos] != last[pos]),
                len(first),
            )
            edge = np.minimum(first[depth:split_depth], terminal_run)
            prefix_length += int(self._lengths[edge].sum())
            sizes = sets.sizes[set_ids].tolist()
            suffix_lengths = [path_lengths[i] - prefix_length for i in set_ids]
            node = _Node(
                edge,
                set_ids,
                min(sizes),
                max(sizes),
                min(suffix_lengths),
                max(suffix_lengths),
            )
            siblings.append(node)
            if len(set_ids) > 1:
                branches = groupby(
                    set_ids, key={i: paths[i][split_depth] for i in set_ids}.get
                )
                stack.extend(
                    (node.children, list(branch), split_depth, prefix_length)
                    for _, branch in branches
                )

    def join(
        self, probes: np.ndarray, threshold: Fraction, owned_runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (indexed set, probe) pairs with a Jaccard similarity of at least ``threshold``.

        A pair is returned only if the indexed set's id is at most the probe's and their first common run is set
        in the ``owned_runs`` mask. This lets a join be split across tasks without producing duplicate pairs.
        """
        pairs = [np.empty((2, 0), np.int64)]
        owned_runs = np.concatenate(([False], owned_runs, [False]))
        batch_size = max(1, MAX_PROBE_CELLS // len(self._lengths))
        for start in range(0, len(probes), batch_size):
            batch = probes[start : start + batch_size]
            indexed_ids, columns = np.nonzero(
                self._traverse(batch, threshold, owned_runs)
            )
            pairs.append(
                np.stack((indexed_ids, batch[columns]))[
                    :, indexed_ids <= batch[columns]
                ]
            )
        indexed_ids, probe_ids = np.concatenate(pairs, axis=1)
        return indexed_ids, probe_ids

    def _traverse(
        self, probes: np.ndarray, threshold: Fraction, owned_runs: np.ndarray
    ) -> np.ndarray:
        """Return the set-by-probe match matrix, using overlap bounds to accept or prune whole subtrees."""
        sets, lengths = self._sets, self._lengths
        n_runs = np.diff(sets.offsets)[probes]
        has_run = np.zeros((len(lengths), len(probes)), bool)
        has_run[
            sets.runs[ranges(sets.offsets[probes], n_runs)] + 1,
            np.repeat(np.arange(len(probes)), n_runs),
        ] = True
        suffix_lengths = np.cumsum(has_run * lengths[:, None], axis=0, dtype=np.int32)
        suffix_lengths = suffix_lengths[-1] - suffix_lengths
        probe_sizes = sets.sizes[probes]

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * (threshold.numerator + threshold.denominator)
                >= size_sum * threshold.numerator
            )

        matches = np.zeros((len(sets.sizes), len(probes)), bool)
        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), np.int64))
            for root in self._roots
        ]
        while stack:
            node, active, overlap = stack.pop()
            common_runs = has_run[node.edge][:, active]
            edge_overlap = lengths[node.edge] @ common_runs
            is_eligible = (
                (overlap > 0)
                | (edge_overlap == 0)
                | owned_runs[node.edge[common_runs.argmax(axis=0)]]
            )
            overlap = overlap + edge_overlap

            # Suffix overlap is at most the shorter length, and at least the summed lengths minus all later run lengths.
            remaining = suffix_lengths[node.edge[-1], active]
            sizes = probe_sizes[active]
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            min_overlap = overlap + np.maximum(
                remaining + (node.shortest_rest - self._all_after[node.edge[-1]]), 0
            )
            is_candidate = (
                is_eligible
                & (probes[active] >= min(node.sets))
                & meets_threshold(max_overlap, sizes + node.smallest)
            )
            is_match = (
                is_candidate
                & (overlap > 0)
                & meets_threshold(min_overlap, sizes + node.largest)
            )
            if is_match.any():
                matches[np.ix_(node.sets, active[is_match])] = True
            if (is_undecided := is_candidate & ~is_match).any():
                active, overlap = active[is_undecided], overlap[is_undecided]
                stack.extend((child, active, overlap) for child in node.children)
        return matches
