"""K-way merge of sorted byte-string runs that uses longest common prefixes (LCPs) to skip redundant comparisons.

Implements the LCP-aware loser tree of Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017).
"""

import sys
from collections.abc import Iterator, Sequence

_EXHAUSTED = -1
_VACANT = sys.maxsize
_END = (_EXHAUSTED, b"")


def merge(runs: Sequence[Iterator[tuple[int, bytes]]]) -> tuple[list[int], list[int]]:
    """Merge the runs and return each string's run index and LCP with its predecessor, in merged order.

    Each run yields (LCP with its previous string, string). Each tree node stores the loser of its last comparison
    and that loser's LCP with the winner. All LCPs on the path to the root are therefore relative to the last
    emitted string: the longer LCP wins without a string comparison, and ties compare only the bytes after the LCP.
    """
    n_runs = len(runs)
    heads = [b""] * n_runs
    # A vacant node wins every comparison, so the first string to reach it is stored there as the loser.
    losers = [0] * n_runs
    loser_lcps = [_VACANT] * n_runs
    unstarted_runs = list(range(n_runs))
    run_indices, lcps = [], []
    winner_lcp = _EXHAUSTED
    while unstarted_runs or winner_lcp != _EXHAUSTED:
        if unstarted_runs:
            winner = unstarted_runs.pop()
        else:
            run_indices.append(winner)
            lcps.append(winner_lcp)
        winner_lcp, heads[winner] = next(runs[winner], _END)
        node = (winner + n_runs) >> 1
        while node:
            lcp = loser_lcps[node]
            if lcp > winner_lcp:
                loser_lcps[node], winner_lcp = winner_lcp, lcp
                losers[node], winner = winner, losers[node]
            elif lcp == winner_lcp and _EXHAUSTED < winner_lcp < _VACANT:
                winner_head = heads[winner]
                loser_head = heads[losers[node]]
                min_length = min(len(winner_head), len(loser_head))
                while lcp < min_length and winner_head[lcp] == loser_head[lcp]:
                    lcp += 1
                loser_lcps[node] = lcp
                if (
                    loser_head[lcp] < winner_head[lcp]
                    if lcp < min_length
                    else min_length < len(winner_head)
                ):
                    losers[node], winner = winner, losers[node]
            node >>= 1
    return run_indices, lcps
