"""A trie of sorted sets for batched set-similarity search.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
A subtree is pruned for a probe when the upper bound on their overlap can't meet the threshold.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

Hits = Iterator[tuple[int, np.ndarray]]

_MEMBERSHIP_CELLS = 32 << 20


class _Node(NamedTuple):
    """A trie node holding a non-branching `run` of tokens. A leaf represents the set at index `member`.

    Every set in the subtree has at most `longest` tokens from the start of the run, and size at least `smallest`.
    """

    run: np.ndarray
    children: list["_Node"]
    member: int
    longest: int
    smallest: int


class PrefixTree:
    """An index of sets of ascending token IDs below `vocab_size`. `sizes` also counts tokens unique to a set."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray, vocab_size: int):
        self._universe = vocab_size
        order = sorted(
            range(len(sets)), key=lambda member: sets[member].astype(">i4").tobytes()
        )
        prefix_lengths = np.array(
            [
                _common_prefix_length(sets[left], sets[right])
                for left, right in pairwise(order)
            ],
            int,
        )
        lengths = np.array([len(sets[member]) for member in order])
        sizes = sizes[order]

        self._roots: list[_Node] = []
        stack = [(0, len(sets), 0, self._roots)] if sets else []
        while stack:
            low, high, depth, siblings = stack.pop()
            branch_depth = prefix_lengths[low : high - 1].min(initial=lengths[low])
            run = sets[order[low]][depth:branch_depth]
            siblings.append(
                _Node(
                    run,
                    [],
                    order[low],
                    lengths[low:high].max() - depth,
                    sizes[low:high].min(),
                )
            )
            if high - low > 1:
                boundaries = [
                    low,
                    *(
                        low
                        + 1
                        + np.flatnonzero(prefix_lengths[low : high - 1] == branch_depth)
                    ),
                    high,
                ]
                stack += [
                    (start, stop, branch_depth, siblings[-1].children)
                    for start, stop in pairwise(boundaries)
                ]

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Hits:
        """Yield (set index, probe indices) with Jaccard similarity of at least `threshold`. No pair is repeated."""
        batch_size = max(1, _MEMBERSHIP_CELLS // self._universe)
        for offset in range(0, len(probes), batch_size):
            for member, matches in self._traverse(
                probes[offset : offset + batch_size],
                sizes[offset : offset + batch_size],
                threshold,
            ):
                yield member, offset + matches

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Hits:
        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlap >= threshold.numerator * (
                size_sum - overlap
            )

        probe_ids = np.arange(len(probes))
        lengths = list(map(len, probes))
        tokens = np.concatenate(probes)
        token_probe_ids = np.repeat(probe_ids, lengths)
        ends = np.cumsum(lengths)
        membership = np.zeros((self._universe, len(probes)), np.uint8)
        membership[tokens, token_probe_ids] = 1
        sorted_keys = token_probe_ids * self._universe + tokens

        stack = [
            (root, probe_ids, np.zeros(len(probes), np.int64)) for root in self._roots
        ]
        while stack:
            node, active_ids, overlap = stack.pop()
            next_token = node.run[0] if len(node.run) else 0
            remaining = ends[active_ids] - np.searchsorted(
                sorted_keys, active_ids * self._universe + next_token
            )
            is_candidate = meets_threshold(
                overlap + np.minimum(remaining, node.longest),
                sizes[active_ids] + node.smallest,
            )
            if not is_candidate.any():
                continue
            active_ids = active_ids[is_candidate]
            overlap = (
                overlap[is_candidate]
                + membership[node.run].sum(axis=0, dtype=np.int32)[active_ids]
            )
            stack += [(child, active_ids, overlap) for child in node.children]
            if not node.children:
                yield node.member, active_ids[
                    meets_threshold(overlap, sizes[active_ids] + node.smallest)
                ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
