"""Chains exact matches (anchors) between two texts and aligns the words between and around them."""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import count, islice, pairwise
from typing import NamedTuple

import numpy as np

# Gap penalty, measured in matched words, for each word that a chain skips in either text.
_GAP_COST = 0.25
# A chain is split into separate passages where the gap between adjacent anchors exceeds this edit distance.
_MAX_GAP_EDITS = 8
# X-drop extension: score +1 per word, penalize each edit, and stop once the score falls too far below the best.
_EDIT_COST, _MAX_DROP = 3, 12
# Minimum number of matching words at the end of an extension. Fewer wouldn't offset the preceding edit.
END_WORDS = _EDIT_COST
# Number of context words fetched on either side of a chain for extension.
MARGIN_WORDS = 128
# This many nearby matches are unlikely to occur by chance, so the extension prefilters never require more.
MIN_INFORMATIVE_WORDS = 8
# Number of edits or diagonals at which NumPy arrays become faster than lists.
_ARRAYS_FROM = 20


class Anchor(NamedTuple):
    """An exact match of `length` words, at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """Aligned spans of a text and its source that differ by `edits` word insertions, deletions or substitutions."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int

    @property
    def length(self) -> int:
        """The number of words in the shorter span."""
        return min(self.end - self.start, self.source_end - self.source_start)


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, item) entries. Values can only increase."""

    def __init__(self, size: int):
        self._best = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        index += 1
        while index < len(self._best):
            self._best[index] = max(self._best[index], entry)
            index += index & -index

    def best_before(self, index: int) -> tuple[float, int]:
        best = self._best[0]
        while index:
            best = max(best, self._best[index])
            index -= index & -index
        return best


def merge_seeds(
    starts: np.ndarray, source_starts: np.ndarray, lengths: np.ndarray
) -> list[Anchor]:
    """Merges overlapping or adjacent matches on the same diagonal into a sorted list of anchors."""
    diagonals = source_starts - starts
    order = np.lexsort((starts, diagonals))
    packed_starts = ((diagonals << 32) + starts)[order]
    max_ends = np.maximum.accumulate(packed_starts + lengths[order])
    is_first = np.append(True, packed_starts[1:] > max_ends[:-1])
    merged = (
        starts[order][is_first],
        source_starts[order][is_first],
        max_ends[np.roll(is_first, -1)] - packed_starts[is_first],
    )
    return sorted(map(Anchor, *(column.tolist() for column in merged)))


def score_chains(anchors: Sequence[Anchor]) -> tuple[list[float], list[int | None]]:
    """Returns the score of the best chain ending at each of the sorted anchors, and the anchor's predecessor in it.

    The gap penalty decomposes into one term per anchor. A sweep over the text can therefore index
    finished anchors by their end in the source and find the best predecessor with a prefix-maximum query.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    tree = _MaxFenwickTree(len(source_ends))
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].end)
    scores, predecessors = [], []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            index = pending.pop()
            value = scores[index] + _GAP_COST * (
                anchors[index].end + anchors[index].source_end
            )
            tree.offer(
                bisect_left(source_ends, anchors[index].source_end), (value, index)
            )
        value, index = tree.best_before(bisect_right(source_ends, anchor.source_start))
        gain = value - _GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(index if gain > 0 else None)
    return scores, predecessors


def select_best_chains(
    anchors: Sequence[Anchor], min_words: int
) -> Iterator[list[Anchor]]:
    """Yields disjoint chains that cover at least one word not yet guaranteed to be in a passage.

    Chains are yielded by descending score, but those that add few words are deferred so that
    repetitive text doesn't produce one chain per word.
    """
    scores, predecessors = score_chains(anchors)
    unused = set(range(len(anchors)))
    origin = anchors[0].start
    covered = bytearray(max(anchor.end for anchor in anchors) - origin)

    def count_new_words(chain: list[Anchor]) -> int:
        return sum(
            covered.count(0, anchor.start - origin, anchor.end - origin)
            for anchor in chain
        )

    def accept_chain(chain: list[Anchor]) -> list[Anchor]:
        for anchor in chain:
            if anchor.length >= min_words:
                covered[anchor.start - origin : anchor.end - origin] = (
                    b"\1" * anchor.length
                )
        return chain[::-1]

    deferred = []
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if count_new_words(chain) >= min_words:
            yield accept_chain(chain)
        else:
            deferred.append(chain)
    yield from (
        accept_chain(chain)
        for chain in sorted(deferred, key=count_new_words, reverse=True)
        if count_new_words(chain)
    )


def align(
    chain: Sequence[Anchor], words: Sequence[int], source: Sequence[int]
) -> Iterator[Passage]:
    """Aligns a chain's gaps, splits it at gaps that need too many edits, and extends each part in both directions."""
    first, edits = chain[0], 0
    for left, right in pairwise([*chain, None]):
        gap_edits = right and _edit_distance(
            words[left.end : right.start], source[left.source_end : right.source_start]
        )
        if gap_edits is not None:
            edits += gap_edits
            continue
        before, source_before, edits_before = _extend(
            words[: first.start][::-1], source[: first.source_start][::-1]
        )
        after, source_after, edits_after = _extend(
            words[left.end :], source[left.source_end :]
        )
        source_span = first.source_start - source_before, left.source_end + source_after
        yield Passage(
            first.start - before,
            left.end + after,
            *source_span,
            edits_before + edits + edits_after
        )
        first, edits = right, 0


def max_drift(length: np.ndarray, seed_words: int) -> np.ndarray:
    """Returns how much longer one side of a passage can be, from a seed to an end, if the other has `length` words."""
    return length * max(_MAX_GAP_EDITS / seed_words, 1 / _EDIT_COST)


def min_matches_for_edits(edits: int) -> int:
    """Returns the minimum number of matching words that gives an extension with `edits` edits a positive score."""
    return (_EDIT_COST - 1) * edits + 1


def check_extendable(
    words: np.ndarray, sources: np.ndarray, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Returns the common prefix length of each pair of rows, and whether `align` might extend past it.

    Extension requires the following words to have a common subsequence long enough to offset its
    edits, reach an anchor or avoid the X-drop cutoff. Subsequence lengths are computed for all pairs
    at once with a bit-parallel LCS algorithm, using one bit per source word.
    """
    num_rows, width = words.shape
    mismatches = words != sources
    prefix_lengths = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)
    span = MIN_INFORMATIVE_WORDS + max(
        _MAX_GAP_EDITS,
        math.ceil((MIN_INFORMATIVE_WORDS + _MAX_DROP) / (_EDIT_COST - 1)),
    )
    min_matches = {
        min_matches_for_edits(edits) + edits: min_matches_for_edits(edits)
        for edits in range(1, span)
    }
    min_matches[span] = min(MIN_INFORMATIVE_WORDS, seed_words)
    columns = prefix_lengths + np.arange(span)[:, None]
    window, source_window = (
        side[np.arange(num_rows), np.minimum(columns, width - 1)]
        for side in (words, sources)
    )
    bits = (1 << np.arange(span, dtype=np.int32))[:, None] * (columns < width)
    unmatched = np.full(num_rows, -1, np.int32)
    is_extendable = np.zeros(num_rows, bool)
    for num_words, word in enumerate(window, 1):
        matches = ((source_window == word) * bits).sum(
            axis=0, dtype=np.int32
        ) & unmatched
        unmatched = (unmatched + matches) | (unmatched - matches)
        if num_words in min_matches:
            is_extendable |= (
                np.count_nonzero(bits[:num_words] & ~unmatched, axis=0)
                >= min_matches[num_words]
            )
    return prefix_lengths, is_extendable


def _edit_distance(words: Sequence[int], source: Sequence[int]) -> int | None:
    diagonal = len(source) - len(words)
    for edits, wavefront in enumerate(
        islice(_wavefronts(words, source), _MAX_GAP_EDITS + 1)
    ):
        if abs(diagonal) <= edits and wavefront[edits + diagonal] == len(words):
            return edits
    return None


def _extend(words: Sequence[int], source: Sequence[int]) -> tuple[int, int, int]:
    """Returns the text length, source length and edit count of the best prefix alignment."""
    best_score, best = 0, (0, 0, 0)
    for edits, (max_aligned, diagonals) in enumerate(
        _best_wavefront_matches(words, source)
    ):
        score = max_aligned - _EDIT_COST * edits
        if score > best_score:
            diagonal = min(diagonals, key=abs)
            best_score = score
            best = (
                max_aligned - min(diagonal, 0),
                max_aligned + max(diagonal, 0),
                edits,
            )
        upper_bound = min(len(words), len(source)) - _EDIT_COST * (edits + 1)
        if score < best_score - _MAX_DROP or upper_bound <= best_score:
            return best


def _best_wavefront_matches(
    words: Sequence[int], source: Sequence[int]
) -> Iterator[tuple[int, list[int]]]:
    """Yields each wavefront's maximum number of aligned words and the diagonals that reach it."""
    for edits, wavefront in enumerate(islice(_wavefronts(words, source), _ARRAYS_FROM)):
        aligned = [
            pos + diagonal if diagonal < 0 else pos
            for diagonal, pos in enumerate(wavefront, -edits)
        ]
        max_aligned = max(aligned)
        yield max_aligned, [
            diagonal
            for diagonal, length in enumerate(aligned, -edits)
            if length == max_aligned
        ]
    word_array, source_array, wavefront = (
        np.asarray(words),
        np.asarray(source),
        np.array(wavefront),
    )
    for edits in count(_ARRAYS_FROM):
        diagonals = np.arange(-edits, edits + 1)
        offsets = np.zeros(2 * edits + 1, np.int64)
        for index, advanced in enumerate((wavefront + 1, wavefront + 1, wavefront)):
            target = offsets[index : index + len(wavefront)]
            np.maximum(target, advanced, out=target)
        ends = np.minimum(len(words), len(source) - diagonals)
        wavefront = np.minimum(offsets, ends)
        active = np.flatnonzero(wavefront < ends)
        while len(active) >= _ARRAYS_FROM:
            active = active[
                word_array[wavefront[active]]
                == source_array[wavefront[active] + diagonals[active]]
            ]
            wavefront[active] += 1
            active = active[wavefront[active] < ends[active]]
        for index, pos, end in zip(
            active.tolist(),
            wavefront[active].tolist(),
            ends[active].tolist(),
            strict=True,
        ):
            while pos < end and words[pos] == source[pos + index - edits]:
                pos += 1
            wavefront[index] = pos
        aligned = wavefront + np.minimum(diagonals, 0)
        max_aligned = int(aligned.max())
        yield max_aligned, diagonals[aligned == max_aligned].tolist()


def _wavefronts(words: Sequence[int], source: Sequence[int]) -> Iterator[list[int]]:
    """Yields, for e = 0, 1, 2, ... edits, the furthest offset in `words` reachable on each diagonal from -e to e."""
    length, source_length = len(words), len(source)
    offsets = [0]
    for edits in count():
        wavefront = []
        for diagonal, pos in enumerate(offsets, -edits):
            end = (
                length
                if length < source_length - diagonal
                else source_length - diagonal
            )
            while pos < end and words[pos] == source[pos + diagonal]:
                pos += 1
            wavefront.append(pos if pos < end else end)
        yield wavefront
        advanced = [pos + 1 for pos in wavefront]
        # Take the best of skipping a source word, substituting a word and skipping a text word.
        offsets = map(max, [0, 0, *wavefront], [0, *advanced, 0], [*advanced, 0, 0])
