"""Per-shard n-gram tables of a Katz model, with the counting, smoothing and scoring that use them.

A shard has one `NgramLevel` per order, starting at 2. Contexts form a trie that reads backwards from the
predicted word. A context's key packs the index of its parent with one more word ID, and an
n-gram's key packs the index of its context with the ID of the predicted word.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from ordermill.llm.key_tables import find
from ordermill.llm.parcels import pack, unpack
from ordermill.llm.vocabulary import Ranking

ORIGINAL, COPY = -1, -2

_WORD_BITS = 35
_WORD_MASK = (1 << _WORD_BITS) - 1


class NgramLevel(NamedTuple):
    """Sorted `contexts` with their `denominators` and log10 `backoffs`, and sorted `grams` with their `counts`.

    A replicated n-gram has `is_copy` set in all but one of its shards. Copies are excluded from sums.
    """

    contexts: np.ndarray
    denominators: np.ndarray
    backoffs: np.ndarray
    grams: np.ndarray
    counts: np.ndarray
    is_copy: np.ndarray


class Smoothing:
    """The Good-Turing discounts of all orders, and the unigram distribution used as the final backoff.

    `spectra` holds the counts of counts for each order from 2 up: how many n-grams occur once, twice and so
    on. Counts at or above the last of these frequencies aren't discounted. The mass discounted from unigrams is
    shared among `n_unseen` unknown words, whose number is Chao's estimate from the words seen once and twice.
    """

    def __init__(self, ranking: Ranking, spectra: np.ndarray):
        self.ranking = ranking
        self.spectra = spectra
        unigram_spectrum = [
            ranking.words_seen(freq) for freq in range(1, spectra.shape[1] + 1)
        ]
        self._ratios = [
            good_turing_discounts(np.array(spectrum, float))
            for spectrum in (unigram_spectrum, *spectra)
        ]
        discount_mass = np.diff(ranking.first_ids) @ (
            ranking.counts - self.discounted(1, ranking.counts)
        )
        self._reserve, self.unigram_denominator = reserve_and_denominator(
            ranking.n_tokens, discount_mass
        )
        self.n_unseen = max(
            1,
            unigram_spectrum[0]
            * (unigram_spectrum[0] - 1)
            // (2 * unigram_spectrum[1] + 2),
        )

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        ratios = self._ratios[order - 1]
        return counts * ratios[np.minimum(counts, len(ratios) - 1)]

    def unigram(self, words: np.ndarray) -> np.ndarray:
        mass = np.where(
            words > 0,
            self.discounted(1, self.ranking.count_of(words)),
            self._reserve / self.n_unseen,
        )
        return np.log10(mass / self.unigram_denominator)


def good_turing_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Return Katz discount ratios indexed by count, using 1 where an irregular spectrum gives no ratio in (0, 1]."""
    counts = np.arange(1, len(spectrum))
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_term = len(spectrum) * spectrum[-1] / spectrum[0]
        ratios = (
            (counts + 1) * spectrum[1:] / (counts * spectrum[:-1]) - cutoff_term
        ) / (1 - cutoff_term)
    return np.concatenate([[1], np.where((ratios > 0) & (ratios <= 1), ratios, 1), [1]])


def reserve_and_denominator(
    total: np.ndarray, discount_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the reserved mass and denominator. If nothing was discounted, add 1 to both to avoid zero probability."""
    return np.where(discount_mass > 0, discount_mass, 1), total + (discount_mass == 0)


def count_levels(
    history: Sequence[np.ndarray], words: np.ndarray, counts: np.ndarray
) -> list[NgramLevel]:
    """Aggregate `counts` by word and `history` (most recent first) for each order, leaving backoff weights unset.

    A history terminated by `ORIGINAL` or `COPY` overwrites the count of that shorter n-gram.
    """
    levels = []
    rows = np.arange(len(words))
    context_indices = np.zeros_like(words)
    for lagged_words, older_words in pairwise([*history, np.zeros_like(words)]):
        contexts, context_indices = np.unique(
            context_indices << _WORD_BITS | lagged_words[rows], return_inverse=True
        )
        ngrams, inverse = np.unique(
            context_indices << _WORD_BITS | words[rows], return_inverse=True
        )
        totals = np.bincount(inverse, counts[rows]).astype(np.int64)
        is_copy = np.zeros(len(ngrams), bool)
        is_terminal = older_words[rows] < 0
        totals[inverse[is_terminal]], is_copy[inverse[is_terminal]] = (
            counts[rows[is_terminal]],
            older_words[rows[is_terminal]] == COPY,
        )
        levels.append(
            NgramLevel(
                contexts,
                np.zeros_like(contexts),
                np.zeros(len(contexts)),
                ngrams,
                totals,
                is_copy,
            )
        )
        rows = rows[~is_terminal]
        context_indices = context_indices[~is_terminal]
    return levels


def count_distinct_rows(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return the sorted distinct rows of the word ID columns, with their counts as an extra column."""
    group_ids = columns[0]
    for column in columns[1:]:
        keys, group_ids = np.unique(
            group_ids << _WORD_BITS | column, return_inverse=True
        )
    representative_rows = np.empty(len(keys), np.int64)
    representative_rows[group_ids] = np.arange(len(group_ids))
    return [
        *(column[representative_rows] for column in columns),
        np.bincount(group_ids),
    ]


def context_masses(
    levels: Sequence[NgramLevel], smoothing: Smoothing
) -> Iterator[np.ndarray]:
    """For each level, yield three sums over the words seen after each context.

    These are the total count, the mass removed by discounting, and the discounted count one order lower.
    """
    for order, level in enumerate(levels, 2):
        context_indices, words = level.grams >> _WORD_BITS, level.grams & _WORD_MASK
        if order == 2:
            lower_counts = smoothing.ranking.count_of(words)
        else:
            lower_level = levels[order - 3]
            lower_counts = lower_level.counts[
                np.searchsorted(
                    lower_level.grams,
                    level.contexts[context_indices] & ~_WORD_MASK | words,
                )
            ]
        discount_mass = level.counts - smoothing.discounted(order, level.counts)
        terms = (
            level.counts,
            discount_mass,
            smoothing.discounted(order - 1, lower_counts),
        )
        yield np.stack(
            [np.bincount(context_indices, term * ~level.is_copy) for term in terms]
        )


def normalise_backoffs(
    levels: Sequence[NgramLevel], masses: Sequence[np.ndarray], smoothing: Smoothing
) -> Iterator[NgramLevel]:
    """Set each backoff weight so that the words not seen after a context share exactly its reserved mass."""
    denominators = np.array([smoothing.unigram_denominator])
    for level, (total, discount_mass, lower_seen_mass) in zip(
        levels, masses, strict=True
    ):
        lower_denominators = denominators[level.contexts >> _WORD_BITS]
        reserved_mass, denominators = reserve_and_denominator(
            total.astype(np.int64), discount_mass
        )
        backoffs = np.log10(
            reserved_mass
            / denominators
            * lower_denominators
            / (lower_denominators - lower_seen_mass)
        )
        yield level._replace(denominators=denominators, backoffs=backoffs)


def context_words(levels: Sequence[NgramLevel]) -> Iterator[np.ndarray]:
    """For each level, yield a matrix with the words of each context, most recent first."""
    words = np.zeros((1, 0), np.int64)
    for level in levels:
        words = np.column_stack(
            [words[level.contexts >> _WORD_BITS], level.contexts & _WORD_MASK]
        )
        yield words


def find_contexts(
    levels: Sequence[NgramLevel], history: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """For each level, return the index of each token's context, or -1 if it is missing."""
    context_indices = [np.zeros_like(history[0])]
    for level, lagged_words in zip(levels, history, strict=True):
        context_indices.append(
            find(level.contexts, context_indices[-1] << _WORD_BITS | lagged_words)
        )
    return context_indices[1:]


def log_probabilities(
    levels: Sequence[NgramLevel],
    contexts: Sequence[np.ndarray],
    words: np.ndarray,
    smoothing: Smoothing,
) -> np.ndarray:
    """Return log10 probabilities: the discounted estimate if seen, else the backoff-weighted lower-order estimate."""
    if not levels:
        return smoothing.unigram(words)
    level, context_indices = levels[-1], contexts[-1]
    ngram_indices = find(level.grams, context_indices << _WORD_BITS | words)
    seen = ngram_indices >= 0
    unseen = ngram_indices < 0
    scores = np.empty(len(words))
    discounted = smoothing.discounted(
        len(levels) + 1, level.counts[ngram_indices[seen]]
    )
    scores[seen] = np.log10(discounted / level.denominators[context_indices[seen]])
    lower_scores = log_probabilities(
        levels[:-1],
        [indices[unseen] for indices in contexts[:-1]],
        words[unseen],
        smoothing,
    )
    scores[unseen] = lower_scores
    has_backoff = unseen & (context_indices >= 0)
    scores[has_backoff] += level.backoffs[context_indices[has_backoff]]
    return scores


def pack_levels(levels: Iterable[NgramLevel]) -> list[bytes]:
    packed_levels = []
    for level in levels:
        packed_levels.append(
            pack(
                *_delta_encode(level.contexts),
                level.denominators,
                level.backoffs.view(np.int64)
            )
        )
        packed_levels.append(
            pack(*_delta_encode(level.grams), level.counts, level.is_copy)
        )
    return packed_levels


def unpack_levels(packed_levels: Sequence[bytes]) -> list[NgramLevel]:
    levels = []
    for contexts, ngrams in batched(map(unpack, packed_levels), 2):
        context_fields = (
            _delta_decode(*contexts[:2]),
            contexts[2].copy(),
            contexts[3].view(float).copy(),
        )
        levels.append(
            NgramLevel(
                *context_fields,
                _delta_decode(*ngrams[:2]),
                ngrams[2].copy(),
                ngrams[3] > 0
            )
        )
    return levels


def _delta_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Delta-encode sorted keys as parent index deltas and word ID deltas. Word deltas restart at each new parent."""
    parent_deltas = np.diff(keys >> _WORD_BITS, prepend=0)
    words = keys & _WORD_MASK
    return parent_deltas, np.where(parent_deltas, words, np.diff(words, prepend=0))


def _delta_decode(parent_deltas: np.ndarray, word_deltas: np.ndarray) -> np.ndarray:
    running_sums = word_deltas.cumsum()
    parent_offsets = np.maximum.accumulate(
        np.where(parent_deltas, running_sums - word_deltas, 0)
    )
    return parent_deltas.cumsum() << _WORD_BITS | (running_sums - parent_offsets)
