"""Search a tile for earlier occurrences of a seed that extend to a shared passage.

Most documents containing a common line share little else. Two vectorized filters with no false negatives
prune those candidates, so only a few pairs need to be aligned individually.
"""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ordermill.llm.blocks import rolling_hashes
from ordermill.llm.chaining import (
    END_WORDS,
    MARGIN_WORDS,
    Anchor,
    align,
    select_best_chains,
    max_drift,
    check_extendable,
    merge_seeds,
)
from ordermill.llm.excerpts import Texts

MATCH_SCHEMA = pa.schema(
    dict.fromkeys(("row", "source_row"), pa.int64())
    | dict.fromkeys(Anchor._fields, pa.int32())
)

_PAIR_BATCH_SIZE = 4096
_SET_BITS = 64


class _Excerpts(NamedTuple):
    """Occurrences of one seed, each with its surrounding words. The seed starts at column `MARGIN_WORDS`."""

    ranks: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    previous: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, tile: pa.Table, asks: bool) -> "_Excerpts":
        """Extract the query side (if `asks`) or the source side of a tile that is sorted by document.

        Each side uses a different padding value, so padding never matches.
        """
        rows, starts, previous = (
            tile[name].to_numpy() for name in ("row", "start", "previous")
        )
        ranks = np.cumsum(np.diff(rows, prepend=-1) != 0)
        indices = np.flatnonzero(tile["asks"].to_numpy() == asks)
        width = 2 * MARGIN_WORDS + tile["length"][0].as_py()
        window_starts = np.minimum(starts[indices] - MARGIN_WORDS, 0)
        words = Texts.of(tile["excerpt"]).windows(
            indices, window_starts, width, padding=-1 - asks
        )
        return cls(
            ranks[indices], rows[indices], starts[indices], previous[indices], words
        )


def match_earliest_sources(tile: pa.Table, min_words: int) -> pa.Table:
    """Return `MATCH_SCHEMA` anchors linking each query (`asks`) to the earliest source it shares a passage with."""
    tile = tile.sort_by([(name, "ascending") for name in ("doc_id", "row", "start")])
    seed_words = tile["length"][0].as_py()
    queries = _Excerpts.of(tile, asks=True)
    sources = _Excerpts.of(tile, asks=False)
    covered_ends = np.zeros(len(queries.rows), np.int64)
    matches = []
    for query_ids, source_ids in _find_candidate_pairs(
        queries, sources, seed_words, min_words
    ):
        query_words = queries.words[query_ids]
        source_words = sources.words[source_ids]
        exact_lengths, extendable = check_extendable(
            query_words[:, MARGIN_WORDS:], source_words[:, MARGIN_WORDS:], seed_words
        )
        extendable |= check_extendable(
            query_words[:, MARGIN_WORDS::-1],
            source_words[:, MARGIN_WORDS::-1],
            seed_words,
        )[1]
        for query, source, length in zip(
            *(
                column[extendable].tolist()
                for column in (query_ids, source_ids, exact_lengths)
            ),
            strict=True,
        ):
            if MARGIN_WORDS + length <= covered_ends[query]:
                continue
            if result := _find_chain_through_seed(
                queries.words[query], sources.words[source], seed_words, min_words
            ):
                chain, covered_ends[query] = result
                offset, source_offset = (
                    queries.starts[query] - MARGIN_WORDS,
                    sources.starts[source] - MARGIN_WORDS,
                )
                pair = queries.rows[query], sources.rows[source]
                matches += [
                    (
                        *pair,
                        offset + anchor.start,
                        source_offset + anchor.source_start,
                        anchor.length,
                    )
                    for anchor in chain
                ]
    return (
        pa.table(list(zip(*matches, strict=True)), schema=MATCH_SCHEMA)
        if matches
        else MATCH_SCHEMA.empty_table()
    )


def _find_candidate_pairs(
    queries: _Excerpts, sources: _Excerpts, seed_words: int, min_words: int
) -> Iterator[np.ndarray]:
    """Yield pairs of queries and earlier sources that share short n-grams far enough apart to be a passage's ends.

    Each batch has two rows: query indices and source indices. Occurrences preceded by the same seed
    are skipped, because they are paired through that seed instead.
    """
    eligible = (sources.ranks < queries.ranks[:, None]) & (
        sources.previous != queries.previous[:, None]
    )
    if len(active_queries := np.flatnonzero(eligible.any(axis=1))):
        shares_ngram = _share_distant_runs(
            queries.words[active_queries], sources.words, seed_words, min_words
        )
        query_ids, source_ids = np.nonzero(eligible[active_queries] & shares_ngram)
        pairs = np.stack([active_queries[query_ids], source_ids])
        yield from (
            pairs[:, start : start + _PAIR_BATCH_SIZE]
            for start in range(0, len(query_ids), _PAIR_BATCH_SIZE)
        )


def _share_distant_runs(
    queries: np.ndarray, sources: np.ndarray, seed_words: int, min_words: int
) -> np.ndarray:
    """Return a boolean matrix of which rows of `queries` and `sources` share a short n-gram in alignable columns.

    No window shorter than `min_words` contains both ends of a passage, so each query can skip its most frequent one.
    Similar texts share hundreds of n-grams, so each (n-gram, column) key is looked up once, giving a bitset of sources.
    """
    num_sources, width = sources.shape
    n = min(END_WORDS, seed_words)
    positions = np.flatnonzero(sources.ravel() >= 0)
    hashes = np.concatenate(
        [
            rolling_hashes(queries.ravel(), n),
            rolling_hashes(sources.ravel(), n)[positions],
        ]
    )
    query_ngrams, source_ngrams = np.split(
        np.unique(hashes, return_inverse=True)[1], [queries.size]
    )

    counts = np.bincount(source_ngrams, minlength=len(hashes))[query_ngrams].reshape(
        -1, width
    )
    window = min(min_words - n, width)
    totals = np.cumsum(np.insert(counts, 0, 0, axis=1), axis=1)
    skip_offsets = (
        np.arange(width)
        - np.argmax(totals[:, window:] - totals[:, : width + 1 - window], axis=1)[
            :, None
        ]
    )
    probes = np.flatnonzero(
        (counts > 0) & ((skip_offsets < 0) | (skip_offsets >= window))
    )

    source_keys, source_key_ids = np.unique(
        source_ngrams * width + positions % width, return_inverse=True
    )
    probe_keys, probe_key_ids = np.unique(
        query_ngrams[probes] * width + probes % width, return_inverse=True
    )
    ranges = np.searchsorted(
        source_keys,
        probe_keys[:, None] + _alignable_shifts(width, seed_words)[probe_keys % width],
    )
    query_ids, query_offsets = np.unique(probes // width, return_index=True)
    groups, bits = np.divmod(positions // width, _SET_BITS)
    match_bits = np.zeros((len(queries), groups[-1] + 1), "<i8")
    for group, (start, stop) in enumerate(
        pairwise(np.searchsorted(groups, np.arange(groups[-1] + 2)))
    ):
        bitsets = np.zeros(len(source_keys) + 1, np.int64)
        np.bitwise_or.at(bitsets, source_key_ids[start:stop], 1 << bits[start:stop])
        probe_hits = np.where(
            ranges[:, 0] < ranges[:, 1],
            np.bitwise_or.reduceat(bitsets, ranges.ravel())[::2],
            0,
        )
        match_bits[query_ids, group] = np.bitwise_or.reduceat(
            probe_hits[probe_key_ids], query_offsets
        )
    return np.unpackbits(
        match_bits.view(np.uint8), axis=1, count=num_sources, bitorder="little"
    ).view(bool)


@cache
def _alignable_shifts(width: int, seed_words: int) -> np.ndarray:
    """Return, for each excerpt column, the range of columns it can align with, as relative offsets."""
    columns = np.arange(width)
    distances = np.maximum(
        columns + min(END_WORDS, seed_words) - MARGIN_WORDS,
        width - MARGIN_WORDS - columns,
    )
    alignable = (columns[:, None] < MARGIN_WORDS) == (columns < MARGIN_WORDS)
    alignable &= abs(columns[:, None] - columns) <= max_drift(
        np.minimum(distances[:, None], distances), seed_words
    )
    return (
        np.stack(
            [alignable.argmax(axis=1), width - alignable[:, ::-1].argmax(axis=1)],
            axis=1,
        )
        - columns[:, None]
    )


def _find_chain_through_seed(
    query: np.ndarray, source: np.ndarray, seed_words: int, min_words: int
) -> tuple[list[Anchor], int] | None:
    """Return the anchor chain and end position of a shared passage containing the seed, or None if there is none."""
    query_hashes, source_hashes = (
        rolling_hashes(side, seed_words)[: len(side) - seed_words + 1]
        for side in (query, source)
    )
    starts, source_starts = np.divmod(
        np.flatnonzero(query_hashes[:, None] == source_hashes), len(source_hashes)
    )
    anchors = merge_seeds(starts, source_starts, np.full(len(starts), seed_words))
    seed = next(
        anchor
        for anchor in anchors
        if anchor.start == anchor.source_start
        and anchor.start <= MARGIN_WORDS < anchor.end
    )
    before = [
        anchor
        for anchor in anchors
        if anchor.end <= seed.start and anchor.source_end <= seed.start
    ]
    after = [
        anchor
        for anchor in anchors
        if anchor.start >= seed.end and anchor.source_start >= seed.end
    ]
    chains = [
        chain
        for chain in select_best_chains([*before, seed, *after], min_words)
        if seed in chain and len(chain) > 1
    ]
    for chain in (*chains, [seed]):
        for passage in align(chain, query.tolist(), source.tolist()):
            if (
                passage.start <= MARGIN_WORDS < passage.end
                and passage.length >= min_words
            ):
                return chain, passage.end
    return None
