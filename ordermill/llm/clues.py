"""Splits a seed's occurrences into small candidate groups, so that any two that can extend to a passage share a group.

An alignment can only extend past an exact match through another run of matching words. The first
words of that run form a context key (the `clue` column). Each occurrence sends all its candidate keys
to shards, along with a fingerprint of the surrounding words, and keeps only the keys on which it could
align with another occurrence. Shuffle size is linear in the number of occurrences, not quadratic.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.blocks import get_word_positions, hash_integers, words_per_task
from ordermill.llm.chaining import (
    END_WORDS,
    MARGIN_WORDS,
    MIN_INFORMATIVE_WORDS,
    min_matches_for_edits,
)
from ordermill.llm.excerpts import Texts
from ordermill.llm.parcels import MESSAGE_SCHEMA, address, unpack_each

_CONTEXT_KEY_SCHEMA = pa.schema(
    {"row": pa.int64(), "start": pa.int32(), "clue": pa.int64()}
)
# A key's fingerprint packs a few bits of each nearby word, both towards the seed (inner) and away from it (outer).
_WORD_BITS = 5
_INNER_WORDS = 7
_OUTER_WORDS = MIN_INFORMATIVE_WORDS - END_WORDS
_CONTEXT_KEY_BITS = 32
# Replaces the preceding word for a key that is adjacent to the seed. Can't collide with a word hash.
_BOUNDARY_SENTINEL = 1 << 32
_PAIR_BATCH_SIZE = 1 << 15


def find_shared_context_keys(
    places: DataFrame, seed_words: int, direction: int
) -> DataFrame:
    """Returns the `row` and `start` of seed occurrences with each context key (`clue`) that they share.

    Keys come from the words after the seed, or before it if `direction` is -1.
    """
    shards = max(
        1,
        math.ceil(places.count() * MARGIN_WORDS / words_per_task(places.sparkSession)),
    )
    route_batch = partial(
        _route_context_keys, min(END_WORDS, seed_words), direction, shards
    )
    messages = places.mapInArrow(
        partial(map, route_batch), from_arrow_schema(MESSAGE_SCHEMA)
    )
    return messages.groupBy("shard").applyInArrow(
        lambda shard: _find_shared_keys_in_shard(shard, seed_words),
        from_arrow_schema(_CONTEXT_KEY_SCHEMA),
    )


def _route_context_keys(
    run: int, direction: int, shards: int, places: pa.RecordBatch
) -> pa.RecordBatch:
    rows, ranks, seeds, starts, lengths, is_open = (
        places[name].to_numpy(zero_copy_only=False).astype(np.int64)
        for name in ("row", "rank", "seed", "start", "length", "is_open")
    )
    texts = Texts.of(places["excerpt"])
    left_margins = np.minimum(starts, MARGIN_WORDS)
    lengths = np.minimum(lengths, np.diff(texts.bounds) - left_margins)
    counts = np.maximum(
        (
            np.diff(texts.bounds) - left_margins - lengths
            if direction > 0
            else left_margins
        )
        - run
        + 1,
        0,
    )
    width = _INNER_WORDS + MARGIN_WORDS + run + _OUTER_WORDS
    window_starts = (
        left_margins + lengths - _INNER_WORDS
        if direction > 0
        else left_margins + _INNER_WORDS - width
    )
    words = texts.windows(np.arange(len(places)), window_starts, width, padding=0)[
        :, ::direction
    ]
    is_valid = np.arange(MARGIN_WORDS) < counts[:, None]
    bits = (words & (1 << _WORD_BITS) - 1).astype(np.uint8)

    def slice_at(matrix: np.ndarray, offset: int) -> np.ndarray:
        return matrix[:, _INNER_WORDS + offset :][:, :MARGIN_WORDS]

    keys, fingerprints, prev_words = (
        seeds[:, None] + direction,
        np.zeros(is_valid.shape, np.int64),
        slice_at(words, -1).copy(),
    )
    for offset in range(run):
        keys = hash_integers(keys + slice_at(words, offset))
    for offset in (*range(-_INNER_WORDS, 0), *reversed(range(run, run + _OUTER_WORDS))):
        fingerprints <<= _WORD_BITS
        fingerprints |= slice_at(bits, offset)
    prev_words[:, 0] = _BOUNDARY_SENTINEL
    keys = keys[is_valid]
    shard_ids = (keys >> _CONTEXT_KEY_BITS) % shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    columns = (
        column[order]
        for column in (
            keys & (1 << _CONTEXT_KEY_BITS) - 1,
            prev_words[is_valid],
            fingerprints[is_valid],
        )
    )
    occurrence_ids = np.repeat(np.arange(len(places)), counts)[order]
    return address(
        0,
        shard_ids[order],
        *columns,
        *(column[occurrence_ids] for column in (rows, ranks, 2 * starts + is_open))
    )


def _find_shared_keys_in_shard(messages: pa.Table, seed_words: int) -> pa.Table:
    """Returns the shard's context keys that an `is_open` occurrence shares with one in an earlier document."""
    entries = np.concatenate(list(unpack_each(messages)), axis=1)
    order = np.argsort(entries[0])
    is_duplicate = np.diff(entries[0, order], prepend=-1) == 0
    entries = entries[:, order[is_duplicate | np.roll(is_duplicate, -1)]]
    keys, prev_words, fingerprints, rows, ranks, packed_starts = entries[
        :, np.lexsort((entries[1], entries[0]))
    ]
    is_open = packed_starts % 2 == 1
    is_shared = np.zeros(len(keys), bool)
    for left, right in _pairs(keys, prev_words, is_shared):
        is_candidate = (is_open[left] & (ranks[left] >= ranks[right])) | (
            is_open[right] & (ranks[right] >= ranks[left])
        )
        is_candidate &= rows[left] != rows[right]
        left = left[is_candidate]
        right = right[is_candidate]
        is_shared[
            left[_may_align(fingerprints[left], fingerprints[right], seed_words)]
        ] = True
    shared_keys = pa.table(
        [rows[is_shared], packed_starts[is_shared] // 2, keys[is_shared]],
        schema=_CONTEXT_KEY_SCHEMA,
    )
    # Deduplicate, since repetitive text produces the same key many times for one occurrence.
    return shared_keys.group_by(_CONTEXT_KEY_SCHEMA.names, use_threads=False).aggregate(
        []
    )


def _pairs(
    keys: np.ndarray, prev_words: np.ndarray, is_done: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs each sorted entry with the others that have the same key, until the caller marks it in `is_done`.

    Entries with the same preceding word aren't paired, since an earlier key already covers their run.
    """

    def get_group_bounds(is_first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.append(np.flatnonzero(is_first), len(is_first))
        group_ids = np.cumsum(is_first)
        return bounds[group_ids - 1], bounds[group_ids]

    is_new_key = np.diff(keys, prepend=-1) != 0
    (starts, ends), (subgroup_starts, subgroup_ends) = get_group_bounds(
        is_new_key
    ), get_group_bounds(is_new_key | (np.diff(prev_words, prepend=-1) != 0))
    group_sizes = ends - starts
    num_candidates = group_sizes - (subgroup_ends - subgroup_starts)
    pending = np.flatnonzero(num_candidates)
    num_checked = 0
    while len(pending):
        step = min(num_checked + 1, _PAIR_BATCH_SIZE)
        for batch in np.array_split(
            pending, math.ceil(len(pending) * step / _PAIR_BATCH_SIZE)
        ):
            indices, offsets = get_word_positions(
                np.minimum(num_candidates[batch] - num_checked, step)
            )
            left = batch[indices]
            right = subgroup_ends[left] + num_checked + offsets
            yield left, np.where(right < ends[left], right, right - group_sizes[left])
        num_checked += step
        pending = pending[(num_candidates[pending] > num_checked) & ~is_done[pending]]


def _may_align(left: np.ndarray, right: np.ndarray, seed_words: int) -> np.ndarray:
    """Returns the indices of fingerprint pairs whose matching run could be an anchor or the end of an extension.

    When scanning backwards from the end of an extension, the matches so far always offset the next edit's penalty.
    """
    run_lengths = min(END_WORDS, seed_words) + _common_prefix_lengths(
        left, right, _OUTER_WORDS
    )
    left, right = (side >> _OUTER_WORDS * _WORD_BITS for side in (left, right))
    pairs = np.arange(len(left))
    wavefront = _common_prefix_lengths(left, right, _INNER_WORDS)[None]
    for edits in range(1, END_WORDS + 1):
        diagonals = np.arange(-edits, edits + 1)[:, None]
        offsets = np.zeros((len(diagonals), len(pairs)), np.int64)
        for index, advanced in enumerate((wavefront + 1, wavefront + 1, wavefront)):
            target = offsets[index : index + len(wavefront)]
            np.maximum(target, advanced, out=target)
        remaining = np.maximum(_INNER_WORDS - offsets - np.maximum(diagonals, 0), 0)
        suffixes = (
            left[pairs] >> offsets * _WORD_BITS,
            right[pairs] >> (offsets + diagonals) * _WORD_BITS,
        )
        wavefront = offsets + _common_prefix_lengths(*suffixes, remaining)
        num_matches = (
            run_lengths[pairs] + ((2 * wavefront + diagonals).max(axis=0) - edits) // 2
        )
        is_viable = num_matches >= min(
            min_matches_for_edits(edits + 1), MIN_INFORMATIVE_WORDS, seed_words
        )
        pairs = pairs[is_viable]
        wavefront = wavefront[:, is_viable]
    return pairs


def _common_prefix_lengths(
    left: np.ndarray, right: np.ndarray, num_words: np.ndarray | int
) -> np.ndarray:
    """Returns the common prefix length, in words, of each pair of fingerprints.

    If all `num_words` available words match, returns a length large enough to pass any threshold.
    """
    diff_bits = (left ^ right) | 1 << num_words * _WORD_BITS
    prefix_lengths = (np.frexp(diff_bits & -diff_bits)[1] - 1) // _WORD_BITS
    return np.where(
        prefix_lengths == num_words, 2 * MIN_INFORMATIVE_WORDS, prefix_lengths
    )
