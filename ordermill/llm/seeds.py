"""Find repeated word n-grams (seeds) in a corpus, merging adjacent seeds that always co-occur.

A duplicated page produces about one seed per word, all pointing to the same matches. To avoid this
redundancy, adjacent seeds with equal counts are grouped into bundles. If a bundle is as frequent as
its seeds, they occur only in that bundle and it replaces them. Any other bundle is marked `loose`
and split back into individual seeds.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.blocks import (
    Block,
    to_list_array,
    get_word_positions,
    hash_integers,
    rolling_hashes,
    word_blocks,
    words_per_task,
)
from ordermill.llm.excerpts import WORD_TYPE, Texts, slice_words
from ordermill.llm.key_tables import ValueLookup, count_keys, look_up
from ordermill.llm.rows import row_hash
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, store_briefly
from ordermill.llm.words import lengths_to_offsets
from ordermill.operators.skew import salted_join

_LONGS = pa.list_(pa.int64())
_INTS = pa.list_(pa.int32())
# A `bundle` begins at `start` and holds `size` seeds, each occurring at most `count` times. `seed` is the first seed's hash.
_BUNDLE_FIELDS = {
    "bundle": _LONGS,
    "seed": _LONGS,
    "start": _INTS,
    "size": _INTS,
    "count": _LONGS,
}
_DOCUMENTS_SCHEMA = pa.schema(
    dict.fromkeys(("row", "doc_id", "row_hash"), pa.int64())
    | {"words": pa.binary()}
    | _BUNDLE_FIELDS
)
_SEEDS_SCHEMA = pa.schema(
    dict.fromkeys(("row", "doc_id"), pa.int64())
    | {
        "seed": _LONGS,
        "start": _INTS,
        "length": _INTS,
        "is_short": pa.list_(pa.bool_()),
    }
)


@dataclass(frozen=True)
class SeedConfig:
    """Match thresholds: a passage needs at least `min_words` words, with `seed_words` consecutive words unchanged."""

    min_words: int = 40
    seed_words: int = 8

    @property
    def shortest(self) -> int:
        """The minimum seed length in words."""
        return min(self.seed_words, self.min_words)


@contextmanager
def seeded_documents(
    docs: DataFrame, config: SeedConfig
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield two DataFrames for documents with repeated seeds: their `words` and their seeds (`_SEEDS_SCHEMA`)."""
    seeds_per_batch = words_per_task(docs.sparkSession)
    with (
        _bundled_documents(docs, config.shortest) as bundled_docs,
        ExitStack() as stack,
    ):
        bundles = bundled_docs.select(
            "row", "words", F.inline(F.arrays_zip(*_BUNDLE_FIELDS))
        ).where("size > 1")
        end = F.col("start") + F.col("size") + (config.shortest - 1)
        bundle_words = bundles.select(
            "bundle", "count", slice_words("words", F.col("start"), end).alias("words")
        )
        is_loose = (F.count("*") < F.max("count")).alias("is_loose")
        loose_bundles = (
            bundle_words.groupBy("bundle")
            .agg(is_loose, F.first("words").alias("words"))
            .where("is_loose")
        )
        with store_briefly(loose_bundles) as loose_bundles:
            occurrences = salted_join(
                bundles.select("row", "bundle", "start"),
                loose_bundles,
                ["bundle"],
                salt=["row"],
            )
            loose_by_row = occurrences.groupBy("row").agg(
                F.sort_array(F.collect_list(F.struct("start", "words"))).alias("loose")
            )
            annotated_docs = bundled_docs.drop(
                "row_hash", "words", "bundle", "count"
            ).join(loose_by_row, "row", "left")
            seeds = annotated_docs.mapInArrow(
                partial(_generate_seed_batches, config, seeds_per_batch),
                from_arrow_schema(_SEEDS_SCHEMA),
            )
            seeds = stack.enter_context(store_briefly(seeds))
        yield bundled_docs.drop(*_BUNDLE_FIELDS), seeds


@contextmanager
def _bundled_documents(docs: DataFrame, length: int) -> Iterator[DataFrame]:
    def get_ngram_hashes(block: Block) -> np.ndarray:
        return _hash_ngrams(block, length)[1]

    with ExitStack() as stack:
        with (
            word_blocks(docs, row_hash(docs)) as corpus,
            count_keys(
                corpus, get_ngram_hashes, key_bits=32, min_count=2
            ) as ngram_counts,
        ):
            bundled_docs = look_up(
                corpus,
                ngram_counts,
                get_ngram_hashes,
                partial(_build_document_bundles, length),
                _DOCUMENTS_SCHEMA,
            )
            materialized_docs = stack.enter_context(
                store_briefly(
                    bundled_docs, PACKED_WRITE_OPTIONS | {"compression": "zstd"}
                )
            )
        yield materialized_docs


def _hash_ngrams(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the block position and hash of every n-gram of `length` words that lies within one document."""
    remaining_words = np.repeat(
        lengths_to_offsets(block.lengths)[1:], block.lengths
    ) - np.arange(len(block.codes))
    positions = np.flatnonzero(remaining_words >= length)
    return positions, rolling_hashes(block.vocabulary[block.codes], length)[positions]


def _build_document_bundles(
    length: int, block: Block, lookup_counts: ValueLookup
) -> pa.Table:
    words = block.vocabulary.astype(WORD_TYPE)[block.codes]
    doc_offsets = lengths_to_offsets(block.lengths)
    positions, hashes = _hash_ngrams(block, length)
    counts = lookup_counts(hashes)
    positions, hashes, counts = (
        column[counts > 0] for column in (positions, hashes, counts)
    )
    doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
    first_indices = np.flatnonzero(
        (np.diff(positions + doc_indices, prepend=-2) != 1)
        | (np.diff(counts, prepend=0) != 0)
    )
    sizes = np.diff(first_indices, append=len(positions))
    bundle_hashes = np.add.reduceat(
        hash_integers(hashes + get_word_positions(sizes)[1]), first_indices
    )
    seeds = _seed_hashes(words, positions[first_indices], length)
    starts = positions[first_indices] - doc_offsets[doc_indices[first_indices]]
    matched_doc_indices, bundles_per_doc = np.unique(
        doc_indices[first_indices], return_counts=True
    )
    return pa.table(
        [
            block.first_row + matched_doc_indices,
            block.doc_ids.take(matched_doc_indices),
            block.tags.take(matched_doc_indices),
            [
                words[doc_offsets[index] : doc_offsets[index + 1]].tobytes()
                for index in matched_doc_indices
            ],
            *(
                to_list_array(column, bundles_per_doc)
                for column in (
                    bundle_hashes,
                    seeds,
                    starts,
                    sizes,
                    counts[first_indices],
                )
            ),
        ],
        schema=_DOCUMENTS_SCHEMA,
    )


def _seed_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(starts), length, np.int64)
    for offset in range(length):
        hashes = hash_integers(hashes + words[starts + offset])
    return hashes


def _generate_seed_batches(
    config: SeedConfig, seeds_per_batch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split batches by seed count before extracting seeds, since a few input bytes can expand to many seeds."""
    for batch in batches:
        seed_offsets = lengths_to_offsets(batch["size"].flatten().to_numpy())[
            lengths_to_offsets(batch["size"].value_lengths().to_numpy())
        ]
        split_indices = np.flatnonzero(
            np.diff(seed_offsets[:-1] // seeds_per_batch, prepend=-1)
        )
        yield from (
            _extract_seeds(config, batch[start:end])
            for start, end in pairwise([*split_indices.tolist(), len(batch)])
        )


def _extract_seeds(config: SeedConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build a `_SEEDS_SCHEMA` batch from documents annotated with the starts and words of their `loose` bundles.

    Seeds in any other bundle occur only there, so their offset within the bundle identifies them.

    Long seeds do not need to be counted separately. A long seed can repeat only if all of its short
    seeds repeat. It always co-occurs with the previous long seed, and is merged with it, if its first
    and last short seeds always co-occur with their predecessors.
    """

    def encode_positions(column_name: str, starts: pa.Array) -> np.ndarray:
        counts = batch[column_name].value_lengths().fill_null(0).to_numpy()
        return np.repeat(np.arange(len(batch)) << 32, counts) + starts.to_numpy()

    loose_bundles = batch["loose"].flatten()
    starts = encode_positions("start", batch["start"].flatten())
    sizes = batch["size"].flatten().to_numpy()
    is_loose = np.isin(starts, encode_positions("loose", loose_bundles.field("start")))
    bundle_indices, offsets = get_word_positions(sizes)
    positions = starts[bundle_indices] + offsets
    merges_with_previous = (offsets > 0) & ~is_loose[bundle_indices]
    short_hashes = batch["seed"].flatten().to_numpy()[bundle_indices] + offsets
    texts, (loose_indices, loose_offsets) = Texts.of(
        loose_bundles.field("words")
    ), get_word_positions(sizes[is_loose])
    short_hashes[is_loose[bundle_indices]] = _seed_hashes(
        texts.words, texts.bounds[loose_indices] + loose_offsets, config.shortest
    )
    seed_arrays = []
    for length in sorted({config.shortest, config.min_words}):
        extra_words = length - config.shortest
        valid_indices = np.flatnonzero(
            positions[extra_words:] - positions[: max(len(positions) - extra_words, 0)]
            == extra_words
        )
        run_starts = np.flatnonzero(
            ~(
                merges_with_previous[valid_indices]
                & merges_with_previous[valid_indices + extra_words]
            )
        )
        hashes = (
            rolling_hashes(hash_integers(short_hashes), extra_words + 1)
            if extra_words
            else short_hashes
        )[valid_indices[run_starts]]
        doc_indices, seed_starts = np.divmod(
            positions[valid_indices[run_starts]], 1 << 32
        )
        lengths = np.diff(run_starts, append=len(valid_indices)) + length - 1
        is_short = np.full(len(run_starts), not extra_words)
        seed_arrays.append(
            np.stack([doc_indices, hashes, seed_starts, lengths, is_short])
        )
    doc_indices, *columns = np.concatenate(seed_arrays, axis=1)
    sort_order = np.argsort(doc_indices, kind="stable")
    seeds_per_doc = np.bincount(doc_indices, minlength=len(batch))
    list_arrays = (
        to_list_array(column[sort_order], seeds_per_doc) for column in columns
    )
    return pa.record_batch([batch["row"], batch["doc_id"], *list_arrays], _SEEDS_SCHEMA)
