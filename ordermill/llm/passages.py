"""Find and remove passages duplicated across documents, either verbatim or with small edits.

1. Generate seeds from each document: all 8-word n-grams, which tolerate edits, and all passage-length
   n-grams, which can't be matched to a shorter quotation elsewhere.
2. Drop seeds that occur once in the corpus and merge adjacent seeds that always co-occur. Match each
   occurrence to the seed's first occurrence, so a passage in a million documents produces a million
   pairs rather than a trillion. These lookups are batched across similar documents.
3. Chain the matches for each document pair in order, with gap penalties, using a Fenwick tree.
4. Fetch the words around each chain from both documents and align them.
5. Compare seeds not yet covered by a passage against all earlier occurrences that share a context key,
   which every true passage match does. This runs in tiles of bounded size, and the resulting matches
   also go through steps 3 and 4.

Words are compared by hash after ASCII lowercasing. Positions are zero-based word offsets.
"""

import re
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.blocks import to_list_array
from ordermill.llm.chaining import (
    MARGIN_WORDS,
    Anchor,
    Passage,
    align,
    select_best_chains,
    check_extendable,
)
from ordermill.llm.clues import find_shared_context_keys
from ordermill.llm.excerpts import WORD_TYPE, Texts, slice_words
from ordermill.llm.expressions import SPACE, WORD
from ordermill.llm.holders import (
    INT64_MAX,
    Columns,
    SeedQuery,
    SeedBlocks,
    least_in_order,
    least_of_each,
)
from ordermill.llm.key_tables import ValueLookup
from ordermill.llm.partners import MATCH_SCHEMA, match_earliest_sources
from ordermill.llm.rows import (
    PASSTHROUGH_COLUMN,
    id_sort_key,
    add_row_key,
    row_key,
    unpack_passthrough,
)
from ordermill.llm.seeds import SeedConfig, seeded_documents
from ordermill.llm.storage import store, store_briefly
from ordermill.llm.words import lengths_to_offsets
from ordermill.operators.skew import salted_join
from ordermill.session import estimate_num_partitions

# Anchor offsets are relative to the start of the excerpts (`low` to `high`) fetched for the chain.
_CHAIN_SCHEMA = pa.schema(
    dict.fromkeys(
        ("row", "source_row", "low", "high", "source_low", "source_high"), pa.int64()
    )
    | {"anchors": pa.list_(pa.list_(pa.int32()))}
)
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys(
        ("row", "doc_id", "row_hash", "source_doc_id", *Passage._fields), pa.int64()
    )
)
# `is_open`: the seed has a word no passage covers yet. `leads`: it is open and doesn't follow an open seed.
_OCCURRENCE_SCHEMA = pa.schema(
    dict.fromkeys(("row", "doc_id", "rank"), pa.int64())
    | {"is_tied": pa.bool_(), "seed": pa.int64(), "previous": pa.int64()}
    | {
        "start": pa.int32(),
        "length": pa.int32(),
        "is_open": pa.bool_(),
        "leads": pa.bool_(),
    }
)
# Sentinels for `previous`, never valid hashes: no preceding seed, or pair regardless of the preceding seed.
_NO_SEED, _ANY_SEED = -1, -2
_TILE_PLACES = 2048
_OCCURRENCES_PER_POOL = 256


def find_passages(docs: DataFrame, config: SeedConfig = SeedConfig()) -> DataFrame:
    """Return one row per passage that a document shares with an earlier source document.

    Output columns are `doc_id`, `row_hash`, `start`, `end` (exclusive), `source_doc_id`, `source_start`,
    `source_end` and `edits`, the edit count between the two spans. A seed is guaranteed for verbatim
    duplicates of `min_words` words and for edited ones that retain `seed_words` consecutive words.
    Passages nested in another passage of the same document are excluded, as are repeats within a document.

    Documents are ordered by `doc_id`, nulls last. Among tied rows, including duplicates, one is treated
    as the earlier. Null, empty and short texts produce no passages.
    """
    with seeded_documents(docs, config) as (documents, seeds):
        blocks = SeedBlocks.of(seeds)
        first_pass = store(
            _align_to_passages(
                _chain_to_earliest_sources(blocks, config), documents, config
            )
        )
        aligned = first_pass.union(
            _align_to_passages(
                _chain_uncovered_seeds(documents, blocks, first_pass, config),
                documents,
                config,
            )
        )
        window = Window.partitionBy("row").orderBy(
            "start", F.desc("end"), "edits", "source_doc_id", "source_start"
        )
        max_prior_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        outermost = aligned.withColumn("reach", max_prior_end).where(
            F.col("end") > F.coalesce("reach", F.lit(0))
        )
        return store(
            outermost.select(
                "doc_id",
                "row_hash",
                "start",
                "end",
                "source_doc_id",
                *Passage._fields[2:],
            )
        )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows of `docs` with the words in `passages` and their trailing whitespace removed.

    Other texts, including nulls, and all other columns are unchanged. Fully identical rows all lose
    the words they share, so drop exact duplicates first.
    """
    spans = passages.groupBy(row_key()).agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    docs_with_spans = add_row_key(docs).join(spans, "key", "left")
    cleaned_text = F.arrow_udf(_remove_word_spans, "string")(
        F.col(PASSTHROUGH_COLUMN)["text"], "spans"
    )
    return unpack_passthrough(
        docs_with_spans.select(
            F.col(PASSTHROUGH_COLUMN)
            .withField("text", cleaned_text)
            .alias(PASSTHROUGH_COLUMN)
        )
    )


def _chain_to_earliest_sources(blocks: SeedBlocks, config: SeedConfig) -> DataFrame:
    def extract_occurrences(block: pa.RecordBatch) -> Columns:
        sort_keys = (
            block["doc_id"].is_null(),
            block["doc_id"].fill_null(0),
            block["row"],
        )
        seeds, starts = (block[name].flatten().to_numpy() for name in ("seed", "start"))
        parent_indices = block["seed"].value_parent_indices().to_numpy()
        return (
            seeds,
            *(
                column.to_numpy(zero_copy_only=False)[parent_indices]
                for column in sort_keys
            ),
            starts,
        )

    def build_block_chains(
        block: pa.RecordBatch, lookup_earliest: ValueLookup
    ) -> pa.RecordBatch:
        seeds, *_, rows, starts = extract_occurrences(block)
        source_rows, source_starts = lookup_earliest(seeds)
        matches = np.stack(
            [
                rows,
                source_rows,
                starts,
                source_starts,
                block["length"].flatten().to_numpy(),
            ]
        )
        return _build_chain_batch(
            np.compress(rows != source_rows, matches, axis=1), config.min_words
        )

    earliest_query = SeedQuery(
        extract_occurrences, least_in_order, answer=lambda occurrence: occurrence[-2:]
    )
    return store(
        blocks._replace(rows=blocks.rows.drop("is_short")).ask(
            earliest_query, build_block_chains, _CHAIN_SCHEMA
        )
    )


def _chain_uncovered_seeds(
    documents: DataFrame, blocks: SeedBlocks, passages: DataFrame, config: SeedConfig
) -> DataFrame:
    """Build chains for seeds not covered by `passages` in any document after their first.

    A seed is skipped if all its occurrences follow the same seed, since that seed yields the same pairs.
    """
    spans = passages.groupBy("row").agg(
        F.collect_set(F.array("start", "end")).alias("spans")
    )
    ids = documents.select(
        "row",
        "doc_id",
        F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)).alias("rank"),
    )
    ties = ids.groupBy("rank").agg((F.count("*") > 1).alias("is_tied"))
    doc_metadata = salted_join(ids, ties, ["rank"], salt=["row"]).join(
        spans, "row", "left"
    )
    enriched_blocks = blocks._replace(
        rows=blocks.rows.drop("doc_id").join(doc_metadata, "row")
    )
    with ExitStack() as stack:
        with store_briefly(
            _find_candidate_occurrences(enriched_blocks, config.shortest)
        ) as candidates:
            excerpts = _with_excerpts(
                candidates.drop("is_tied"), documents, config.shortest
            )
            excerpts = stack.enter_context(
                store_briefly(excerpts, {"compression": "zstd"})
            )
        context_key_dfs = [
            stack.enter_context(
                store_briefly(
                    find_shared_context_keys(excerpts, config.shortest, direction)
                )
            )
            for direction in (-1, 1)
        ]
        pools = _assign_pools(reduce(DataFrame.union, context_key_dfs), excerpts)
        # Force a sort-merge join: duplicate excerpts compress so well that Spark might try to broadcast them.
        pooled = excerpts.drop("rank").hint("merge").join(pools, ["row", "start"])
        tiles = _group_into_tiles(
            stack.enter_context(store_briefly(pooled)), config.shortest
        )
        matches = tiles.applyInArrow(
            lambda tile: match_earliest_sources(tile, config.min_words),
            from_arrow_schema(MATCH_SCHEMA),
        )
        return _build_chains(matches, config)


def _find_candidate_occurrences(blocks: SeedBlocks, seed_length: int) -> DataFrame:
    """Return all occurrences of seeds with `leads` set in a later document, or `is_open` there and varying predecessors."""

    # Maximums are computed as the minimum of the bitwise complements.
    def extract_seed_stats(block: pa.RecordBatch) -> Columns:
        occurrences = _extract_seed_occurrences(seed_length, block).select(
            ["seed", "rank", "previous", "is_tied", "leads", "is_open"]
        )
        seeds, ranks, previous, is_tied, leads, is_open = map(
            np.asarray, occurrences.columns
        )
        inverted_ranks = (
            np.where(mask, ~ranks, INT64_MAX) for mask in (leads, is_open)
        )
        return (
            seeds,
            ranks,
            previous,
            ~previous,
            *inverted_ranks,
            ~(leads & is_tied),
            ~(is_open & is_tied),
        )

    def is_candidate(minimums: np.ndarray) -> np.ndarray:
        min_rank, min_previous, max_previous, max_ranks, untied = (
            *minimums[:2],
            ~minimums[2],
            ~minimums[3:5],
            minimums[5:],
        )
        leads_later, is_open_later = (max_ranks > min_rank) | (untied == 0)
        return (leads_later | ((min_previous != max_previous) & is_open_later))[None]

    def filter_candidates(
        block: pa.RecordBatch, lookup_flags: ValueLookup
    ) -> pa.RecordBatch:
        occurrences = _extract_seed_occurrences(seed_length, block)
        return occurrences.filter(lookup_flags(occurrences["seed"].to_numpy())[0] == 1)

    return blocks.ask(
        SeedQuery(extract_seed_stats, least_of_each, is_candidate),
        filter_candidates,
        _OCCURRENCE_SCHEMA,
    )


def _extract_seed_occurrences(
    seed_length: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Extract short-seed occurrences, keeping only the first and last in a periodic run such as "la la la"."""
    parent_indices = batch["seed"].value_parent_indices().to_numpy()
    seeds, starts, lengths = (
        batch[name].flatten().to_numpy() for name in ("seed", "start", "length")
    )
    is_short = batch["is_short"].flatten().to_numpy(zero_copy_only=False)
    parent_indices, seeds, starts, lengths = (
        column[is_short] for column in (parent_indices, seeds, starts, lengths)
    )
    positions = (parent_indices << 32) + starts
    has_prev_repeat, has_next_repeat = np.zeros((2, len(positions)), bool)
    for period in range(1, seed_length + 1):
        is_repeat = (seeds[period:] == seeds[:-period]) & (
            positions[period:] - positions[:-period] <= seed_length
        )
        has_prev_repeat[period:] |= is_repeat
        has_next_repeat[:-period] |= is_repeat
    keep_mask = ~(has_prev_repeat & has_next_repeat)
    parent_indices, seeds, starts, lengths, positions = (
        column[keep_mask]
        for column in (parent_indices, seeds, starts, lengths, positions)
    )

    spans = batch["spans"].flatten().flatten().to_numpy().reshape(-1, 2)
    span_starts, span_ends = np.sort(
        spans.T + (batch["spans"].value_parent_indices().to_numpy() << 32)
    )
    # A seed is covered if it ends before the next gap between passages.
    gap_starts = np.append(-1, span_ends)
    gap_ends = np.append(span_starts, np.iinfo(np.int64).max)
    is_gap = gap_starts < gap_ends
    is_open = (
        gap_starts[is_gap][np.searchsorted(gap_ends[is_gap], positions, side="right")]
        < positions + lengths
    )

    has_predecessor = positions == np.roll(positions + lengths - seed_length + 1, 1)
    previous = np.where(has_predecessor, np.roll(seeds, 1), _NO_SEED)
    leads = is_open & ~(has_predecessor & np.roll(is_open, 1))
    ids = (
        batch[name].take(parent_indices)
        for name in ("row", "doc_id", "rank", "is_tied")
    )
    return pa.record_batch(
        [*ids, seeds, previous, starts, lengths, is_open, leads], _OCCURRENCE_SCHEMA
    )


def _with_excerpts(
    occurrences: DataFrame, documents: DataFrame, seed_length: int
) -> DataFrame:
    by_row = occurrences.groupBy("row").agg(
        F.collect_list(F.struct(*occurrences.drop("row").columns)).alias("places")
    )

    def with_excerpt(occurrence: Column) -> Column:
        low = F.greatest(occurrence["start"] - MARGIN_WORDS, F.lit(0))
        high = occurrence["start"] + seed_length + MARGIN_WORDS
        return occurrence.withField("excerpt", slice_words("words", low, high))

    with_words = by_row.join(documents.select("row", "words"), "row")
    return with_words.select("row", F.inline(F.transform("places", with_excerpt)))


def _assign_pools(context_keys: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Bucket each occurrence into a `pool` per context key. Most keys are too rare to justify their own tile."""
    context_keys = store(
        context_keys.distinct().join(
            occurrences.select("row", "start", "seed"), ["row", "start"]
        )
    )
    pool_counts = store(
        context_keys.groupBy("seed").agg(
            F.ceil(F.count("*") / _OCCURRENCES_PER_POOL).alias("pools")
        )
    )
    with_pool_counts = salted_join(context_keys, pool_counts, ["seed"], salt=["row"])
    return with_pool_counts.select(
        "row", "start", F.pmod("clue", "pools").alias("pool")
    ).distinct()


def _group_into_tiles(occurrences: DataFrame, seed_length: int) -> GroupedData:
    """Tile each (seed, pool) group so every uncovered occurrence, as a probe (`asks`), pairs with each occurrence once."""

    def explode_tile_indices(count_column: str, is_own_side: Column) -> Column:
        num_parts = F.ceil(F.col(count_column) / _TILE_PLACES)
        hashed_part = F.array(F.pmod(F.xxhash64("row", "start"), num_parts))
        return F.explode(
            F.when(is_own_side, hashed_part).otherwise(
                F.sequence(F.lit(0), num_parts - 1)
            )
        )

    is_probe = F.col("asks")
    group_keys = ["seed", "pool"]
    group_sizes = store(
        occurrences.groupBy(*group_keys).agg(
            F.count("*").alias("uses"), F.count_if("is_open").alias("askers")
        )
    )
    # Duplicate excerpts compress so well that Spark would otherwise put all tiles in a few long-running tasks.
    num_partitions = estimate_num_partitions(
        occurrences.sparkSession, occurrences.count() * 2 * MARGIN_WORDS
    )
    return (
        salted_join(
            occurrences, group_sizes.where("askers > 0"), group_keys, salt=["row"]
        )
        .withColumn("length", F.lit(seed_length))
        .withColumn(
            "asks", F.explode(F.array_distinct(F.array(F.lit(False), "is_open")))
        )
        .withColumn(
            "previous",
            F.when(is_probe & F.col("leads"), _ANY_SEED).otherwise(F.col("previous")),
        )
        .withColumn("asker_part", explode_tile_indices("askers", is_probe))
        .withColumn("holder_part", explode_tile_indices("uses", ~is_probe))
        .drop("is_open", "leads", "uses", "askers")
        .repartition(num_partitions, *group_keys, "asker_part", "holder_part")
        .groupBy(*group_keys, "asker_part", "holder_part")
    )


def _build_chains(matches: DataFrame, config: SeedConfig) -> DataFrame:
    pairs = matches.groupBy("row", "source_row")
    pairs = pairs.agg(
        F.flatten(F.collect_list(F.array("start", "source_start", "length"))).alias(
            "matches"
        )
    )
    return store(
        pairs.mapInArrow(
            partial(_chain_pairs, config), from_arrow_schema(_CHAIN_SCHEMA)
        )
    )


def _chain_pairs(
    config: SeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        anchors = batch["matches"].flatten().to_numpy().reshape(-1, 3).T
        parent_indices = batch["matches"].value_parent_indices().to_numpy()[::3]
        pairs = (
            batch[name].to_numpy()[parent_indices] for name in ("row", "source_row")
        )
        yield _build_chain_batch(np.stack([*pairs, *anchors]), config.min_words)


def _build_chain_batch(matches: np.ndarray, min_words: int) -> pa.RecordBatch:
    """Chain all matches of the given document pairs, passed as `MATCH_SCHEMA` columns. Most pairs have one anchor."""
    rows, source_rows, starts, source_starts, _ = matches = _merge_adjacent_matches(
        matches
    )
    anchors = _merge_adjacent_matches(
        matches[:, np.lexsort((starts, source_starts - starts, source_rows, rows))]
    ).T
    pair_offsets = np.flatnonzero(
        np.diff(anchors[:, :2], axis=0, prepend=-1).any(axis=1)
    )
    counts = np.diff(pair_offsets, append=len(anchors))
    chain_anchors = [anchors[pair_offsets[counts == 1]]]
    sizes = counts[counts == 1].tolist()
    for offset, count in zip(
        pair_offsets[counts > 1].tolist(), counts[counts > 1].tolist(), strict=True
    ):
        pair = anchors[offset, :2].tolist()
        for chain in select_best_chains(
            sorted(map(Anchor._make, anchors[offset : offset + count, 2:].tolist())),
            min_words,
        ):
            chain_anchors.append([(*pair, *anchor) for anchor in chain])
            sizes.append(len(chain))
    chain_anchors = np.concatenate(chain_anchors)
    sizes = np.array(sizes, np.int64)
    first_anchors = chain_anchors[lengths_to_offsets(sizes)[:-1]].T
    last_anchors = chain_anchors[lengths_to_offsets(sizes)[1:] - 1].T
    low, source_low = excerpt_starts = np.maximum(first_anchors[2:4] - MARGIN_WORDS, 0)
    high, source_high = last_anchors[2:4] + last_anchors[4] + MARGIN_WORDS
    chain_anchors[:, 2:4] -= np.repeat(excerpt_starts.T, sizes, axis=0)
    chains = to_list_array(
        to_list_array(chain_anchors[:, 2:].ravel(), np.full(len(chain_anchors), 3)),
        sizes,
    )
    return pa.record_batch(
        [*first_anchors[:2], low, high, source_low, source_high, chains], _CHAIN_SCHEMA
    )


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge a document pair's consecutive matches that overlap or are adjacent on the same diagonal."""
    rows, source_rows, starts, source_starts, lengths = matches
    is_new_diagonal = np.diff(
        [rows, source_rows, source_starts - starts], prepend=-1
    ).any(axis=0)
    positions = (
        np.cumsum(is_new_diagonal | (np.diff(starts, prepend=0) < 0)) << 32
    ) + starts
    running_max_end = np.maximum.accumulate(positions + lengths)
    is_run_start = positions > np.append(-1, running_max_end)[:-1]
    return np.vstack(
        [
            matches[:-1, is_run_start],
            running_max_end[np.roll(is_run_start, -1)] - positions[is_run_start],
        ]
    )


def _align_to_passages(
    chains: DataFrame, documents: DataFrame, config: SeedConfig
) -> DataFrame:
    sources = documents.select("row", "doc_id", "words").toDF(
        "source_row", "source_doc_id", "source_words"
    )
    return (
        salted_join(chains, sources, ["source_row"], salt=["row"])
        .withColumn(
            "source_words",
            slice_words("source_words", F.col("source_low"), F.col("source_high")),
        )
        .join(documents.select("row", "doc_id", "row_hash", "words"), "row")
        .withColumn("words", slice_words("words", F.col("low"), F.col("high")))
        .mapInArrow(partial(_align_chains, config), from_arrow_schema(_PASSAGE_SCHEMA))
    )


def _passage_candidate_mask(chains: pa.RecordBatch, config: SeedConfig) -> np.ndarray:
    """Return a vectorized mask that excludes single-anchor chains that are too short and can't be extended enough."""
    anchor_counts = chains["anchors"].value_lengths().to_numpy()
    anchors = (
        chains["anchors"]
        .flatten()
        .flatten()
        .to_numpy()
        .reshape(-1, 3)[np.cumsum(anchor_counts) - anchor_counts]
    )
    is_candidate = (anchor_counts > 1) | (anchors[:, 2] >= config.min_words)
    short_indices = np.flatnonzero(~is_candidate)
    starts, source_starts, lengths = anchors[short_indices].T
    texts = Texts.of(chains["words"])
    sources = Texts.of(chains["source_words"])
    match_lengths = lengths
    for offset, direction in ((lengths, 1), (-MARGIN_WORDS, -1)):
        context = texts.windows(
            short_indices, starts + offset, MARGIN_WORDS, padding=-1
        )[:, ::direction]
        source_context = sources.windows(
            short_indices, source_starts + offset, MARGIN_WORDS, padding=-2
        )[:, ::direction]
        exact_lengths, is_extendable = check_extendable(
            context, source_context, config.shortest
        )
        match_lengths = match_lengths + exact_lengths
        is_candidate[short_indices] |= is_extendable | (
            match_lengths >= config.min_words
        )
    return is_candidate


def _align_chains(
    config: SeedConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        passages = []
        for chain in batch.filter(_passage_candidate_mask(batch, config)).to_pylist():
            words, source_words = (
                memoryview(chain[name]).cast(WORD_TYPE.char)
                for name in ("words", "source_words")
            )
            ids = [
                chain[name] for name in ("row", "doc_id", "row_hash", "source_doc_id")
            ]
            for passage in align(
                [Anchor(*anchor) for anchor in chain["anchors"]], words, source_words
            ):
                if passage.length >= config.min_words:
                    span = chain["low"] + passage.start, chain["low"] + passage.end
                    source_span = (
                        chain["source_low"] + passage.source_start,
                        chain["source_low"] + passage.source_end,
                    )
                    passages.append((*ids, *span, *source_span, passage.edits))
        if passages:
            yield pa.record_batch(list(zip(*passages, strict=True)), _PASSAGE_SCHEMA)


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_spans(text: str, spans: list[list[int]]) -> str:
        indent, *words = re.findall(f"^{SPACE}*|{WORD}{SPACE}*", text)
        keep_mask = np.ones(len(words), bool)
        for start, end in spans:
            keep_mask[start:end] = False
        return indent + "".join(compress(words, keep_mask))

    rows = zip(texts.to_pylist(), spans.to_pylist(), strict=True)
    return pa.array(
        [remove_spans(text, spans) if spans else text for text, spans in rows],
        pa.string(),
    )
