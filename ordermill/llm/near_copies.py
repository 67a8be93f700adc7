"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using prefix trees.

1. Count shingles across the corpus and order them by ascending frequency. Two similar sets must share
   one of their first shingles (prefix filtering). Most documents have only unique ones there and are pruned.
2. Deduplicate identical sets, keeping only the shingles that occur in more than one document.
3. Assign each set to a home candidate group (`family`), keyed by the most common shingle in its prefix. Replicate
   it as a visitor to higher-ranked groups with an overlapping prefix, so every similar pair is compared once.
4. Split large candidate groups into tiles of bounded size. Each tile indexes its home sets in a prefix tree
   and probes it with the others. A tile returns a link count and one edge per set, never the pairs.
5. Compute the connected components of those edges to get the duplicate groups.

Counting the links in a large candidate group of near duplicates requires all its tiles, whose number grows
quadratically with its size. Finding only the duplicate groups is cheaper: a few tiles per set connect
most of the candidate group, and only the remaining sets are then compared with all the others.

Shingles are compared by hashes of at least 57 bits.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.blocks import (
    Block,
    to_list_array,
    get_word_positions,
    rolling_hashes,
    word_blocks,
    words_per_task,
)
from ordermill.llm.key_tables import ValueLookup, count_keys, look_up
from ordermill.llm.prefix_tree import PrefixTree
from ordermill.llm.rows import id_sort_key, row_hash, select_rows_by_decisions
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, store, store_briefly
from ordermill.llm.words import lengths_to_offsets
from ordermill.operators.components import connected_components
from ordermill.operators.skew import HotKeys, salted_join

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "prefix": pa.int32(),
        "tokens": pa.list_(pa.int64()),
    }
)
# A token is a shingle's frequency class followed by this many bits of its hash, so tokens sort from rare to frequent.
_HASH_BITS = 57
_CLASSES_PER_DOUBLING = 2
# Per-set overhead added to the token count when sizing tiles, which bounds the number of small sets per tile.
_SET_WEIGHT = 256


class _CandidateGroups(NamedTuple):
    """Counts of `members`, `home_parts` and `visitor_parts` per `family`, and the hot keys too large for one task."""

    rows: DataFrame
    hot: HotKeys


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Return one row per document: `doc_id`, `row_hash`, `n_shingles`, `component_id`, `n_links` and `is_first`.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, with A to Z lowercased. A shorter
    document forms a single shingle. Null or blank text has an empty set and matches nothing. Two
    rows are linked if their Jaccard similarity is at least `threshold`, including duplicate rows.

    `component_id` is the smallest `doc_id` in the connected component, null only if all are null, and
    `is_first` flags its row. Ties on ID are broken by row hash; identical rows share the flag.
    If `count_links` is false, the groups are the same but `n_links` is omitted.
    """
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie above 0 and at most at 1, and a shingle needs a word"
        )
    with (
        _build_ordered_shingle_sets(docs, min_similarity, shingle_words) as signatures,
        store_briefly(_deduplicate_sets(signatures), PACKED_WRITE_OPTIONS) as sets,
    ):
        find_links = _compare_all_candidates if count_links else _connect_candidates
        groups = _summarize_duplicate_groups(
            sets, find_links(sets, _assign_candidate_groups(sets), min_similarity)
        )
        hot_keys = HotKeys.measure(sets, ["fingerprint"], weight="copies")
        row_key = id_sort_key("doc_id", "row_hash")
        first_key = F.coalesce("first", row_key)
        result = hot_keys.salted_join(
            signatures, groups, salt=["row_hash"], how="left"
        ).select(
            "doc_id",
            "row_hash",
            "n_shingles",
            first_key["doc_id"].alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (first_key == row_key).alias("is_first"),
        )
        return store(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one copy of the first row in each `find_near_duplicates` group, with all columns unchanged."""
    groups = find_near_duplicates(docs, threshold, shingle_words, count_links=False)
    return select_rows_by_decisions(docs, groups, F.max(F.col("is_first").cast("int")))


@contextmanager
def _build_ordered_shingle_sets(
    docs: DataFrame, min_similarity: Fraction, width: int
) -> Iterator[DataFrame]:
    def extract_keys(block: Block) -> np.ndarray:
        return _build_shingle_sets(block, width)[0]

    def build_signatures(block: Block, get_counts: ValueLookup) -> pa.Table:
        return _build_document_signatures(block, width, get_counts, min_similarity)

    with ExitStack() as stack:
        with (
            word_blocks(docs, row_hash(docs)) as corpus,
            count_keys(
                corpus, extract_keys, key_bits=32, min_count=2
            ) as shingle_counts,
        ):
            signatures = look_up(
                corpus, shingle_counts, extract_keys, build_signatures, _DOCUMENT_SCHEMA
            )
            stored_signatures = stack.enter_context(
                store_briefly(signatures, PACKED_WRITE_OPTIONS)
            )
        yield stored_signatures


def _build_shingle_sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's sorted, distinct shingle hashes as one flat array, and the count per document."""
    doc_indices, _ = get_word_positions(block.lengths)
    padded = np.zeros(len(doc_indices) + (width - 1) * len(block.lengths), np.int64)
    padded[np.arange(len(doc_indices)) + (width - 1) * doc_indices] = block.vocabulary[
        block.codes
    ]

    counts = np.maximum(block.lengths - (width - 1), block.lengths > 0)
    doc_indices, positions = get_word_positions(counts)
    shingles = rolling_hashes(padded, width)[
        lengths_to_offsets(block.lengths + width - 1)[doc_indices] + positions
    ]
    for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:stop].sort()
    is_new = (positions == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_new], np.bincount(doc_indices[is_new], minlength=len(counts))


def _build_document_signatures(
    block: Block, width: int, get_counts: ValueLookup, min_similarity: Fraction
) -> pa.Table:
    """Build a signature per document. Unique shingles sort first, so `prefix` is the prefix length left after them."""
    shingles, sizes = _build_shingle_sets(block, width)
    frequencies = get_counts(shingles)
    offsets = lengths_to_offsets(sizes)
    shared_counts = np.diff(lengths_to_offsets(frequencies > 0)[offsets])
    min_overlap = np.maximum(
        -(-sizes * min_similarity.numerator // min_similarity.denominator), 1
    )
    prefix_lengths = np.maximum(shared_counts - min_overlap + 1, 0)

    keep_mask = (frequencies > 0) & np.repeat(prefix_lengths > 0, sizes)
    frequency_classes = np.minimum(
        _CLASSES_PER_DOUBLING * np.log2(frequencies[keep_mask]), 63
    ).astype(np.int64)
    tokens = (frequency_classes << _HASH_BITS) | (
        shingles[keep_mask] >> (63 - _HASH_BITS)
    )
    lengths = shared_counts * (prefix_lengths > 0)
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        tokens[start:stop].sort()
    fingerprints = [
        xxhash.xxh3_128_digest(shingles[start:stop])
        for start, stop in pairwise(offsets.tolist())
    ]
    columns = [
        block.doc_ids,
        block.tags,
        sizes,
        fingerprints,
        prefix_lengths,
        to_list_array(tokens, lengths),
    ]
    return pa.table(columns, schema=_DOCUMENT_SCHEMA)


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    set_columns = (
        F.first(name).alias(name) for name in ("n_shingles", "prefix", "tokens")
    )
    return (
        signatures.where("prefix > 0")
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("copies"),
            F.min(id_sort_key("doc_id", "row_hash")).alias("first"),
            *set_columns,
        )
        .withColumns(
            {
                "set": F.monotonically_increasing_id(),
                "weight": F.size("tokens") + _SET_WEIGHT,
            }
        )
    )


def _assign_candidate_groups(sets: DataFrame) -> DataFrame:
    """Return one row per `set` and candidate group (`family`), with `at_home` true only for its home group."""
    postings = sets.select(
        "set", "weight", F.explode(F.slice("tokens", 1, "prefix")).alias("token")
    )
    with store_briefly(
        postings.groupBy("token").count().where("count > 1")
    ) as token_counts:
        hot_keys = HotKeys.measure(token_counts, ["token"], weight="count")
        homes = hot_keys.salted_join(postings, token_counts, salt=["set"]).groupBy(
            "set", "weight"
        )
        homes = homes.agg(
            F.max(F.struct("count", "token")).alias("home"),
            F.collect_list("token").alias("tokens"),
        )
        with store_briefly(homes) as homes:
            set_tokens = homes.select(
                "set", "weight", "home", F.explode("tokens").alias("token")
            )
            groups = set_tokens.select(
                "token", F.col("home").alias("family")
            ).distinct()
            overlaps = hot_keys.salted_join(set_tokens, groups, salt=["set"]).where(
                F.col("family") > F.col("home")
            )
            visitors = overlaps.select(
                "set", "weight", "family", F.lit(False).alias("at_home")
            ).distinct()
            return store(
                visitors.union(homes.select("set", "weight", "home", F.lit(True)))
            )


def _compare_all_candidates(
    sets: DataFrame, members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return, per tile and linked set, the number of matching documents (`links`) and a connected `root` set."""
    return _search_tiles(
        sets,
        _assign_tile_partitions(
            members, _measure_candidate_groups(members), all_tiles=True
        ),
        min_similarity,
    )


def _connect_candidates(
    sets: DataFrame, members: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Like `_compare_all_candidates`, but skip pairs within a group's `core`, its largest first-pass component."""
    groups = _measure_candidate_groups(members)
    links = _search_tiles(
        sets, _assign_tile_partitions(members, groups, all_tiles=False), min_similarity
    )
    large_groups = groups.rows.where("home_parts > 1").select("family")
    if large_groups.isEmpty():
        return links
    members = store(
        _with_components(
            groups.hot.salted_join(members, large_groups, salt=["set"]), links
        )
    )
    component_weights = (
        members.where("at_home")
        .groupBy("family", "component")
        .agg(F.sum("weight").alias("weight"))
    )
    cores = store(
        component_weights.groupBy("family").agg(
            F.max_by("component", "weight").alias("core")
        )
    )
    # Visitors aren't compared with each other, so mark core sets as visitors and all others as home sets.
    relabeled = groups.hot.salted_join(members, cores, salt=["set"]).withColumn(
        "at_home", F.expr("component != core")
    )
    return links.union(_compare_all_candidates(sets, relabeled, min_similarity))


def _measure_candidate_groups(members: DataFrame) -> _CandidateGroups:
    at_home = F.col("at_home")
    part_weight = words_per_task(members.sparkSession) // 2 + 1

    def count_parts(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / part_weight
        )

    sizes = (
        F.count("*").alias("members"),
        count_parts(at_home).alias("home_parts"),
        count_parts(~at_home).alias("visitor_parts"),
    )
    group_sizes = store(members.groupBy("family").agg(*sizes).where("home_parts > 0"))
    return _CandidateGroups(
        group_sizes, HotKeys.measure(group_sizes, ["family"], weight="members")
    )


def _assign_tile_partitions(
    members: DataFrame, groups: _CandidateGroups, all_tiles: bool
) -> DataFrame:
    """Assign each set to a hash partition (`part`) of its group and list the partitions to compare with (`partners`).

    Home partitions are numbered first. Each forms a tile with itself and with every later partition.
    If `all_tiles` is false, only the first is paired with later partitions.
    """
    at_home, part = F.col("at_home"), F.col("part")
    home_parts = F.col("home_parts")
    visitor_parts = F.col("visitor_parts")
    set_hash = F.xxhash64("set")
    part_id = F.when(at_home, F.pmod(set_hash, home_parts)).otherwise(
        home_parts + F.pmod(set_hash, visitor_parts)
    )
    fully_paired_parts = home_parts if all_tiles else F.lit(1)
    partners = (
        F.when(
            part < fully_paired_parts,
            F.sequence(F.lit(0), home_parts + visitor_parts - 1),
        )
        .when(at_home, F.array(F.lit(0), part))
        .otherwise(F.sequence(F.lit(0), fully_paired_parts - 1))
    )
    assignments = groups.hot.salted_join(members, groups.rows, salt=["set"]).withColumn(
        "part", part_id
    )
    return assignments.select("set", "family", "part", partners.alias("partners"))


def _search_tiles(
    sets: DataFrame, assignments: DataFrame, min_similarity: Fraction
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, min_similarity)

    tiles = (
        assignments.join(sets.select("set", "copies", "n_shingles", "tokens"), "set")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {
                "tree": F.least("part", "partner"),
                "probes": F.greatest("part", "partner"),
            }
        )
        .drop("partner", "partners")
        .groupBy("family", "tree", "probes")
    )
    return store(tiles.applyInArrow(join_tile, "set long, root long, links long"))


def _join_tile(tile: pa.Table, min_similarity: Fraction) -> pa.Table:
    set_ids, parts, copies, sizes = (
        tile[name].to_numpy() for name in ("set", "part", "copies", "n_shingles")
    )
    token_lists = tile["tokens"].combine_chunks()
    vocabulary, tokens = np.unique(token_lists.flatten(), return_inverse=True)
    sets = np.split(tokens, np.cumsum(token_lists.value_lengths())[:-1])
    build_rows, probe_rows = (
        np.flatnonzero(parts == tile[name][0].as_py()) for name in ("tree", "probes")
    )

    link_counts = np.zeros(len(set_ids), np.int64)
    roots = set_ids.copy()
    tree = PrefixTree(
        [sets[index] for index in build_rows], sizes[build_rows], len(vocabulary)
    )
    for build_index, matches in tree.search(
        [sets[index] for index in probe_rows], sizes[probe_rows], min_similarity
    ):
        build_row = build_rows[build_index]
        matched_rows = probe_rows[matches]
        matched_rows = matched_rows[
            (parts[matched_rows] != parts[build_row]) | (matched_rows > build_row)
        ]
        link_counts[build_row] += copies[matched_rows].sum()
        link_counts[matched_rows] += copies[build_row]
        if (roots[matched_rows] != roots[build_row]).any():
            roots[np.isin(roots, roots[matched_rows])] = roots[build_row]
    return pa.table({"set": set_ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    edges = links.select("set", "root").toDF("a", "b")
    components = connected_components(
        edges, words_per_task(sets.sparkSession)
    ).withColumnRenamed("node", "set")
    return sets.join(components, "set", "left").withColumn(
        "component", F.coalesce("component", "set")
    )


def _summarize_duplicate_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return, per `fingerprint`, its `copies`, the `first` document of its group, and `n_links` for each copy."""
    with_links = sets.join(
        links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
    )
    n_links = (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    labeled = store(
        _with_components(with_links, links).select(
            "fingerprint", "copies", "first", "component", n_links
        )
    )
    representatives = labeled.groupBy("component").agg(F.min("first").alias("first"))
    return salted_join(
        labeled.drop("first"), representatives, ["component"], salt=["fingerprint"]
    )
