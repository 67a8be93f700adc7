"""Scores documents with an unpruned Katz backoff n-gram model trained on the whole corpus.

Words are encoded as integer IDs, n-gram counts are shuffled from document blocks to shards, and each
shard stores its counts and backoff weights. For scoring, each token is routed to the shard that holds
its contexts and evaluated there. The per-document partial sums are then aggregated by block.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm import katz_tables as tables
from ordermill.llm.blocks import (
    Block,
    to_list_array,
    get_word_positions,
    word_blocks,
    words_per_task,
)
from ordermill.llm.katz_sharding import (
    Sharding,
    build_hot_ngram_messages,
    get_split_context_backoffs,
    with_backoffs,
)
from ordermill.llm.katz_tables import Smoothing
from ordermill.llm.key_tables import (
    ValueLookup,
    decode_keyed_columns,
    look_up,
    build_shard_lookup,
)
from ordermill.llm.parcels import (
    MESSAGE_SCHEMA,
    address,
    query_shards,
    pack,
    unpack,
    unpack_each,
)
from ordermill.llm.storage import PACKED_WRITE_OPTIONS, store, store_briefly
from ordermill.llm.vocabulary import (
    Ranking,
    Vocabulary,
    distinct_tokens,
    build_vocabulary,
    token_ids,
)

_LONGS = pa.list_(pa.int64())
_DOUBLES = pa.list_(pa.float64())
_DOCUMENT_FIELDS = dict.fromkeys(
    ("doc_id", "trains", "n_tokens", "n_known"), _LONGS
) | {"unigram_score": _DOUBLES}
_ENCODED_SCHEMA = pa.schema(
    {"block": pa.int64(), **_DOCUMENT_FIELDS, "ids": pa.binary()}
)
_NGRAM_SCHEMA = pa.schema({"gram": _LONGS})
_SHARD_COUNTS_SCHEMA = "shard long, levels array<binary>, spectra array<long>"
_SAMPLES_PER_SHARD = 64
_UNIGRAM_PSEUDO_COUNT = 0.5
_PARCEL_BYTES_PER_TOKEN = 4
_SHARD_LOADS_PER_CALL = 3


@dataclass(frozen=True)
class KatzModel:
    """A trained model. Its tables last until the application ends; use `katz_files.save_model` to persist them."""

    order: int
    vocabulary: Vocabulary
    sharding: Sharding
    smoothing: Smoothing
    shards: DataFrame
    homes: DataFrame

    def score(self, docs: DataFrame, passes: int = 2) -> DataFrame:
        """Score documents as `score_corpus` does, treating all of them as held out."""
        with _encode_corpus(docs, F.lit(False), self.vocabulary) as (encoded_df, _):
            return _score(self, encoded_df, passes)


def train_model(docs: DataFrame, order: int = 3, max_discounted: int = 5) -> KatzModel:
    """Train a model on all documents, applying Good-Turing discounts to counts up to `max_discounted`."""
    with _encode_corpus(docs, F.lit(True)) as encoded:
        return _train(*encoded, order, max_discounted)


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    max_discounted: int = 5,
    passes: int = 2,
) -> DataFrame:
    """Train on the documents where `is_training` is true, then score all documents.

    Tokens are the words, with A to Z lowercased, plus an end token, so a null or empty text has one token.
    Duplicate rows are counted and returned separately. With no training data, all scores are 0.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two
    log10 probabilities of the text: `unigram_score`, a baseline that adds 0.5 to each word count, and
    the model's `score`. Shard queries are split into `passes` passes to reduce peak shuffle space.
    """
    with _encode_corpus(docs, is_training) as (encoded_df, vocabulary):
        return _score(
            _train(encoded_df, vocabulary, order, max_discounted), encoded_df, passes
        )


@contextmanager
def _encode_corpus(
    docs: DataFrame, is_training: Column, existing_vocab: Vocabulary | None = None
) -> Iterator[tuple[DataFrame, Vocabulary]]:
    """Encode documents as blocks of word IDs, using `existing_vocab` or one built from the training documents."""
    with ExitStack() as stack:
        with word_blocks(docs, F.coalesce(is_training, F.lit(False))) as corpus:
            vocabulary = existing_vocab or build_vocabulary(corpus)
            encode = partial(_encode_block, vocabulary.ranking)
            blocks_df = look_up(
                corpus, vocabulary.ids, distinct_tokens, encode, _ENCODED_SCHEMA
            )
            encoded_df = stack.enter_context(
                store_briefly(blocks_df, PACKED_WRITE_OPTIONS)
            )
        yield encoded_df, vocabulary


def _encode_block(ranking: Ranking, block: Block, id_lookup: ValueLookup) -> pa.Table:
    ids = token_ids(block, id_lookup)
    lengths = block.lengths + 1
    doc_indices, _ = get_word_positions(lengths)
    denominator = ranking.n_tokens + _UNIGRAM_PSEUDO_COUNT * (ranking.n_words + 1)
    baseline = np.bincount(
        doc_indices,
        np.log10((ranking.count_of(ids) + _UNIGRAM_PSEUDO_COUNT) / denominator),
    )
    n_known = np.bincount(doc_indices[ids > 0], minlength=len(lengths))
    arrays = (
        to_list_array(values, [len(values)])
        for values in (block.doc_ids, block.tags, lengths, n_known, baseline)
    )
    return pa.table([[block.first_row], *arrays, [pack(ids)]], schema=_ENCODED_SCHEMA)


class _Tokens(NamedTuple):
    """Tokens of one block: document indices (`owners`), word IDs (`words`), and one `history` row per lag."""

    block: int
    owners: np.ndarray
    words: np.ndarray
    history: np.ndarray

    def take(self, selection: np.ndarray) -> "_Tokens":
        return _Tokens(
            self.block,
            self.owners[selection],
            self.words[selection],
            self.history[:, selection],
        )


class _NgramCorpus(NamedTuple):
    """A view of encoded blocks as n-grams of a given `order`, optionally limited to training documents."""

    encoded: DataFrame
    order: int
    only_training: bool = False

    def map(
        self, convert: Callable[[_Tokens], pa.RecordBatch], schema: pa.Schema
    ) -> DataFrame:
        _, order, only_training = self

        def convert_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, is_training, lengths, ids in (
                row for batch in batches for row in zip(*batch.columns, strict=True)
            ):
                (words,) = unpack(ids.as_py())
                doc_indices, positions = get_word_positions(lengths.values.to_numpy())
                # The end token also pads the history at the start of a document.
                history = [
                    np.where(positions >= lag, np.roll(words, lag), words[-1])
                    for lag in range(1, order)
                ]
                tokens = _Tokens(block.as_py(), doc_indices, words, np.stack(history))
                yield convert(
                    tokens.take(is_training.values.to_numpy()[doc_indices] != 0)
                    if only_training
                    else tokens
                )

        blocks_df = self.encoded.select("block", "trains", "n_tokens", "ids")
        return blocks_df.mapInArrow(convert_blocks, from_arrow_schema(schema))

    def count_by(
        self, key_fn: Callable[[np.ndarray, np.ndarray], np.ndarray], key_col: str
    ) -> DataFrame:
        """Return the `count` of each key that `key_fn` derives from the tokens' histories and words."""
        schema = pa.schema({key_col: pa.int64(), "count": pa.int64()})

        def count_block(tokens: _Tokens) -> pa.RecordBatch:
            keys, counts = np.unique(
                key_fn(tokens.history, tokens.words), return_counts=True
            )
            return pa.record_batch([keys, counts], schema)

        return (
            self.map(count_block, schema)
            .groupBy(key_col)
            .agg(F.sum("count").alias("count"))
        )


def _plan_shards(corpus: _NgramCorpus, ranking: Ranking) -> Sharding:
    """Plan the sharding, sampling for hot n-grams that exceed half a shard. The sample affects only load balance."""
    base_plan = Sharding(ranking, words_per_task(corpus.encoded.sparkSession))
    if corpus.order == 2 or not base_plan.split_shards:
        return base_plan
    fraction = min(1.0, _SAMPLES_PER_SHARD / base_plan.shard_tokens)

    def sample_ngrams(tokens: _Tokens) -> pa.RecordBatch:
        is_sampled = (
            np.random.default_rng(tokens.block).random(len(tokens.words)) < fraction
        )
        sample = tokens.take(is_sampled & base_plan.is_split(tokens.history[0]))
        ngrams = np.vstack([sample.words, sample.history]).T.tolist()
        return pa.record_batch(
            [[ngram[:length] for ngram in ngrams for length in range(2, len(ngram))]],
            _NGRAM_SCHEMA,
        )

    hot_df = (
        corpus.map(sample_ngrams, _NGRAM_SCHEMA)
        .groupBy("gram")
        .count()
        .where(F.col("count") > fraction * base_plan.shard_tokens / 2)
    )
    return Sharding(
        ranking, base_plan.shard_tokens, [ngram for ngram, _ in hot_df.collect()]
    )


def _train(
    encoded_df: DataFrame, vocabulary: Vocabulary, order: int, max_discounted: int
) -> KatzModel:
    if order < 2 or max_discounted < 1:
        raise ValueError("The order must be at least 2, and max_discounted at least 1")
    corpus = _NgramCorpus(encoded_df, order, only_training=True)
    sharding = _plan_shards(corpus, vocabulary.ranking)

    def count_block(tokens: _Tokens) -> pa.RecordBatch:
        shard_ids = sharding.shard_of(tokens.history, tokens.words)
        return address(
            tokens.block,
            *tables.count_distinct_rows([shard_ids, *tokens.history, tokens.words])
        )

    def count_shard(messages: pa.Table) -> pa.Table:
        *history, words, counts = np.concatenate(list(unpack_each(messages)), axis=1)
        levels = tables.count_levels(history, words, counts)
        original_counts = (level.counts[~level.is_copy] for level in levels)
        spectra = [
            int((counts == freq).sum())
            for counts in original_counts
            for freq in range(1, max_discounted + 2)
        ]
        return pa.table(
            {
                "shard": messages["shard"][:1],
                "levels": [tables.pack_levels(levels)],
                "spectra": [spectra],
            }
        )

    messages_df = corpus.map(count_block, MESSAGE_SCHEMA)
    if sharding.hot_grams:
        messages_df = messages_df.union(
            build_hot_ngram_messages(
                corpus.count_by(sharding.hot_grams_in, "gram"), sharding, order
            )
        )
    counts_df = messages_df.groupBy("shard").applyInArrow(
        count_shard, _SHARD_COUNTS_SCHEMA
    )
    with store_briefly(counts_df, PACKED_WRITE_OPTIONS) as counts_df:
        shape = order - 1, max_discounted + 1
        spectra = counts_df.agg(
            *(F.sum(F.col("spectra")[i]) for i in range(shape[0] * shape[1]))
        ).first()
        smoothing = Smoothing(
            sharding.ranking, np.reshape([total or 0 for total in spectra], shape)
        )
        shards_df = store(
            with_backoffs(counts_df.drop("spectra"), sharding, smoothing),
            PACKED_WRITE_OPTIONS,
        )
    home_shards_df = store(
        get_split_context_backoffs(shards_df, sharding), PACKED_WRITE_OPTIONS
    )
    return KatzModel(order, vocabulary, sharding, smoothing, shards_df, home_shards_df)


def _score(model: KatzModel, encoded_df: DataFrame, passes: int) -> DataFrame:
    corpus = _NgramCorpus(encoded_df, model.order)
    n_replicas = F.ceil(
        F.col("count") / (_SHARD_LOADS_PER_CALL * model.sharding.shard_tokens)
    )
    replicas_df = store(
        corpus.count_by(model.sharding.shard_of, "shard").select(
            "shard", n_replicas.alias("replicas")
        )
    )
    pass_dfs = [
        _score_pass(model, corpus, replicas_df, pass_index, passes)
        for pass_index in range(passes)
    ]
    scores = (
        reduce(DataFrame.union, pass_dfs)
        .groupBy("block")
        .applyInArrow(_sum_document_scores, "row long, score double")
    )
    docs_df = encoded_df.select("block", F.posexplode(F.arrays_zip(*_DOCUMENT_FIELDS)))
    docs_df = docs_df.select((F.col("block") + F.col("pos")).alias("row"), "col.*")
    return store(
        docs_df.join(scores, "row").select(
            "doc_id",
            (F.col("trains") == 0).alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(model.sharding.ranking.n_tokens).cast("long").alias("train_tokens"),
            "unigram_score",
            "score",
        )
    )


def _score_pass(
    model: KatzModel,
    corpus: _NgramCorpus,
    replicas_df: DataFrame,
    pass_index: int,
    passes: int,
) -> DataFrame:
    """Return messages with partial document scores for the shards where `shard % passes == pass_index`."""
    order = model.order
    sharding = model.sharding
    smoothing = model.smoothing

    def build_requests(tokens: _Tokens) -> pa.RecordBatch:
        shard_ids = sharding.shard_of(tokens.history, tokens.words)
        indices = np.flatnonzero(shard_ids % passes == pass_index)
        indices = indices[np.argsort(shard_ids[indices], kind="stable")]
        block, doc_indices, words, history = tokens.take(indices)
        return address(block, shard_ids[indices], doc_indices, words, *history)

    shards_df = model.shards.where(F.col("shard") % passes == pass_index).join(
        replicas_df, "shard"
    )
    requests_df = corpus.map(build_requests, MESSAGE_SCHEMA).join(replicas_df, "shard")
    replies_df = store(
        query_shards(
            shards_df,
            requests_df,
            partial(_score_shard, order, sharding, smoothing),
            MESSAGE_SCHEMA,
        ),
        PACKED_WRITE_OPTIONS,
    )

    backoff_requests_df = replies_df.where(F.col("shard").isNotNull())
    bytes_per_replica = _PARCEL_BYTES_PER_TOKEN * sharding.shard_tokens
    home_replicas_df = store(
        backoff_requests_df.groupBy("shard").agg(
            F.ceil(F.sum(F.length("parcel")) / bytes_per_replica).alias("replicas")
        )
    )
    backoffs_df = query_shards(
        model.homes.join(home_replicas_df, "shard"),
        backoff_requests_df.join(home_replicas_df, "shard"),
        _add_backoffs,
        MESSAGE_SCHEMA,
    )
    return replies_df.where(F.col("shard").isNull()).union(backoffs_df)


def _score_shard(
    order: int,
    sharding: Sharding,
    smoothing: Smoothing,
    shard: pa.Table,
    requests: pa.Table,
) -> pa.Table:
    """Return partial scores per requesting block, plus home shard requests for split contexts missing locally."""
    empty = np.zeros(0, np.int64)
    levels = tables.count_levels([empty] * (order - 1), empty, empty)
    if len(shard):
        levels = tables.unpack_levels(shard["levels"][0].as_py())
    block_ids = requests["block"].to_pylist()
    packed_scores = []
    misses = []
    for block, (doc_indices, words, *history) in zip(
        block_ids, unpack_each(requests), strict=True
    ):
        contexts = tables.find_contexts(levels, history)
        packed_scores.append(
            _pack_document_scores(
                doc_indices,
                tables.log_probabilities(levels, contexts, words, smoothing),
            )
        )
        for depth, context_indices in enumerate(contexts, 1):
            miss_indices = np.flatnonzero(
                (context_indices < 0) & sharding.is_split(history[0])
            )
            keys = sharding.context_keys(
                [lagged_words[miss_indices] for lagged_words in history[:depth]]
            )
            misses.append((keys, np.full(len(keys), block), doc_indices[miss_indices]))
    misses = np.concatenate(misses, axis=1)
    backoff_requests = sharding.homes.address(
        min(block_ids), *misses[:, np.argsort(misses[0])]
    )
    return pa.concat_tables(
        [_build_block_replies(block_ids, packed_scores), pa.table(backoff_requests)]
    )


def _add_backoffs(home: pa.Table, backoff_requests: pa.Table) -> pa.Table:
    misses = np.concatenate(decode_keyed_columns(backoff_requests), axis=1)
    keys, block_ids, doc_indices = misses[
        :, np.lexsort((misses[0], misses[1] + misses[2]))
    ]
    backoffs = build_shard_lookup(home)(keys).view(float)
    block_ids, starts = np.unique(block_ids, return_index=True)
    return _build_block_replies(
        block_ids,
        list(
            map(
                _pack_document_scores,
                np.split(doc_indices, starts[1:]),
                np.split(backoffs, starts[1:]),
            )
        ),
    )


def _pack_document_scores(doc_indices: np.ndarray, scores: np.ndarray) -> bytes:
    starts = np.flatnonzero(np.diff(doc_indices, prepend=-1))
    return pack(
        np.diff(doc_indices[starts], prepend=0),
        np.add.reduceat(scores, starts).view(np.int64),
    )


def _build_block_replies(
    block_ids: Sequence[int], packed_scores: Sequence[bytes]
) -> pa.Table:
    return pa.table(
        [pa.nulls(len(block_ids), pa.int64()), block_ids, packed_scores],
        schema=MESSAGE_SCHEMA,
    )


def _sum_document_scores(messages: pa.Table) -> pa.Table:
    """Sum partial scores in a fixed order so that floating-point rounding is identical across task retries."""
    doc_indices, partial_scores = np.concatenate(
        decode_keyed_columns(messages.sort_by("parcel")), axis=1
    )
    scores = np.bincount(doc_indices, partial_scores.view(float))
    return pa.table(
        {"row": messages["block"][0].as_py() + np.arange(len(scores)), "score": scores}
    )
