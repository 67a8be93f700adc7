import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from ordermill.llm.katz import score_corpus, train_model
from ordermill.llm.katz_tables import unpack_levels
from tests.llm.corpus import (
    documents,
    id_order,
    tokenize_lowercase,
    build_edge_case_documents,
    generate_text,
)

END, UNKNOWN = "", " "


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        self.spectra = Counter(
            (len(context), count)
            for context, word_counts in self.after.items()
            for count in word_counts.values()
        )
        singletons = self.spectra[0, 1]
        doubletons = self.spectra[0, 2]
        self.n_unseen = max(1, singletons * (singletons - 1) // (2 * (doubletons + 1)))

    def events(self, text):
        tokens = [END] * (self.order - 1) + tokenize_lowercase(text) + [END]
        return [
            (tuple(tokens[pos - self.order + 1 : pos]), tokens[pos])
            for pos in range(self.order - 1, len(tokens))
        ]

    def discounted(self, context_length, count):
        n = [self.spectra[context_length, frequency] for frequency in range(7)]
        if count > 5:
            return count
        discount = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return count * discount if 0 < discount <= 1 else count

    @cache
    def seen(self, context):
        counts = self.after[context]
        adjusted_counts = {
            word: self.discounted(len(context), count) for word, count in counts.items()
        }
        return {
            word: mass / (counts.total() + (adjusted_counts == counts))
            for word, mass in adjusted_counts.items()
        }

    @cache
    def backoff(self, context):
        return (1 - sum(self.seen(context).values())) / (
            1 - sum(self.probability(context[1:], w) for w in self.seen(context))
        )

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return (1 - sum(self.seen(()).values())) / self.n_unseen
        return self.backoff(context) * self.probability(context[1:], word)

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def sentences(seed):
    """Generate text in which about a third of the words are "the", making it a hot key that is split across shards."""
    rng = random.Random(seed)
    return " ".join(
        word if rng.random() < 2 / 3 else "The"
        for word in generate_text(seed + 1000, 60, 30_000).split()
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_model(spark, small_tasks, order):
    rows = build_edge_case_documents(1500) + [
        (i, sentences(i), "s") for i in range(150)
    ]
    holdout_mask = [doc_id is None or doc_id % 5 == 1 for doc_id, _, _ in rows]
    reference = ReferenceKatzModel(
        [
            row[1]
            for row, is_holdout in zip(rows, holdout_mask, strict=True)
            if not is_holdout
        ],
        order,
    )
    unigram_counts = reference.after[()]
    expected = []
    for (doc_id, text, _), is_holdout in zip(rows, holdout_mask, strict=True):
        token_counts = [unigram_counts[word] for _, word in reference.events(text)]
        baseline = sum(
            math.log10(
                (count + 0.5)
                / (unigram_counts.total() + 0.5 * (len(unigram_counts) + 1))
            )
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_holdout,
                len(token_counts),
                sum(map(bool, token_counts)),
                unigram_counts.total(),
                baseline,
                reference.score(text),
            )
        )

    def sort_by_doc_id(scores):
        return sorted((*id_order(doc_id), *metrics) for doc_id, *metrics in scores)

    actual = score_corpus(
        documents(spark, rows), F.col("doc_id") % 5 != 1, order
    ).collect()
    assert sort_by_doc_id(actual) == [
        pytest.approx(row, rel=1e-9) for row in sort_by_doc_id(expected)
    ]


def test_reference_model_probabilities_sum_to_one_per_context():
    reference = ReferenceKatzModel(map(sentences, range(150)), 3)
    for context in [
        (END, END),
        ("the", "the"),
        ("w1", "the"),
        ("the", "w2"),
        (UNKNOWN, "w1"),
        (UNKNOWN, UNKNOWN),
    ]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in list(reference.after[()])
        )
        assert in_vocab_mass + reference.n_unseen * reference.probability(
            context, UNKNOWN
        ) == pytest.approx(1, abs=1e-9)


def test_model_scores_corpus_larger_than_training_set(spark, small_tasks):
    train_texts = [sentences(i) for i in range(12)]
    eval_texts = [sentences(i % 40) for i in range(90)]
    model = train_model(
        documents(spark, [(None, text, None) for text in train_texts]), order=4
    )
    scores_df = model.score(
        documents(spark, [(i, text, None) for i, text in enumerate(eval_texts)]),
        passes=1,
    )
    assert [
        row.score for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(list(map(ReferenceKatzModel(train_texts, 4).score, eval_texts)))


def test_hot_ngrams_are_split_across_shards(spark, small_tasks):
    texts = [
        " ".join(
            f"{word} of the end" for word in generate_text(seed, 60, 10**9).split()
        )
        for seed in range(100)
    ]
    model = train_model(
        documents(spark, [(None, text, None) for text in texts[:90]]), order=4
    )
    shard_sizes = [
        len(unpack_levels(row.levels)[-1].grams) for row in model.shards.collect()
    ]
    assert {len(ngram) for ngram in model.sharding.hot_grams} == {2, 3}
    assert max(shard_sizes) < 1500

    scores_df = model.score(
        documents(spark, [(i, text, None) for i, text in enumerate(texts[80:])]),
        passes=1,
    )
    expected = list(map(ReferenceKatzModel(texts[:90], 4).score, texts[80:]))
    assert [
        row.score for row in scores_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected, rel=1e-9)


def test_scores_are_zero_for_empty_training_set(spark):
    scores_df = score_corpus(
        documents(spark, [(1, "a b", None)]), F.lit(False), passes=1
    )
    assert list(map(tuple, scores_df.collect())) == [(1, True, 3, 0, 0, 0.0, 0.0)]
