import random
from collections import Counter

import pytest

from ordermill.llm.quality import (
    SIGNALS,
    fit_prior,
    evaluate_documents,
    filter_by_quality,
)
from tests.llm.corpus import (
    documents,
    build_edge_case_documents,
    generate_text,
    split,
    count_rows_by,
)


def compute_expected_signals(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# ", "\r\n"], k=length))
        for length in range(60)
    ]
    rows = build_edge_case_documents(30_000) + [
        (doc_id, text, "d") for doc_id, text in enumerate(random_texts)
    ]
    assert count_rows_by(
        evaluate_documents(documents(spark, rows)), "doc_id", *SIGNALS
    ) == Counter((doc_id, *compute_expected_signals(text)) for doc_id, text, _ in rows)


def test_values_at_threshold_pass(spark):
    def build_unique_words(count):
        return " ".join(f"u{i}" for i in range(count))

    cases = {
        build_unique_words(10): [],
        build_unique_words(9): ["too_short"],
        f"a b c d e {build_unique_words(40)} a b c d e": [],
        f"a b c d e {build_unique_words(39)} a b c d e": ["repeated_words"],
        build_unique_words(12) + "###": [],
        build_unique_words(12) + "####": ["symbols"],
        build_unique_words(12) + "\nx\nx\nx": [],
        build_unique_words(12) + "\nx\nx\nx\nx": ["duplicate_lines"],
        None: ["too_short"],
    }
    evaluated_df = evaluate_documents(
        documents(spark, [(doc_id, text, None) for doc_id, text in enumerate(cases)])
    )
    actual = [
        (row.failed_rules, row.kept, row.host_failure_rate)
        for row in evaluated_df.orderBy("doc_id").collect()
    ]
    assert actual == [(rules, not rules, None) for rules in cases.values()]


def test_blocks_large_low_quality_host_but_not_small_one(spark, small_tasks):
    hosts = {f"good{i}": (18, 2) for i in range(30)} | {
        "farm": (40, 260),
        "new": (1, 2),
    }
    texts = [
        (generate_text(n, 30) if n < num_good else "junk", host)
        for host, (num_good, num_bad) in hosts.items()
        for n in range(num_good + num_bad)
    ]
    filtered_df = filter_by_quality(
        documents(spark, [(doc_id, *text) for doc_id, text in enumerate(texts)])
    )
    assert count_rows_by(filtered_df, "source") == {
        (host,): num_good for host, (num_good, _) in hosts.items() if host != "farm"
    }


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(2)
    hosts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16)))
        for size in rng.choices([5, 50, 500], k=4000)
    ]
    prior = fit_prior(spark.createDataFrame(hosts, "documents long, failures long"))
    assert prior.mean == pytest.approx(0.2, abs=0.01)
    assert prior.strength == pytest.approx(20, rel=0.2)
