"""All credentials in this module are fake test values."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
)
from tests.llm.corpus import documents, build_edge_case_documents

HIGH_ENTROPY_TOKEN = "q7Zt1LwX9bRk2Vm8YpC4sJd6NhG0"


def find_known_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, **options):
    scanned_df = find_secrets(
        documents(spark, [(None, text, None) for text in texts]).withColumn(
            "secrets", F.lit(1)
        ),
        **options,
    )
    return [list(map(tuple, row.secrets)) for row in scanned_df.collect()]


def test_known_secret_patterns_match_reference_regex_search(spark):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "Passwd",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "abcde",
        "0123456789ab",
        "AKIA",
        "QWERTY12",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(200)] + [
        text for _, text, _ in build_edge_case_documents()
    ]
    texts += [
        "token=token: abcdefg",
        "a" * 23,
        "a" * 24,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "😀 secret=hunter2 " * 20_000,
    ]
    assert scan(spark, texts, classes=()) == [
        find_known_secret_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    def entropy(window):
        return -sum(
            count / len(window) * math.log2(count / len(window))
            for count in Counter(window).values()
        )

    rng = random.Random(4)
    window_size = characters.window
    texts = [
        "".join(
            rng.choices(
                characters.alphabet[-alphabet_size:], k=window_size + extra_length
            )
        )
        for alphabet_size in (1, 5, 99)
        for extra_length in (0, 1, 900)
    ]
    actual = (
        spark.createDataFrame(zip(texts), "text string")
        .select(max_window_entropy(F.col("text"), characters))
        .collect()
    )
    expected = [
        max(
            entropy(text[i : i + window_size])
            for i in range(len(text) - window_size + 1)
        )
        for text in texts
    ]
    assert [bits for (bits,) in actual] == pytest.approx(expected, abs=1e-9)


def test_entropy_scan_detects_key_inside_padding(spark):
    texts = [
        f"é {HIGH_ENTROPY_TOKEN}.",
        "z" * 200 + HIGH_ENTROPY_TOKEN + "z" * 200,
        "9F3A07C1E5B8D246A1F0",
        "z1" * 40,
    ]
    assert scan(spark, texts) == [
        [("entropy_base64", 2, 30)],
        [("entropy_base64", 0, 428)],
        [("entropy_hex", 0, 20)],
        [],
    ]


def generate_lowercase_tokens(length):
    # The tokens are fake test values.
    rng = random.Random(length)
    tokens = (
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=length))
        for _ in range(200)
    )
    return [token for token in tokens if not token.isalpha()]


@pytest.mark.parametrize("length", [24, 32])
def test_entropy_scan_detects_lowercase_tokens(spark, length):
    detections = scan(spark, generate_lowercase_tokens(length))
    assert sum(map(bool, detections)) >= 0.95 * len(detections)


def test_prefixed_token_is_not_treated_as_slug(spark):
    # The token is a fake test value.
    token = "q7zt1lwx9brk2vm8ypc4sjd6nhg0a5e3"
    assert scan(
        spark,
        [
            f"key-{token}",
            f"hooks/v2/{token}/send",
            "docs/2031/internationalization-quick-jump",
        ],
    ) == [
        [("entropy_base64", 0, 36), ("entropy_base36", 4, 36)],
        [("entropy_base64", 0, 46), ("entropy_base36", 9, 41)],
        [],
    ]


def test_allow_list_suppresses_only_entropy_detections(spark):
    false_positives = [
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "blog/2031/quick-wizards-jump",
    ]
    assert all(scan(spark, false_positives, allow_list=()))
    assert scan(spark, [*false_positives, "password=changeme"]) == [
        [],
        [],
        [],
        [],
        [("assign", 9, 17)],
    ]
