"""Detect credentials in text using regex patterns and Shannon entropy.

Known credential formats are matched by regex. For other secrets, each long run of one character
class is a candidate. A sliding window tracks character counts, and the run is reported if any
window's entropy reaches the class threshold and no allow-list pattern matches the run.

The scan is a single projection of built-in Spark functions and needs no shuffle.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import evaluate_once, null_to_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose capture `group` holds a secret of at least `min_length` characters.

    The group must end where the match ends. The reported span covers the secret, or the entire match
    including its label if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet with its sliding `window` size and entropy threshold in bits per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Each threshold is slightly below the mean entropy of a random window of that class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=20, min_bits=3.6
    ),
    CharacterClass(
        "entropy_base36",
        string.ascii_lowercase + string.digits,
        window=20,
        min_bits=3.5,
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_bits=4.0,
    ),
)

# Patterns for high-entropy strings that are known false positives.
ALLOW_LIST = (
    r"^[^0-9]+$",  # compound words and identifiers
    r"^[0-9]+$",  # long numbers
    r"^(?!.*[a-z0-9]{24})[a-z0-9]*+[/-][a-z0-9/_-]*+$",  # paths and slugs, unless a segment fills a base64 window
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity checksums
    r"(?i:example|placeholder|redacted|changeme)",  # documentation placeholders
    r"(?i:abcdefgh|12345678)",  # sequential characters
)

_SPANS_TYPE = "array<struct<start:int,rank:int,kind:string,end:int>>"
_MATCHES_TYPE = "array<struct<whole:string,value:string,end:int>>"
_ROUNDING_TOLERANCE = 1e-9


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add or replace the `secrets` column, an array of (`kind`, `start`, `end`) spans.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans are sorted by start,
    then by kind in the order given. Only spans of different kinds can overlap. The allow list applies
    only to entropy-based matches. Null or empty text yields an empty array. Every row, including
    duplicates, is scanned independently and in full.
    """
    text = null_to_empty("text")
    span_arrays = [
        _pattern_spans(text, pattern, rank) for rank, pattern in enumerate(patterns)
    ]
    span_arrays += [
        _high_entropy_spans(text, char_class, rank, allow_list)
        for rank, char_class in enumerate(classes, len(patterns))
    ]
    sorted_spans = F.sort_array(F.concat(F.array().cast(_SPANS_TYPE), *span_arrays))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn("secrets", spans)


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window entropy of `candidate`, in bits per character.

    The string must be at least one window long. A window of w characters with counts c has entropy
    log2(w) - sum(c * log2(c)) / w. Each step changes two counts, so only two terms need updating.
    """
    window_size = char_class.window
    alphabet_size = len(char_class.alphabet)
    entropy_terms = F.lit(
        [count * math.log2(count or 1) for count in range(window_size + 1)]
    )

    def build_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def update_count(state: Column, char_code: Column, delta: int) -> Column:
        counts = state["counts"]
        count = F.element_at(state["counts"], char_code)
        before = F.slice(counts, 1, char_code - 1)
        after = F.slice(counts, char_code + 1, alphabet_size)
        updated_counts = F.concat(before, F.array(count + delta), after)
        return build_state(
            updated_counts,
            state["total"] + entropy_terms[count + delta] - entropy_terms[count],
            state["lowest"],
        )

    def update_min_total(state: Column) -> Column:
        return build_state(
            state["counts"], state["total"], F.least(state["lowest"], state["total"])
        )

    def scan_windows(char_codes: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            after_removal = F.when(
                index >= window_size,
                update_count(acc, char_codes[index - window_size], -1),
            ).otherwise(acc)
            after_addition = evaluate_once(
                after_removal, lambda state: update_count(state, char_codes[index], +1)
            )
            return evaluate_once(
                after_addition,
                lambda state: F.when(
                    index >= window_size - 1, update_min_total(state)
                ).otherwise(state),
            )

        initial_state = build_state(
            F.array_repeat(F.lit(0), alphabet_size), F.lit(0.0), F.lit(math.inf)
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(char_codes) - 1), initial_state, slide_window
        )["lowest"]

    char_codes = F.transform(
        F.split(candidate, ""),
        lambda char: F.position(char, F.lit(char_class.alphabet)),
    )
    return (
        math.log2(window_size) - evaluate_once(char_codes, scan_windows) / window_size
    )


def _pattern_spans(text: Column, secret_pattern: SecretPattern, rank: int) -> Column:
    matches = _find_matches(text, secret_pattern.pattern, secret_pattern.group)
    valid_matches = F.filter(
        matches, lambda match: F.length(match["value"]) >= secret_pattern.min_length
    )
    return _as_spans(
        valid_matches,
        secret_pattern.kind,
        rank,
        "whole" if secret_pattern.whole_match else "value",
    )


def _high_entropy_spans(
    text: Column, char_class: CharacterClass, rank: int, allow_list: Sequence[str]
) -> Column:
    def is_secret(match: Column) -> Column:
        is_allowed = (
            match["value"].rlike("|".join(f"(?:{pattern})" for pattern in allow_list))
            if allow_list
            else F.lit(False)
        )
        return ~is_allowed & (
            max_window_entropy(match["value"], char_class)
            >= char_class.min_bits - _ROUNDING_TOLERANCE
        )

    candidates = _find_matches(
        text, f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", 0
    )
    return _as_spans(F.filter(candidates, is_secret), char_class.kind, rank)


def _as_spans(
    matches: Column, kind: str, rank: int, match_field: str = "value"
) -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(
            match["end"] - F.length(match[match_field]),
            F.lit(rank),
            F.lit(kind),
            match["end"],
        )

    return F.transform(matches, to_span).cast(_SPANS_TYPE)


def _find_matches(text: Column, pattern: str, group: int) -> Column:
    """Return the full text (`whole`), captured group (`value`) and `end` offset of each match.

    Spark does not expose match offsets, so they are computed as a prefix sum of gap and match lengths.
    """

    def add_offsets(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(full_matches))
        end_offsets = evaluate_once(
            F.zip_with(
                gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            _prefix_sums,
        )
        values = (
            F.regexp_extract_all(text, F.lit(pattern), group) if group else full_matches
        )
        return F.when(
            F.size(full_matches) > 0,
            F.arrays_zip(full_matches, values, end_offsets).cast(_MATCHES_TYPE),
        ).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending to an array would take quadratic time."""
    exponents = F.sequence(F.lit(0), F.log2(F.size(values)).cast("int"))
    strides = F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))

    def add_shifted(sums: Column, stride: Column) -> Column:
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(strides, values, add_shifted)
