"""Quality rules for documents and their source hosts.

A host that mostly serves low-quality content also serves some that no rule catches. Rule failures are
therefore counted per host, and each host's rate is shrunk towards the mean using a beta prior fitted
across all hosts: 2 failures out of 2 is weak evidence, while 2,000 out of 2,000 is strong.

Only built-in Spark functions are used. Evaluation scans the text once and never shuffles it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import WORD, evaluate_once, null_to_empty, extract_words
from ordermill.llm.rows import row_hash, select_rows_by_decisions
from ordermill.llm.storage import store
from ordermill.operators.skew import salted_join

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL = "[#*$%&|<>]"
_WINDOW_WORDS = 5
# Bounds on the prior's effective sample size, in documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e4


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the minimum host pass rate relative to the average host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_duplicate_line_percent: int = 50
    min_relative_pass_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Map each rule name to its failure condition over the `SIGNALS` columns."""
        n_words = F.col("n_words")
        n_lines = F.col("n_lines")
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * n_lines,
        }


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on host failure rates, given by its mean and effective sample size in documents."""

    mean: float
    strength: float


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return one row per document with `doc_id`, `row_hash`, the `SIGNALS` columns and the filter decision.

    - `word_chars`: code points in words. `n_symbols`: characters among `#*$%&|<>`.
    - `n_lines`: lines containing a word. `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words in a 5-gram that occurs more than once in the text.
    - `failed_rules`: names of the failed rules. `host_failure_rate`: the host's smoothed failure rate.
    - `kept`: true if all rules pass and `host_blocked` is false.

    Null text is treated as empty and fails as too short. A document with a null host has no host rate and is
    evaluated on its own. Duplicate rows are counted and returned separately. Values equal to a threshold pass.
    """
    texts = docs.select(
        "doc_id",
        row_hash(docs),
        F.col(host).alias("host"),
        null_to_empty("text").alias("text"),
    )
    failed_rules = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in rules.failures().items())
        )
    )
    metrics = store(
        _with_signals(texts).select(
            "doc_id", "row_hash", "host", *SIGNALS, failed_rules.alias("failed_rules")
        )
    )

    hosts = evaluate_hosts(
        metrics.select("host", (F.size("failed_rules") > 0).alias("failed")), rules
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    evaluated = salted_join(
        metrics, hosts, ["host"], salt=["row_hash"], how="left"
    ).withColumns(
        {
            "host_blocked": is_blocked,
            "kept": (F.size("failed_rules") == 0) & ~is_blocked,
        }
    )
    return evaluated.select(
        "doc_id",
        "row_hash",
        *SIGNALS,
        "failed_rules",
        "host_failure_rate",
        "host_blocked",
        "kept"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all columns unchanged."""
    return select_rows_by_decisions(
        docs, evaluate_documents(docs, rules, host), F.count_if("kept")
    )


def evaluate_hosts(
    outcomes: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate document `failed` flags by `host` into counts, a smoothed failure rate and a blocked flag."""
    by_host = outcomes.where(F.col("host").isNotNull()).groupBy("host")
    hosts = store(
        by_host.agg(
            F.count("*").alias("documents"), F.count_if("failed").alias("failures")
        )
    )
    prior = fit_prior(hosts)
    smoothed_rate = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    is_blocked = 1 - smoothed_rate < rules.min_relative_pass_rate * (1 - prior.mean)
    return hosts.withColumns(
        {"host_failure_rate": smoothed_rate, "host_blocked": is_blocked}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to `failures` out of `documents` using the method of moments.

    Hosts are weighted equally regardless of size. The more their rates vary beyond the sampling
    variance expected at their sizes, the weaker the prior.
    """
    rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or mean_inverse_size >= 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def _with_signals(texts: DataFrame) -> DataFrame:
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = texts.withColumns(
        {
            "words": extract_words(text),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    signals = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > _WINDOW_WORDS,
            evaluate_once(_word_ngrams(words), _count_repeated_words),
        ).otherwise(0),
    }
    return tokenized.withColumns(
        {name: signal.cast("long") for name, signal in signals.items()}
    )


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        ),
    )


def _count_repeated_words(ngrams: Column) -> Column:
    """Count words in repeated n-grams. Most texts have none, so a hash-based distinct check skips their sort."""
    sorted_ngrams = F.sort_array(
        F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("window"), start.alias("at")),
        )
    )
    covered_count = evaluate_once(
        evaluate_once(sorted_ngrams, _find_repeat_starts), _count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(ngrams)) < F.size(ngrams), covered_count
    ).otherwise(0)


def _find_repeat_starts(sorted_ngrams: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_entry = F.get(sorted_ngrams, index - 1)
        next_entry = F.get(sorted_ngrams, index + 1)
        return (entry["window"] == prev_entry["window"]) | (
            entry["window"] == next_entry["window"]
        )

    return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(_WINDOW_WORDS)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)
