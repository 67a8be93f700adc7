"""Allow or block URLs by host and path using a sort-merge range join.

`example.org/en/` maps to the key `org.example#/en/`, and all keys with that prefix form an interval.
A URL gets one lookup key for each parent domain with the same depth as some rule's host. Rules and
URLs are range-partitioned on the same boundaries and sorted together. A sweep over each partition
keeps the rules with open intervals on a stack, innermost on top. Neither side is broadcast or held
in memory, so the rule set can be as large as the crawl.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.expressions import ascii_lower, null_to_empty
from ordermill.llm.rows import pack_passthrough, row_hash, unpack_passthrough
from ordermill.llm.storage import store, store_briefly
from ordermill.operators.skew import salted_join
from ordermill.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 50
_MATCH_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each page's `url` against `rules`, adding or replacing `host`, `path`, `rule` and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The
    path continues up to `?` or `#`. Both are empty if the URL is null or has no `://`.

    `rules` has `host`, `path` and `verdict` columns. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest `rule` (host and path concatenated) takes
    precedence, and blocking rules win ties. If no rule matches, `rule` is null and the verdict is
    `default`. Rules without a host or verdict are ignored, and a null path matches every path.
    Duplicate pages are preserved.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), _URL_PATTERN, group) for group in (1, 2)
    )
    url_columns = ascii_lower(host).alias("host"), path.alias("path")
    parsed_pages = pages.select(
        pack_passthrough(pages.columns), row_hash(pages), *url_columns
    )
    intervals = store(_rule_intervals(rules))
    depths = [depth for (depth,) in intervals.select("depth").distinct().collect()]
    with store_briefly(
        _url_lookup_points(parsed_pages.select("host", "path").distinct(), depths)
    ) as points:
        precedence = F.struct(
            F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict"
        )
        best_matches = store(
            _range_join(points, intervals)
            .groupBy("host", "path")
            .agg(F.max(precedence).alias("best"))
        )
    pages_with_verdicts = salted_join(
        parsed_pages, best_matches, ["host", "path"], salt=["row_hash"], how="left"
    ).withColumns(
        {
            "rule": F.col("best.rule"),
            "verdict": F.coalesce("best.verdict", F.lit(default)),
        }
    )
    return unpack_passthrough(pages_with_verdicts, *_MATCH_COLUMNS)


def _reversed_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _prefix_key(labels: Column, path: Column) -> Column:
    """Build a prefix-matching key from host labels and a path, separated by `#`.

    URL hosts never contain `#`, so `org#` is not a prefix of `org.example#` or `organic#`.
    """
    return F.concat(F.array_join(labels, "."), F.lit("#"), path)


def _rule_intervals(rules: DataFrame) -> DataFrame:
    host = ascii_lower(F.col("host"))
    path = null_to_empty("path")
    valid_rules = rules.where((F.col("host") != "") & F.col("verdict").isNotNull())
    return valid_rules.groupBy(
        _prefix_key(_reversed_host_labels(host), path).alias("key"),
        F.concat(host, path).alias("rule"),
        F.size(_reversed_host_labels(host)).alias("depth"),
    ).agg(
        F.max(F.struct(F.col("verdict") == BLOCK, "verdict"))["verdict"].alias(
            "verdict"
        )
    )


def _url_lookup_points(urls: DataFrame, depths: Sequence[int]) -> DataFrame:
    labels = _reversed_host_labels(F.col("host"))
    urls_with_depth = urls.withColumn(
        "depth", F.explode(F.lit(list(depths)).cast("array<int>"))
    )
    key = _prefix_key(F.slice(labels, 1, F.col("depth")), F.col("path"))
    return urls_with_depth.where(F.col("depth") <= F.size(labels)).select(
        key.alias("key"), "host", "path"
    )


def _range_join(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each point to its innermost enclosing interval, replicating intervals to every partition they overlap."""
    boundaries = _sample_range_boundaries(
        points.select("key").union(intervals.select("key"))
    )
    key = F.col("key")
    first_partition = _bisect_boundaries(boundaries, lambda boundary: boundary <= key)
    last_partition = _bisect_boundaries(
        boundaries, lambda boundary: (boundary <= key) | boundary.startswith(key)
    )
    replicated_intervals = intervals.select(
        "key",
        "rule",
        "verdict",
        F.explode(F.sequence(first_partition, last_partition)).alias("range"),
    )
    events = points.withColumn("range", first_partition).unionByName(
        replicated_intervals, allowMissingColumns=True
    )
    sorted_events = events.repartitionById(
        len(boundaries) + 1, "range"
    ).sortWithinPartitions("key", F.col("rule").isNull())
    return sorted_events.mapInArrow(
        _sweep_intervals, ", ".join(f"{name} string" for name in _MATCH_COLUMNS)
    )


def _sample_range_boundaries(keys: DataFrame) -> list[str]:
    """Return boundaries that split the keys into roughly equal ranges. The bounded sample affects only task balance."""
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(keys.sparkSession)
    sample = keys.sample(min(1.0, sample_size / max(keys.count(), 1)), seed=0).collect()
    return sorted(
        set(sorted(key for (key,) in sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])
    )


def _bisect_boundaries(
    boundaries: list[str], predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading boundaries that satisfy `predicate`, using binary search."""
    boundary_array = F.lit(boundaries).cast("array<string>")
    steps = F.lit(
        [1 << exponent for exponent in range(len(boundaries).bit_length(), -1, -1)]
    )

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            predicate(F.get(boundary_array, count + step - 1)), count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep a sorted partition and match each point to the innermost open interval.

    The keys of open intervals are prefixes of one another, so key length bounds the stack depth.
    """
    rule_stack: list[tuple[str, str, str]] = []
    for batch in batches:
        matches = []
        for key, host, path, rule, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", *_MATCH_COLUMNS)), strict=True
        ):
            while rule_stack and not key.startswith(rule_stack[-1][0]):
                rule_stack.pop()
            if rule is not None:
                rule_stack.append((key, rule, verdict))
            elif rule_stack:
                matches.append((host, path, *rule_stack[-1][1:]))
        if matches:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*matches, strict=True)],
                names=_MATCH_COLUMNS,
            )
