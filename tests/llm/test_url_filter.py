import random
from collections import Counter

from ordermill.llm.url_filter import apply_url_rules
from tests.llm.corpus import count_rows_by, add_conflicting_columns


def classify_urls(spark, urls, rules, **options):
    pages = add_conflicting_columns(spark.createDataFrame(zip(urls), "url string"))
    classified_df = apply_url_rules(
        pages,
        spark.createDataFrame(rules, "host string, path string, verdict string"),
        **options,
    )
    return count_rows_by(classified_df, "url", "host", "path", "rule", "verdict")


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        ("net", None, "allow"),
        (None, "/", "allow"),
        ("com", "/", None),
    ]
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/É?a#b",
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "review"),
        ("http://example.net#://example.org/", "example.net", "", "net", "allow"),
        ("http://example.network/", "example.network", "/", None, "review"),
        ("http://example.com/a\nb", "example.com", "/a\nb", None, "review"),
        ("example.org/es/", "", "", None, "review"),
        (None, "", "", None, "review"),
        (None, "", "", None, "review"),
        ("://org/" + "x" * 100_000, "org", "/" + "x" * 100_000, "org/", "allow"),
    ]
    assert classify_urls(
        spark, [case[0] for case in cases], rules, default="review"
    ) == Counter(cases)


def test_nested_rules_across_ranges_match_brute_force(spark, small_tasks):
    rng = random.Random(6)

    def generate_address(max_path_length):
        host = ".".join(rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 3)))
        return (
            host,
            ("/" + "".join(rng.choices("a/é😀", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    def find_longest_match(host, path):
        matching_rules = [
            (h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(
            matching_rules,
            key=lambda rule: (len(rule[0]), rule[1], rule[0]),
            default=(None, "allow"),
        )

    rules = [(*generate_address(4), rng.choice(["allow", "block"])) for _ in range(150)]
    addresses = [generate_address(7) for _ in range(2000)] + [("a.b", "/aa")] * 1000
    urls = [f"https://{host}{path}" for host, path in addresses]
    assert classify_urls(spark, urls, rules) == Counter(
        (url, *address, *find_longest_match(*address))
        for url, address in zip(urls, addresses, strict=True)
    )


def test_uses_default_verdict_without_rules(spark):
    assert classify_urls(spark, ["http://a/b"], []) == {
        ("http://a/b", "a", "/b", None, "allow"): 1
    }
