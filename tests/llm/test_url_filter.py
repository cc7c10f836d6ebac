"""Tests for site rules against hand-written cases and mined rules against a brute-force count. URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from supplyweave.llm import queries
from supplyweave.llm.url_filter import classify_urls, mine_rules
from tests.llm.support import assert_jvm_only_plan, read_generated_column, table
from tests.support.results import collect_records, rows

# Each case is a URL followed by its expected host, path, site rule and verdict.
SITE_RULE_CASES = [
    (
        "https://Shop.Example.COM/en/A?x=/b#c",
        "shop.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("x://net/fr/://y/", "net", "/fr/://y/", "net/fr/", "block"),
    ("http://É.example.net:80/es/\n", "É.example.net:80", "/es/\n", None, "allow"),
    (
        f"http://a.net/es/{'x/' * 20_000}",
        "a.net",
        f"/es/{'x/' * 20_000}",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, input_rows):
    pages_df = table(spark, input_rows, page_id=pa.int64(), url=pa.string())
    return pages_df.selectExpr(
        "*", "'other' AS host", "'other' AS rule", "'other' AS token"
    )


def make_labelled_urls_df(spark, input_rows):
    return table(spark, input_rows, url=pa.string(), blocked=pa.bool_())


def tokenize_url(url):
    parts = zip(
        ("host", "path", "query"),
        re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups(),
    )
    return {
        f"{name}={word}"
        for name, part in parts
        for word in re.findall("[a-z0-9]+", part)
    }


def test_site_rules_with_edge_case_rows_and_no_mined_rules(spark):
    input_rows = [
        *enumerate(case[0] for case in SITE_RULE_CASES),
        (0, SITE_RULE_CASES[0][0]),
        (None, None),
    ]
    empty_rules_df = mine_rules(make_labelled_urls_df(spark, []))
    expected = [
        (page_id, *SITE_RULE_CASES[-1 if page_id is None else page_id][1:])
        for page_id, _ in input_rows
    ]
    classified_df = classify_urls(
        make_pages_df(spark, input_rows), empty_rules_df, queries.SITE_RULES
    )
    assert Counter(
        rows(classified_df, "page_id", "host", "path", "rule", "verdict")
    ) == Counter(expected)
    assert rows(classify_urls(make_pages_df(spark, []), empty_rules_df)) == []


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    rng, examples = random.Random(1), {}
    for i in range(600):
        words = (
            rng.choice(["free", "news", "casino", "shop"]),
            rng.choice(["pills", "maps", "toys"]),
            rng.choice("ab"),
        )
        is_blocked = (
            words[0] == "casino"
            or words[:2] == ("free", "pills")
            or words == ("shop", "toys", "a")
        )
        examples["https://{}.example.org/{}/{n}?ref={}".format(*words, n=i)] = (
            is_blocked ^ (rng.random() < 0.01)
        )
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in examples.items():
        itemsets = [
            itemset
            for size in range(1, 8)
            for itemset in combinations(sorted(tokenize_url(url)), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    confident_itemsets = [
        itemset
        for itemset, count in blocked_counts.items()
        if count >= 10 and count / total_counts[itemset] >= 0.9
    ]
    minimal_itemsets = [
        itemset
        for itemset in confident_itemsets
        if not any(set(other) < set(itemset) for other in confident_itemsets)
    ]

    rules_df = mine_rules(
        make_labelled_urls_df(
            spark,
            [
                *examples.items(),
                *examples.items(),
                (None, True),
                ("http://a.org", None),
            ],
        )
    )
    assert {
        tuple(rule["tokens"]): (rule["support"], rule["confidence"])
        for rule in collect_records(rules_df)
    } == {
        itemset: pytest.approx(
            (blocked_counts[itemset], blocked_counts[itemset] / total_counts[itemset])
        )
        for itemset in minimal_itemsets
    }
    assert sorted(map(len, minimal_itemsets)) == [1, 2, 3]

    urls = [
        *examples,
        "http://m.casino.test/",
        "http://pills.test/free",
        "http://casino.com/",
    ]
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(urls)), rules_df, queries.SITE_RULES
    )
    expected_blocked = [
        any(set(itemset) <= tokenize_url(url) for itemset in minimal_itemsets)
        for url in urls[:-1]
    ]
    assert [
        verdict == "block" for _, verdict in rows(classified_df, "page_id", "verdict")
    ] == [*expected_blocked, False]
    assert_jvm_only_plan(classified_df)


def test_mines_long_frequent_pattern_without_combinatorial_explosion(spark):
    pattern = "/".join(f"part{i}" for i in range(60))
    examples = [
        (f"http://a.test/{pattern * (i % 3 == 0)}/{i}", i % 3 == 0) for i in range(90)
    ]
    rules = collect_records(mine_rules(make_labelled_urls_df(spark, examples)))
    assert [
        (len(rule["tokens"]), rule["support"], rule["confidence"]) for rule in rules
    ] == [(1, 30, 1.0)] * 60
    assert {rule["token"] for rule in rules} == {f"path=part{i}" for i in range(60)}


def test_long_patterns_blocked_only_together_yield_one_rule_per_token_pair(spark):
    path = "/".join(f"p{i}" for i in range(40))
    query = "&".join(f"q{i}" for i in range(20))
    examples = [
        (f"http://a.test/{n}/{path * (n % 3 != 1)}?{query * (n % 3 != 2)}", n % 3 == 0)
        for n in range(90)
    ]
    rules_df = mine_rules(make_labelled_urls_df(spark, examples))
    assert sorted(
        (*rule["tokens"], rule["support"], rule["confidence"])
        for rule in collect_records(rules_df)
    ) == sorted(
        (f"path=p{i}", f"query=q{j}", 30, 1.0) for i in range(40) for j in range(20)
    )
    classified_df = classify_urls(
        make_pages_df(
            spark, enumerate(["http://b.test/p39?q19", "http://b.test/p38/p39"])
        ),
        rules_df,
    )
    assert rows(classified_df, "page_id", "verdict") == [(0, "block"), (1, "allow")]


def test_prunes_rule_with_high_confidence_subset_two_tokens_shorter(spark):
    path_specs = [
        ("a/b", True, 200),
        ("a/b/c/d", True, 10),
        ("a/b/c", False, 5),
        ("a/b/d", False, 5),
    ]
    path_specs += [("a/c/d", False, 40), ("b/c/d", False, 40)]
    examples = [
        (f"http://x.test/{path}#{i}", is_blocked)
        for path, is_blocked, count in path_specs
        for i in range(count)
    ]
    assert [
        rule["tokens"]
        for rule in collect_records(mine_rules(make_labelled_urls_df(spark, examples)))
    ] == [["path=a", "path=b"]]


def test_url_verdicts_on_generated_pages(spark, generated_dir):
    urls = read_generated_column(generated_dir, "pages", "page_id", "url")
    result = collect_records(queries.url_verdicts(spark, generated_dir))
    assert sorted(row["page_id"] for row in result) == sorted(urls)
    for row in result:
        host, path = re.search("://([^/?#]*)([^?#]*)", urls[row["page_id"]]).groups()
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        assert (row["host"], row["path"], row["rule"]) == (
            host,
            path,
            max(matching_rules, key=len, default=None),
        )
        assert row["verdict"] == matching_rules.get(
            row["rule"], "block" if row["mined_rule"] else "allow"
        )
