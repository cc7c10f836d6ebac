"""URL filtering with association rules. A short list of site rules always takes precedence.

Spark's FP-growth finds sets of URL tokens that frequently co-occur with the label "blocked". Minimal itemsets that
meet the support and confidence thresholds become rules. Each rule is indexed by its rarest token, so a URL is
checked only against the rules indexed by its own tokens.

FP-growth enumerates every subset of a frequent itemset, so baskets are first reduced in two lossless ways.
A token that is a rule by itself cannot be part of another minimal rule, so it is dropped. Tokens that occur in exactly
the same URLs are interchangeable and never share a rule, so they are mined as one item and expanded afterwards.

This module uses only built-in Spark SQL and Spark ML.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from supplyweave.functions.sql import literal
from supplyweave.llm.corpus import ascii_lower, with_columns_once, materialize
from supplyweave.operators.relational import join_dimension, aggregate_by

_BLOCKED_LABEL = "label=blocked"


class SiteRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds a rule must meet. ``min_support`` is a fraction of the labelled URLs; ``min_count`` is absolute."""

    min_support: float = 0.005
    min_count: int = 10
    min_confidence: float = 0.9


def with_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the longest matching site ``rule`` and its ``site_verdict``.

    The host follows the first ``://``, with A-Z lower-cased. For a null URL or one without ``://``, host and path
    are empty. Ties on rule length are broken by the longer host, then by list order.
    """
    cases = [
        f"IF((host = {literal(host)} OR endswith(host, {literal('.' + host)})) AND startswith(path, {literal(path)}),"
        f" array({literal(host + path)}, {literal(verdict)}), NULL)"
        for verdict, host, path in sorted(
            site_rules, key=lambda rule: (-len(rule.host + rule.path), -len(rule.host))
        )
    ]
    match_expr = f"coalesce({', '.join([*cases, 'CAST(NULL AS ARRAY<STRING>)'])})"
    return with_columns_once(
        _parse_urls(pages.select("page_id", "url")), fitting=match_expr
    ).selectExpr(
        "page_id",
        "url",
        "host",
        "path",
        "fitting[0] AS rule",
        "fitting[1] AS site_verdict",
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine rules from (``url``, ``blocked``) rows.

    Output columns are ``tokens``, the rarest ``token``, ``support`` and ``confidence``. URLs are deduplicated, and
    a URL is blocked if any of its rows is. Rows with a null are ignored. If no URL is blocked, the result is empty.
    """
    non_null_rows = labelled_urls.dropna(subset=["url", "blocked"])
    urls = aggregate_by(
        non_null_rows, ["url"], "bool_or(CAST(blocked AS BOOLEAN)) AS blocked"
    )
    examples = materialize(_tokenize_urls(urls).select("url", "blocked", "url_tokens"))
    n_examples = examples.count()
    min_count = max(config.min_count, config.min_support * n_examples)
    occurrences = examples.selectExpr("url", "blocked", "explode(url_tokens) AS token")
    token_stats = aggregate_by(
        occurrences,
        ["token"],
        "count(*) AS urls",
        "count_if(blocked) AS support",
        "count_if(blocked) / count(*) AS confidence",
        "array(bit_xor(xxhash64(1, url)), bit_xor(xxhash64(2, url))) AS digest",
    )
    frequent_tokens = materialize(token_stats.filter(f"support >= {min_count}"))
    is_confident = f"confidence >= {literal(config.min_confidence)}"
    rules = frequent_tokens.filter(is_confident).selectExpr(
        "array(token) AS tokens", "support", "confidence"
    )
    low_confidence_tokens = frequent_tokens.filter(f"NOT {is_confident}")
    if not low_confidence_tokens.isEmpty():
        token_items = materialize(_map_tokens_to_items(low_confidence_tokens))
        itemsets = _mine_frequent_itemsets(
            join_dimension(occurrences, token_items, "token", "inner"), min_count
        )
        minimal_itemsets = materialize(
            _filter_minimal_itemsets(
                materialize(
                    itemsets.filter(f"support >= {min_count} AND {is_confident}")
                )
            )
        )
        rules = rules.unionByName(_expand_itemsets(minimal_itemsets, token_items))
    return materialize(
        _build_inverted_index(rules, frequent_tokens.select("token", "urls"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Classify each (``page_id``, ``url``) row, preserving duplicate rows and null ids.

    Columns: ``page_id``, ``host``, ``path`` and ``rule`` as in ``with_site_rules``; ``verdict``, taken from the site
    rule if any, else ``block`` if a mined rule matches, else ``allow``; and the best matching ``mined_rule`` with its
    ``confidence``. Mined rules are ranked by confidence, then support. Other input columns are ignored.
    """
    best_rule_expr = (
        "min(struct(-confidence AS doubt, -support, array_join(tokens, ' & ') AS name))"
    )
    best_matches = aggregate_by(
        _match_rules(_tokenize_urls(pages.select("url").distinct()), rules),
        ["url"],
        f"{best_rule_expr}.name AS mined_rule",
        f"-{best_rule_expr}.doubt AS confidence",
    )
    return join_dimension(
        with_site_rules(pages, site_rules), best_matches, "url"
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(site_verdict, IF(mined_rule IS NULL, 'allow', 'block')) AS verdict",
        "mined_rule",
        "confidence",
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    def extract_part(group: int) -> str:
        return (
            f"regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)([^#]*)', {group})"
        )

    return with_columns_once(
        df,
        host=ascii_lower(extract_part(1)),
        path=extract_part(2),
        query=extract_part(3),
    )


def _tokenize_urls(df: DataFrame) -> DataFrame:
    """Add ``url_tokens``: the distinct words in the host, path and query, each prefixed with its URL component."""
    word_pattern = literal(r"[\p{L}\p{N}]+")
    token_exprs = (
        f"transform(regexp_extract_all({ascii_lower(part)}, {word_pattern}, 0), word -> '{part}=' || word)"
        for part in ("host", "path", "query")
    )
    return with_columns_once(
        _parse_urls(df), url_tokens=f"array_distinct(concat({', '.join(token_exprs)}))"
    )


def _map_tokens_to_items(tokens: DataFrame) -> DataFrame:
    """Map each ``token`` to an ``item``: the smallest token with the same URL set, by count and 128-bit digest."""
    canonical_tokens = aggregate_by(tokens, ["urls", "digest"], "min(token) AS item")
    return join_dimension(tokens, canonical_tokens, ["urls", "digest"]).select(
        "token", "item"
    )


def _mine_frequent_itemsets(occurrences: DataFrame, min_count: float) -> DataFrame:
    """Return itemsets in at least ``min_count`` URLs, with ``support`` and ``confidence`` for the blocked label."""
    url_items = aggregate_by(
        occurrences, ["url", "blocked"], "collect_set(item) AS items"
    )
    baskets = materialize(
        url_items.selectExpr(
            f"IF(blocked, array_append(items, '{_BLOCKED_LABEL}'), items) AS items"
        )
    )
    fp_growth = FPGrowth(minSupport=min((min_count - 0.5) / baskets.count(), 1.0))
    has_label = f"array_contains(members, '{_BLOCKED_LABEL}')"
    return aggregate_by(
        fp_growth.fit(baskets).freqItemsets.withColumnRenamed("items", "members"),
        [f"array_sort(array_remove(members, '{_BLOCKED_LABEL}')) AS items"],
        f"sum(IF({has_label}, freq, 0)) AS support",
        f"sum(IF({has_label}, freq, 0)) / sum(IF({has_label}, NULL, freq)) AS confidence",
    )


def _filter_minimal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Keep the high-confidence itemsets that have no high-confidence proper subset.

    Most redundant itemsets have such a subset with one item fewer. Confidence is not monotonic in itemset size, so
    the remaining candidates are also compared with each other.
    """
    subsets = itemsets.selectExpr(
        "items", "explode(transform(items, item -> array_remove(items, item))) AS part"
    )
    redundant = subsets.join(itemsets.selectExpr("items AS part"), "part", "left_semi")
    candidates = materialize(itemsets.join(redundant, "items", "left_anti"))
    pairs = join_dimension(
        candidates.selectExpr("items", "explode(items) AS item"),
        candidates.selectExpr("items AS part", "items[0] AS item"),
        "item",
        "inner",
    )
    return candidates.join(
        pairs.filter("part != items AND size(array_except(part, items)) = 0"),
        "items",
        "left_anti",
    )


def _expand_itemsets(itemsets: DataFrame, token_items: DataFrame) -> DataFrame:
    """Expand each itemset into rules by taking the Cartesian product of its items' tokens."""
    rules = itemsets.selectExpr("*", "CAST(array() AS ARRAY<STRING>) AS tokens")
    for i in range(itemsets.selectExpr("max(size(items))").first()[0] or 0):
        rules = join_dimension(
            rules.selectExpr("*", f"get(items, {i}) AS item"), token_items, "item"
        ).selectExpr(
            "items",
            "support",
            "confidence",
            "array_compact(array_append(tokens, token)) AS tokens",
        )
    return rules.selectExpr("array_sort(tokens) AS tokens", "support", "confidence")


def _build_inverted_index(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Index each rule by its rarest token, the one that occurs in the fewest URLs."""
    rule_tokens = join_dimension(
        rules.selectExpr("*", "explode(tokens) AS token"), token_counts, "token"
    )
    index = aggregate_by(
        rule_tokens,
        ["tokens", "support", "confidence"],
        "min(struct(urls, token)).token AS token",
    )
    return index.select("tokens", "token", "support", "confidence")


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each URL to every rule whose tokens all occur in that URL."""
    url_tokens = urls.selectExpr("*", "explode(url_tokens) AS token")
    return join_dimension(url_tokens, rules, "token", "inner").filter(
        "size(array_except(tokens, url_tokens)) = 0"
    )
