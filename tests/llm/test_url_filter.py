"""Tests for URL filtering with site rules and mined association rules. All URLs are synthetic."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from stockalign.llm import url_filter
from stockalign.llm.queries import SITE_RULES, url_verdicts
from stockalign.llm.url_filter import (
    MiningConfig,
    SiteRule,
    filter_urls,
    mine_url_rules,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df

LABELLED_SCHEMA = "url string, verdict string"


@pytest.fixture(scope="module")
def no_rules(spark):
    return mine_url_rules(create_df(spark, LABELLED_SCHEMA, []))


def create_pages_df(spark, urls):
    return create_df(spark, "page_id long, url string", enumerate(urls))


def test_parses_host_and_path_and_applies_longest_matching_site_rule(spark, no_rules):
    cases = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://A.Example.ORG/es/X?y=/z#w": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            "block",
        ),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/a://b\nc": ("É.com", "/de/a://b\nc", "com/de/", "block"),
        "://com:80/de/": ("com:80", "/de/", None, "allow"),
        "://com/fr/"
        + "a/" * 50_000: ("com", "/fr/" + "a/" * 50_000, "com/fr/", "allow"),
    }
    result_df = filter_urls(create_pages_df(spark, cases), no_rules, SITE_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert to_multiset(result_df) == to_multiset(
        (url, *expected) for url, expected in cases.items()
    )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(0)
    url_parts = [
        (rng.choice(["free", "news", "shop"]), rng.choice(["bets", "maps", "toys"]))
        for _ in range(300)
    ]
    examples = [
        (
            {f"host:{host}", f"path:{path}"},
            "block" if (host, path) == ("free", "bets") or host == "shop" else "allow",
        )
        for host, path in url_parts
    ]
    confident_rules = {}
    for tokens, verdict in {
        (itemset, v)
        for basket, v in examples
        for n in (1, 2)
        for itemset in combinations(sorted(basket), n)
    }:
        verdicts = [label for basket, label in examples if basket >= set(tokens)]
        if verdicts.count(verdict) >= 0.9 * len(verdicts):
            confident_rules[tokens] = (
                verdict,
                verdicts.count(verdict) / len(verdicts),
                verdicts.count(verdict) / 300,
            )
    minimal_rules = {
        t: rule
        for t, rule in confident_rules.items()
        if len(t) == 1 or not {t[:1], t[1:]} & confident_rules.keys()
    }

    rows = [
        (f"http://{host}/{path}/{n}", examples[n][1])
        for n, (host, path) in enumerate(url_parts)
    ]
    rules_df = mine_url_rules(
        create_df(
            spark, LABELLED_SCHEMA, [*rows, (None, "block"), ("http://free/", None)]
        )
    )
    mined_rules = {
        tuple(row.tokens): (row.verdict, row.confidence, row.support)
        for row in rules_df.collect()
    }
    assert mined_rules == minimal_rules
    assert mined_rules["host:free", "path:bets"][0] == "block"

    unseen_urls = [
        "http://www.free.test/new/bets",
        "http://free.test/",
        "http://other.test/bets",
        "http://news.shop/",
    ]
    verdicts = [
        row["verdict"]
        for row in collect_sorted_by_id(
            filter_urls(create_pages_df(spark, unseen_urls), rules_df), "page_id"
        )
    ]
    assert verdicts == ["block", "allow", "allow", "block"]


def test_mines_rules_from_digits_query_strings_and_fragments(spark):
    blocked_urls = [
        "http://203/",
        "http://a.test/77",
        "http://a.test/?ref",
        "http://a.test/#promo?",
    ]
    rows = [(url, "block") for url in blocked_urls] * 3 + [
        ("http://a.test/", "allow")
    ] * 9
    rules_df = mine_url_rules(create_df(spark, LABELLED_SCHEMA, rows))
    cases = {
        "http://203.0.113.9/": ("host:203", "block"),
        "http://b.test/item77": ("path:77", "block"),
        "http://b.test?x=1&REF=2": ("query:ref", "block"),
        "http://b.test/?x#promo": ("fragment:promo", "block"),
        "http://b.test/ref/203?promo#ref": (None, "allow"),
    }
    result_df = filter_urls(create_pages_df(spark, cases), rules_df).select(
        "url", "mined_rule", "verdict"
    )
    assert to_multiset(result_df) == to_multiset(
        (url, *expected) for url, expected in cases.items()
    )


def test_long_frequent_url_yields_only_single_token_rules(spark):
    words = set(generate_words(0, 200))
    frequent_url = "http://hot.test/" + "/".join(words)
    rows = (
        [(frequent_url, "block")] * 48
        + [(frequent_url, "allow")] * 2
        + [("http://fine.test/", "allow")] * 100
    )
    rules = (
        mine_url_rules(create_df(spark, LABELLED_SCHEMA, rows))
        .filter("verdict = 'block'")
        .collect()
    )
    assert sorted(rule.tokens for rule in rules) == sorted(
        [["host:hot"], *([f"path:{word}"] for word in words)]
    )


@pytest.mark.parametrize(("basket_size", "broadcast_bytes"), [(3, 0), (10, 1 << 20)])
def test_rules_of_any_length_match_brute_force_across_basket_sizes_and_broadcast_limits(
    spark, monkeypatch, basket_size, broadcast_bytes
):
    monkeypatch.setattr(url_filter, "_MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    paths = [set(rng.sample("abcdef", rng.randint(1, 5))) for _ in range(400)]
    examples = [
        (path, "block" if path >= set("abc") or rng.random() < 0.05 else "allow")
        for path in paths
    ]
    confident_rules = {}
    for words in (
        frozenset(itemset)
        for size in range(1, 7)
        for itemset in combinations("abcdef", size)
    ):
        verdicts = [verdict for path, verdict in examples if path >= words]
        for verdict in set(verdicts):
            if (
                verdicts.count(verdict) >= 40
                and (confidence := verdicts.count(verdict) / len(verdicts)) >= 0.9
            ):
                confident_rules[words, verdict] = confidence
    minimal_rules = {
        (" ".join(f"path:{word}" for word in sorted(words)), verdict, confidence)
        for (words, verdict), confidence in confident_rules.items()
        if not any(
            itemset < words and v == verdict and c >= confidence
            for (itemset, v), c in confident_rules.items()
        )
    }

    rows = [("http:///" + "/".join(path), verdict) for path, verdict in examples]
    rules = mine_url_rules(
        create_df(spark, LABELLED_SCHEMA, rows),
        MiningConfig(min_urls=40, basket_size=basket_size),
    ).collect()
    assert sorted(
        (" ".join(rule.tokens), rule.verdict, rule.confidence) for rule in rules
    ) == sorted(minimal_rules)
    assert ("path:a path:b path:c", "block", 1.0) in minimal_rules


def test_handles_tied_rules_duplicates_conflicting_columns_and_empty_input(
    spark, no_rules
):
    tied_rules = [SiteRule("block", "test", "/"), SiteRule("allow", "test", "/")]
    pages_df = create_df(
        spark, "page_id long, url string", [(None, "http://a.test/")] * 2
    )
    result_df = filter_urls(
        with_conflicting_columns(
            pages_df, "host", "rule", "tokens", "url_tokens", "key"
        ),
        no_rules,
        tied_rules,
    )
    expected = [(None, "a.test", "block", "extra")] * 2
    assert to_multiset(
        result_df.select("page_id", "host", "verdict", "url_tokens")
    ) == to_multiset(expected)
    assert filter_urls(create_pages_df(spark, []), no_rules).isEmpty()


def test_mined_rules_block_only_suspicious_hosts_without_python_udfs(
    spark, medium_dir, capsys
):
    verdicts_df = url_verdicts(spark, medium_dir)
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
    blocked_hosts = [
        row.host
        for row in verdicts_df.filter("rule IS NULL AND verdict = 'block'").collect()
    ]
    assert blocked_hosts and all("-" in host for host in blocked_hosts)
