"""Tests for URL classification with site rules and mined token rules. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.url_rules import SiteRule, TokenRule, classify_urls, mine_rules
from tallyhouse.runtime.tables import create_literal_df
from tests.llm.support import read
from tests.support import assert_rows_equal, physical_plan

LABELLED_URL_SCHEMA = "url string, bad boolean"


def test_longest_site_rule_takes_precedence_over_mined_rules(spark):
    long_host = "a." * 20_000 + "com"
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        (
            "http://badexample.org/es/pills",
            "badexample.org",
            "/es/pills",
            "org/",
            "allow",
        ),
        ("http://example.org?a=/es/", "example.org", "", None, "allow"),
        ("http://com/de/#://x.org/", "com", "/de/", "com/de/", "block"),
        ("http://Ä.com/DE/\nx", "Ä.com", "/DE/\nx", None, "allow"),
        ("http://x.com:80/de/", "x.com:80", "/de/", None, "allow"),
        (f"http://{long_host}/fr/", long_host, "/fr/", "com/fr/", "allow"),
        *[("http://x.net/Pills", "x.net", "/Pills", None, "block")] * 2,
        *[
            (url, "", "", None, "allow")
            for url in (None, "", "example.org/es/pills", "://")
        ],
    ]
    pages_df = create_literal_df(
        spark, [(row[0], 1, 2) for row in expected], "url string, host int, verdict int"
    )
    classified_df = classify_urls(
        pages_df, queries.SITE_RULES, [TokenRule(("path:pills",), 9, 1.0)]
    )
    assert_rows_equal(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )
    assert "Exchange" not in physical_plan(classified_df)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [SiteRule("allow", "a.net", "/"), SiteRule("block", "net", "/xy")]
    assert (
        classify_urls(
            create_literal_df(spark, [("ftp://a.net/xy",)], "url string"), rules, []
        )
        .first()
        .verdict
        == "block"
    )


def test_mining_finds_minimal_high_confidence_itemsets(spark):
    def make_url_rows(
        host: str, path: str, is_bad: bool | None, count: int
    ) -> list[tuple]:
        return [(f"http://{host}.test/{path}/{i}", is_bad) for i in range(count)]

    rows = [
        *make_url_rows("cheap", "pills", True, 20),
        *make_url_rows("cheap", "flights", False, 30),
        *make_url_rows("clinic", "pills", False, 30),
        *make_url_rows("casino", "flights", True, 18),
        *make_url_rows("casino", "flights", False, 2),
        *make_url_rows("rare", "flights", True, 3),
        *make_url_rows("casino", "flights", None, 50),
        (None, True),
    ]
    assert mine_rules(create_literal_df(spark, rows, LABELLED_URL_SCHEMA)) == [
        TokenRule(("host:cheap", "path:pills"), 20, 1.0),
        TokenRule(("host:casino",), 18, 0.9),
    ]


@pytest.mark.parametrize("words", [10, 300])
def test_shared_tracking_parameters_do_not_mask_rules(spark, words):
    tracking_params = "&".join(f"t{i}" for i in range(words))
    rows = [
        *[(f"http://cheap.test/pills?{tracking_params}", True)] * 20,
        *[
            (f"http://cheap.test/flights?{tracking_params}", False),
            (f"http://clinic.test/pills?{tracking_params}", False),
        ]
        * 10,
        *[("http://cheap.test/flights", False), ("http://clinic.test/pills", False)]
        * 20,
    ]
    pages_df = create_literal_df(spark, rows, LABELLED_URL_SCHEMA)
    rules = mine_rules(pages_df)
    assert rules == [TokenRule(("host:cheap", "path:pills"), 20, 1.0)]
    assert all(
        row.bad == (row.verdict == "block")
        for row in classify_urls(pages_df, [], rules).collect()
    )


@pytest.mark.parametrize("words", [7, 18])
def test_mined_rules_match_brute_force(spark, words):
    rng = random.Random(words)
    rows = []
    url_counts = Counter()
    support = Counter()
    for _ in range(400):
        path_words = {f"w{i}" for i in range(words) if rng.random() < 0.55}
        path_words |= {"twin"} if "w0" in path_words else set()
        path_words |= {"casino"} if rng.random() < 0.05 else set()
        is_bad = (
            "casino" in path_words
            or {"w0", "w1"} <= path_words
            or {"w2", "w3", "w4"} <= path_words
        )
        rows.append(("http://test/" + "/".join(sorted(path_words)), is_bad))
        tokens = sorted(["host:test", *[f"path:{word}" for word in path_words]])
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        url_counts.update(itemsets)
        support.update(itemsets if is_bad else [])
    qualifying = {
        itemset
        for itemset, count in support.items()
        if count >= 8 and count / url_counts[itemset] >= 0.8
    }
    minimal = [
        itemset
        for itemset in qualifying
        if not any(
            set(combinations(itemset, size)) & qualifying
            for size in range(len(itemset))
        )
    ]
    assert set(map(len, minimal)) == {1, 2, 3}
    expected = [
        TokenRule(itemset, support[itemset], support[itemset] / url_counts[itemset])
        for itemset in minimal
    ]
    assert Counter(
        mine_rules(create_literal_df(spark, rows, LABELLED_URL_SCHEMA))
    ) == Counter(expected)


def test_long_repeated_url_does_not_cause_combinatorial_explosion(spark):
    url = "http://spam/" + "/".join(f"w{i}" for i in range(60))
    rules = mine_rules(
        create_literal_df(spark, [(url, True)] * 50, LABELLED_URL_SCHEMA)
    )
    assert rules and all(len(rule.tokens) == 1 and rule.support == 50 for rule in rules)


def test_empty_input_returns_no_rules_or_verdicts(spark):
    empty_df = create_literal_df(spark, [], LABELLED_URL_SCHEMA)
    assert mine_rules(empty_df) == [] and classify_urls(empty_df, [], []).count() == 0


def test_classifies_every_sample_page(spark, sample):
    verdicts = queries.url_verdicts(spark, sample.folder).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        page["page_id"] for page in read(sample, "pages")
    )
    for row in verdicts:
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.SITE_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        }
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict == matching_rules.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
