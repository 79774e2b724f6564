import random
import re

import pytest
from pyspark.sql import functions as F

from shoalmesh.llm.queries import SITE_RULES
from shoalmesh.llm.urls import PatternRule, SiteRule, classify_urls
from tests.llm.corpora import table

# All URLs in this file are synthetic test data.
URL_CASES = {
    "https://A.Example.NET/en/1?x#y": (
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
    "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "https://example.net?to=/en/": ("example.net", "", None, "allow"),
    "https://example.net:80/": ("example.net:80", "/", None, "allow"),
    "ftp://net/": ("net", "/", "net/", "block"),
    "http://Éplanet/a.net/": ("Éplanet", "/a.net/", None, "allow"),
    "http://example.com/de/\nx": ("example.com", "/de/\nx", "example.com/de/", "block"),
    "http://ads.example.org/fr/": ("ads.example.org", "/fr/", "org/fr/", "allow"),
    "http://ads.example.org/es/": ("ads.example.org", "/es/", None, "block"),
    "http://roads.example.org/a.exe.html": (
        "roads.example.org",
        "/a.exe.html",
        None,
        "allow",
    ),
    "x?u=http://b.net/c://d": ("b.net", "/c://d", "net/", "block"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def test_url_parsing_and_rule_precedence(spark):
    duplicated_pages = make_pages(spark, [*URL_CASES, *URL_CASES]).withColumns(
        {"host": F.lit(1), "token": F.lit(2)}
    )

    classified = classify_urls(duplicated_pages, SITE_RULES).collect()

    assert len(classified) == 2 * len(URL_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == URL_CASES


def test_pattern_index_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = ["ab", "b", "c1", "AB", "/", ".", "-", "?"]

    def generate_string(max_fragments, extra_fragments=()):
        return "".join(
            rng.choices([*fragments, *extra_fragments], k=rng.randint(3, max_fragments))
        )

    def to_regex(pattern):
        body = (
            re.escape(pattern.strip("|"))
            .replace(r"\*", ".*")
            .replace(r"\^", r"([^\w.%-]|$)")
        )
        start_anchor = {2: r"://([^/?#]*\.)?", 1: "^", 0: ""}[
            len(pattern) - len(pattern.lstrip("|"))
        ]
        return re.compile(
            start_anchor + body + "$" * pattern.endswith("|"), re.IGNORECASE
        )

    prefixes = ["", "", "||", "|http://"]
    suffixes = ["", "", "|"]
    patterns = {
        rng.choice(prefixes) + generate_string(6, "*^") + rng.choice(suffixes)
        for _ in range(300)
    }
    rules = [
        PatternRule(pattern, allow=rng.random() < 0.3) for pattern in sorted(patterns)
    ]
    rules.sort(key=lambda rule: (-len(rule.pattern), rule.allow))
    compiled = [(rule.pattern, to_regex(rule.pattern)) for rule in rules]
    urls = [f"http://{generate_string(12)}" for _ in range(1000)]

    classified = classify_urls(make_pages(spark, urls), patterns=rules).collect()

    assert len({row.pattern for row in classified}) > 30
    for row in classified:
        assert row.pattern == next(
            (pattern for pattern, regex in compiled if regex.search(row.url)), None
        )


def test_path_prefix_rules_site_wide_rules_and_ties(spark):
    site_rules = [
        SiteRule("a.org", "/do"),
        SiteRule("B.org", allow=True),
        SiteRule("b.org"),
    ]
    urls = ["x://a.org/docs", "x://b.org", "x://b.organ/"]

    classified = (
        classify_urls(make_pages(spark, urls), site_rules, patterns=[])
        .orderBy("url")
        .collect()
    )

    assert [row.verdict for row in classified] == ["block", "block", "allow"]


def test_wildcards_avoid_catastrophic_backtracking_on_long_url(spark):
    pages = make_pages(spark, ["http://h/" + "a/" * 200_000])

    assert (
        classify_urls(pages, patterns=[PatternRule("/a/*a*a*b")]).first().verdict
        == "allow"
    )


def test_empty_input_no_rules_and_malformed_rule(spark):
    assert classify_urls(make_pages(spark, []), SITE_RULES).count() == 0
    assert (
        classify_urls(make_pages(spark, ["http://a.net/"]), patterns=[]).first().verdict
        == "allow"
    )
    with pytest.raises(ValueError, match="absolute path"):
        SiteRule("a.org", "docs")
