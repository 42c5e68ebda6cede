"""Tests for the URL rule trie against a linear scan of all rules. All URLs are synthetic."""

import random

import pytest

from tests.llm.support import table
from tests.support import collect_sorted_tuples
from trendmill.llm.queries import URL_RULES
from trendmill.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, with_url_verdicts


def get_url_verdicts(spark, urls, rules, **options):
    pages = table(spark, list(enumerate(urls)), "page_id long, url string")
    verdicts = with_url_verdicts(pages, table(spark, rules, RULES_SCHEMA), **options)
    return [
        row[1:] for row in collect_sorted_tuples(verdicts, "page_id", "rule", "verdict")
    ]


@pytest.mark.parametrize("trie_bytes", [10_000, 600])
def test_longest_rule_matches_with_single_or_multiple_tries(spark, trie_bytes):
    rng = random.Random(6)

    def random_address(max_labels):
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices(["x", "y", "/"], k=rng.randint(0, max_labels + 1))
        )

    rules = [(*random_address(3), rng.choice([ALLOW, BLOCK])) for _ in range(120)]
    addresses = [random_address(4) for _ in range(1500)]
    expected = []
    for host, path in addresses:
        matches = [
            (
                len(domain + prefix),
                len(domain),
                verdict == BLOCK,
                domain + prefix,
                verdict,
            )
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(max(matches)[-2:] if matches else (None, ALLOW))
    urls = [f"https://{host}{path}?q" for host, path in addresses]
    assert get_url_verdicts(spark, urls, rules, trie_bytes=trie_bytes) == expected


def test_port_userinfo_or_missing_path_does_not_bypass_rules(spark):
    cases = {
        "http://WWW.Example.NET/en/1": ("example.net/en/", ALLOW),
        "http://example.net/english": ("net/", BLOCK),
        "http://example.net": (None, BLOCK),
        "http://me@example.net.:8080/x": (None, BLOCK),
        "http://example.net:8080/en/": (None, ALLOW),
        "http://example.net@example.org/": (None, ALLOW),
        None: (None, ALLOW),
    }
    assert get_url_verdicts(spark, cases, URL_RULES) == list(cases.values())


def test_empty_rules_use_default_and_invalid_rule_raises(spark):
    assert get_url_verdicts(spark, ["http://a/"], [], default=BLOCK) == [(None, BLOCK)]
    assert get_url_verdicts(spark, ["http://a"], [("A", None, BLOCK)]) == [("a", BLOCK)]
    with pytest.raises(ValueError, match="not a rule"):
        get_url_verdicts(spark, ["http://a/"], [("a", "/", "deny")])
