"""Test URL rules against brute force and aliases against hand-written cases. All sites are fictional."""

from __future__ import annotations

import re
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CLASHING_COLUMNS, read_rows
from tests.support.compare import assert_rows_equal
from tests.support.rows import create_df
from tillhouse.llm import urls
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import RULE_SCHEMA, classify_urls

PAGE_SCHEMA = "page_id long, url string, html string"


def expected_verdict(url: str | None, rules: list[tuple] = URL_RULES) -> tuple:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def run_url_filter(
    spark,
    pages: list[tuple],
    rules: list[tuple] = URL_RULES,
    redirects: list[tuple] = (),
):
    extra_cols = {
        name: F.lit(name)
        for name in [*CLASHING_COLUMNS, "host", "rule", "verdict", "target"]
    }
    redirects_df = create_df(spark, "url string, target string", redirects)
    pages_df = create_df(spark, PAGE_SCHEMA, pages).withColumns(extra_cols)
    return classify_urls(pages_df, create_df(spark, RULE_SCHEMA, rules), redirects_df)


def test_query_matches_brute_force(spark, medium_dir, built_ins_only):
    expected = [
        (n, *expected_verdict(url))
        for n, url in read_rows(medium_dir, "pages", "page_id", "url")
    ]
    assert_rows_equal(
        [row[:5] for row in url_verdicts(spark, medium_dir).collect()], expected
    )


def test_edge_case_urls_and_duplicate_rows_match_brute_force(spark):
    edge_cases = [
        None,
        "",
        "a.net/",
        "://",
        "x://NET/",
        "http://b.net",
        "http://internet/",
        "h://É.NET/É",
    ]
    edge_cases += [
        "http://a.net:80/x",
        "http://EXAMPLE.net/en/#/",
        "http://myexample.net/en/",
    ]
    edge_cases += ["h://a\n.net/\n"]
    edge_cases += [
        "go?to=http://a.org/fr/x?y://z",
        "http://example.com/DE/",
        f"h://{'a.' * 50_000}net/",
    ]
    pages = [(n, url, None) for n, url in enumerate(edge_cases)]
    pages += [(None, "http://c.net/", "<" * 100_000)] * 2
    expected = [(page_id, *expected_verdict(url)) for page_id, url, _ in pages]
    assert_rows_equal(
        [row[:5] for row in run_url_filter(spark, pages).collect()], expected
    )
    assert run_url_filter(spark, []).isEmpty()


def test_domain_with_many_nested_rules_matches_brute_force_without_broadcast_joins(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rules = [
        ("a.com", f"/é😀{n}", "allow" if n % 3 else "block") for n in range(0, 1000, 2)
    ]
    rules += [("a.com", "", "block")]
    pages = [(n, f"http://b.a.com/é😀{n}", None) for n in range(1500)]
    expected = [(page_id, *expected_verdict(url, rules)) for page_id, url, _ in pages]
    assert_rows_equal(
        [row[:5] for row in run_url_filter(spark, pages, rules).collect()], expected
    )


def test_block_verdict_propagates_to_aliases_unless_an_allow_rule_applies(spark):
    def make_canonical_link(target: str) -> str:
        return f"<head><LINK href='{target}' REL=canonical></head>"

    cases = [
        ("http://a.com/1", make_canonical_link("//spam.net/x?a=1&amp;b=2"), "block"),
        (
            "http://a.com/deep/2",
            '<meta http-equiv="Refresh" content="0; URL=../1/">',
            "block",
        ),
        ("https://www.a.com/1?utm_source=feed#top", None, "block"),
        ("http://short.com/3", None, "block"),
        (
            "http://a.com/4",
            f"<!-- {make_canonical_link('/1')} --><script>{make_canonical_link('/1')}",
            "allow",
        ),
        ("http://a.com/5", '<link rel="stylesheet" href="/1"><a href="/1">', "allow"),
        ("http://b.org/fr/", make_canonical_link("http://mirror.net/y"), "allow"),
        ("http://mirror.net/y", None, "block"),
        ("http://c.com/", make_canonical_link("http://mirror.net/y"), "allow"),
        (None, make_canonical_link("http://spam.net/x?a=1&b=2"), "allow"),
    ]
    redirects = [
        ("http://short.com/3", "/uncrawled"),
        ("http://short.com/uncrawled", "/3"),
    ]
    redirects += [
        ("http://short.com/uncrawled", "http://spam.net/x?a=1&b=2"),
        (None, None),
    ]
    actual = run_url_filter(
        spark, [(n, *case[:2]) for n, case in enumerate(cases)], redirects=redirects
    )
    actual = sorted(actual.collect())
    assert [row.verdict for row in actual] == [case[2] for case in cases]
    assert (actual[0].rule, actual[0].alias_rule, actual[8].alias_rule) == (
        None,
        "net/",
        "org/fr/",
    )


def test_allow_rule_wins_ties_and_unknown_verdicts_are_rejected(spark):
    rules = [("A.com", "/", "block"), ("a.com", "/", "allow"), (None, "/x", "block")]
    assert run_url_filter(spark, [(1, "http://a.com/x", None)], rules).first()[3:5] == (
        "a.com/",
        "allow",
    )
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, [], [("a.com", "/", "deny")])


def test_relative_url_resolution_matches_urljoin(spark):
    base_url = "http://a.com/b/c/d?q"
    references = ["", *"g ./g g/ /g //g.com ?y #s .. ../../../g g/./h/../i".split()]
    pairs = [(reference, urljoin(base_url, reference)) for reference in references]
    df = create_df(spark, "reference string, joined string", pairs)
    resolved = urls.address(urls.resolve_url(F.lit(base_url), F.col("reference")))
    assert (
        df.select(resolved).collect()
        == df.select(urls.address(F.col("joined"))).collect()
    )
