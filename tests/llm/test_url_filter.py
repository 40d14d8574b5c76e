"""Test URL rules and host reputation scoring. All hosts and pages are synthetic."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql.functions import lit

from adtally.llm import jobs
from adtally.llm.url_filter import (
    apply_url_rules,
    filter_urls,
    build_link_edges,
    propagate_reputation,
    build_republishing_edges,
)
from tests.llm.support import SAMPLE_DIR, read_sample_rows, table
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/page">text</a>' for host in hosts)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://Www.EXAMPLE.org/es/1?q=/x",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/123#top",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("https://example.org?to=http://a.com/de/", "example.org", "", None, None),
        ("ftp://É.com/de/\nx", "É.com", "/de/\nx", "com/de/", "block"),
        ("://com/fr/", "com", "/fr/", "com/fr/", "allow"),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]

    assert_same_rows(
        apply_url_rules(table(spark, expected, "url string"), jobs.URL_RULES), expected
    )


def test_builds_edges_from_external_links_and_republished_articles(spark):
    links = """<A class=x HREF='//B.net/x'>b</A><a\nhref=http://b.net>b</a><a href="/own">o</a><a href="http://a.net/">a
        </a><img src="http://img.net/"><a data-href="http://no.net/">n</a><a href="mailto:x@y.z">m</a>"""
    article = f"<article>{'story ' * 50}</article>"
    rows = [
        (1, "a.net", links),
        (2, "a.net", links + article),
        (3, "c.net", article),
        (4, "", links),
        (5, "d", None),
    ]
    pages_df = table(spark, rows, "page_id long, host string, html string")

    assert_same_rows(build_link_edges(pages_df), [("a.net", "b.net", 2)])
    assert_same_rows(build_republishing_edges(pages_df), [("c.net", "a.net", 1)])


def test_reputation_scores_match_numpy_power_iteration(spark):
    rng, n_hosts = random.Random(1), 30
    edges = [
        (
            rng.randrange(n_hosts),
            rng.choice([0, rng.randrange(n_hosts)]),
            rng.randint(1, 5),
        )
        for _ in range(90)
    ]
    seeds = {"allow": [1, 2, 3], "block": [0, 4]}
    weights = np.zeros((n_hosts, n_hosts))
    for source, target, weight in edges:
        weights[source, target] += weight

    def compute_page_rank(
        adjacency: np.ndarray, seed_hosts: list[int], excluded_hosts: list[int]
    ) -> np.ndarray:
        transitions = adjacency / np.maximum(adjacency.sum(axis=1, keepdims=True), 1)
        transitions[:, excluded_hosts] = 0
        scores = restart = (
            np.isin(np.arange(n_hosts), seed_hosts) * 0.15 / len(seed_hosts)
        )
        for _ in range(7):
            scores = restart + 0.85 * scores @ transitions
        return scores

    edge_rows = [
        (str(source), str(target), weight) for source, target, weight in edges
    ] + [(None, "1", 1), ("1", "2", 0)]
    seed_rows = [
        (str(host), verdict) for verdict in seeds for host in seeds[verdict]
    ] + [("0", "allow"), (None, "block")]
    result_df = propagate_reputation(
        table(spark, edge_rows, "source string, target string, weight long"),
        table(spark, seed_rows, "host string, verdict string"),
        steps=7,
    )

    expected_scores = zip(
        compute_page_rank(weights, *seeds.values()),
        compute_page_rank(weights.T, *reversed(seeds.values())),
    )
    assert_same_rows(
        result_df.drop("suspicion"),
        [
            (str(host), *host_scores)
            for host, host_scores in enumerate(expected_scores)
            if any(host_scores)
        ],
    )


def test_blocks_hosts_linking_to_spam_and_allows_trusted_hosts(spark):
    rows = [
        (1, "http://library.org/", make_html_links("news.net"), "allow"),
        (
            2,
            "http://news.net/",
            make_html_links("library.org", "casino-win.net"),
            "allow",
        ),
        (3, "http://casino-win.net/", "", "block"),
        (4, "http://cheap-pills.com/fr/", None, "allow"),
        (
            5,
            "http://farm.net/",
            make_html_links("casino-win.net", "cheap-pills.com", "library.org"),
            "block",
        ),
        (
            6,
            "http://doorway.net/",
            "<p>filler</p>" * 50_000 + make_html_links("farm.net"),
            "block",
        ),
        (7, "http://doorway.net/other", None, "block"),
        (7, "http://doorway.net/other", None, "block"),
        (None, "http://roads.net/", "<a " * 5_000, "allow"),
        (9, None, make_html_links("casino-win.net"), "allow"),
    ]
    pages_df = table(spark, rows, f"{PAGES_SCHEMA}, expected string").withColumns(
        {"host": lit(1), "trust": lit("x")}
    )

    result_df = filter_urls(pages_df, jobs.URL_RULES).select(
        "url", "verdict", "expected"
    )

    assert_same_rows(
        result_df, [(url, verdict, verdict) for _, url, _, verdict in rows]
    )


def test_classifies_every_sample_page(spark):
    result = jobs.classify_page_urls(spark, SAMPLE_DIR).collect()

    assert sorted(row.page_id for row in result) == sorted(
        row["page_id"] for row in read_sample_rows("pages")
    )
    assert {row.verdict for row in result if row.rule is None} == {"allow", "block"}
    assert all(
        row.verdict == "block"
        for row in result
        if "casino" in row.host and row.rule is None
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(table(spark, [], PAGES_SCHEMA), []).isEmpty()
