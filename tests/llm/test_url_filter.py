import random

import numpy as np
import pytest

from spindlecast.llm.queries import URL_RULES
from spindlecast.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    filter_urls,
    propagate_trust,
)
from spindlecast.sources.tables import create_small_df
from tests.llm.corpus import collect_sorted, pages, with_conflicting_columns


def make_html_links(*hosts: str) -> str:
    return "".join(
        f'<p><A class=x HREF="https://{host}/page">more</A>' for host in hosts
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://A.Example.ORG/en/2?x=/es/#y": (
            "a.example.org",
            "/en/2",
            "org/",
            ALLOW,
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            BLOCK,
        ),
        "http://m.example.org/es/": ("m.example.org", "/es/", "example.org/es/", BLOCK),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://shop.com/de/x": ("shop.com", "/de/x", "com/de/", BLOCK),
        "http://shop.com/fr/": ("shop.com", "/fr/", "com/fr/", ALLOW),
        "http://shop.com/DE/": ("shop.com", "/DE/", None, ALLOW),
        "http://bare.org?to=http://other.com/de/": ("bare.org", "", None, ALLOW),
        "x://Ünï.org:80/a\nb": ("Ünï.org:80", "/a\nb", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(
        pages(spark, [(url, None) for url in expected]),
        "host",
        "path",
        "rule",
        "verdict",
        "trust",
    )
    results = collect_sorted(filter_urls(pages_df.union(pages_df), URL_RULES))
    assert [row[1:5] for row in results] == [
        verdict for verdict in expected.values() for _ in range(2)
    ]


def test_trust_propagates_forward_and_distrust_backward_along_links(spark):
    ignored_links = f'<!-- {make_html_links("bad.test")} --><script>{make_html_links("bad.test")}</script>'
    sites = {
        "good.test": (make_html_links("endorsed.test"), ALLOW),
        "bad.test": (make_html_links("victim.test"), BLOCK),
        "farm.test": (
            "filler " * 200_000 + make_html_links("BAD.test", "farm.test"),
            BLOCK,
        ),
        "feeder.test": ("<a href=//farm.test>", BLOCK),
        "endorsed.test": (make_html_links("bad.test"), ALLOW),
        "victim.test": ("", ALLOW),
        "careful.test": (
            ignored_links + '<a href="http://bad.test/" rel="nofollow">',
            ALLOW,
        ),
        "best-casino.test": ("", BLOCK),
        "casinos-history.test": ("", ALLOW),
    }
    pages_df = pages(
        spark, [(f"http://{host}/", html) for host, (html, _) in sites.items()]
    )
    results = collect_sorted(
        filter_urls(
            pages_df,
            [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")],
            ["casino"],
        )
    )
    assert {row.host: row.verdict for row in results} == {
        host: verdict for host, (_, verdict) in sites.items()
    }


def test_blocks_entire_link_farm_pointing_to_blocked_host(spark):
    sites = {
        f"farm{i}.test": (make_html_links("bad.test"), BLOCK) for i in range(100)
    } | {
        "bad.test": ("", BLOCK),
        "feeder.test": (make_html_links("farm0.test"), BLOCK),
        "good.test": (
            make_html_links("endorsed.test", *(f"friend{i}.test" for i in range(200))),
            ALLOW,
        ),
        "endorsed.test": (make_html_links("bad.test"), ALLOW),
        "directory.test": (
            make_html_links("bad.test", *(f"listed{i}.test" for i in range(50))),
            ALLOW,
        ),
    }
    pages_df = pages(
        spark, [(f"http://{host}/", html) for host, (html, _) in sites.items()]
    )
    results = collect_sorted(
        filter_urls(pages_df, [UrlRule(ALLOW, "good.test"), UrlRule(BLOCK, "bad.test")])
    )
    assert {row.host: row.verdict for row in results} == {
        host: verdict for host, (_, verdict) in sites.items()
    }


def test_scores_match_dense_power_iteration(spark, both_plans):
    rng, n_hosts, steps = random.Random(0), 20, 3
    edges = [
        (rng.randrange(n_hosts), rng.choice([0, rng.randrange(n_hosts)]))
        for _ in range(70)
    ]
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*edges))] = 1
    np.fill_diagonal(adjacency, 0)

    def page_rank(matrix: np.ndarray, seeds: list[int]) -> np.ndarray:
        rank = restart = 0.15 * np.isin(np.arange(n_hosts), seeds)
        for _ in range(steps):
            rank = restart + 0.85 * rank @ (
                matrix / matrix.sum(axis=1, keepdims=True).clip(min=1)
            )
        return rank

    seeds_df = create_small_df(
        spark, [(1, True), (2, True), (0, False)], "host int, trusted boolean"
    )
    actual = np.zeros((2, n_hosts))
    for host, *scores in propagate_trust(
        create_small_df(spark, edges, "source int, target int"), seeds_df, steps=steps
    ).collect():
        actual[:, host] = scores
    assert actual == pytest.approx(
        np.array([page_rank(adjacency, [1, 2]), page_rank(adjacency.T, [0])])
    )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert filter_urls(pages(spark, []), []).isEmpty()
