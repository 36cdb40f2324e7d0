"""Allow or block pages based on URL rules and host link graph scores, using only Spark SQL functions.

Trust is personalised PageRank seeded from trusted hosts, since good sites rarely link to bad ones. Distrust is the
same computation seeded from blocked hosts on the reversed graph, since a site that links to bad ones is suspect.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    when,
)

from spindlecast.llm.urls import extract_host, lower_ascii, extract_path
from spindlecast.operators.skew import lookup_join
from spindlecast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_NON_RENDERED_PATTERN = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"
_LINKED_HOST = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#\s"'<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """Assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = (),
    min_distrust: float = 0.01,
    damping: float = 0.85,
    steps: int = 20,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for each row of `pages` (page_id, url, html).

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, the page is blocked
    when its host's distrust is at least `min_distrust` and exceeds its trust. Distrust is diluted when many hosts link
    to one seed, but mean distrust (see `propagate_trust`) is not, so the page is also blocked when its host's mean
    distrust is at least `min_distrust` and exceeds both its trust and its mean trust. All other pages are allowed.

    A host is a blocked seed if rules block most of its pages or its name contains one of `blocked_words`. Otherwise it
    is a trusted seed if rules allow most of its pages. Same-host links, nofollow links and links in comments or scripts
    are ignored.

    A null url has an empty host, which is excluded from the graph and allowed. Null html has no links, and long html
    is not truncated. Null and duplicate ids pass through, extra columns are ignored, and empty input produces empty
    output.
    """
    parsed = pages.select(
        "page_id",
        "html",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    annotated = materialize(
        parsed.select(
            "page_id",
            "host",
            "path",
            _longest_matching_rule(rules).alias("rule"),
            _extract_linked_hosts().alias("links"),
        )
    )
    graph_pages = annotated.filter("host <> ''")
    edges = graph_pages.select(
        col("host").alias("source"), explode("links").alias("target")
    )
    scores = materialize(
        propagate_trust(
            edges,
            _build_seeds(graph_pages, blocked_words),
            damping,
            steps,
            with_means=True,
        )
    )
    scored = lookup_join(annotated, scores, ["host"], spread_by="page_id").fillna(
        0.0, scores.drop("host").columns
    )
    is_suspect = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    is_suspect |= (col("mean_distrust") >= min_distrust) & (
        col("mean_distrust") > greatest("trust", "mean_trust")
    )
    verdict = coalesce("rule.verdict", when(is_suspect, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    steps: int = 20,
    with_means: bool = False,
) -> DataFrame:
    """Return host, trust and distrust for each host reachable from `seeds` (host, trusted) via `edges` (source, target).

    Each seed contributes a mass of 1, so scores are comparable across graph sizes. In each of up to `steps` iterations,
    a host retains `1 - damping` of its incoming mass and splits the rest evenly among its neighbours. Duplicate edges
    and self-loops are ignored.

    `with_means` adds mean_trust and mean_distrust. For these, a host sends the full damped value to every neighbour,
    and each receiver averages over all its possible senders: the hosts it links to for distrust, and the hosts that
    link to it for trust. The means are therefore independent of a seed's fan-out.
    """
    bidirectional_expr = (
        "inline(array(struct(true AS trusted, source AS host, target AS receiver),"
        " struct(false AS trusted, target AS host, source AS receiver)))"
    )
    keys = ["trusted", "host"]
    arcs = materialize(
        edges.select("source", "target")
        .filter("source <> target")
        .distinct()
        .selectExpr(bidirectional_expr)
    )
    degrees = materialize(arcs.groupBy(*keys).agg(count("*").alias("degree")))
    in_degrees = degrees.selectExpr(
        "NOT trusted AS trusted", "host", "degree AS n_senders"
    )
    initial_scores = dict.fromkeys(["mass", "mean"], lit(1 - damping))
    frontiers = [
        materialize(seeds.select(*keys).dropna().distinct().withColumns(initial_scores))
    ]
    for _ in range(steps):
        mass_per_edge = (col("mass") * damping / col("degree")).alias("share")
        damped_mean = (col("mean") * damping).alias("whole")
        contributions = materialize(
            frontiers[-1].join(degrees, keys).select(*keys, mass_per_edge, damped_mean)
        )
        if contributions.isEmpty():
            break
        messages = lookup_join(arcs, contributions, keys, "inner", spread_by="receiver")
        by_receiver = messages.groupBy("trusted", col("receiver").alias("host"))
        received = by_receiver.agg(
            F.sum("share").alias("mass"), F.sum("whole").alias("whole")
        ).join(in_degrees, keys)
        frontiers.append(
            materialize(received.selectExpr(*keys, "mass", "whole / n_senders AS mean"))
        )
    score_exprs = [
        "sum(if(trusted, mass, 0)) AS trust",
        "sum(if(trusted, 0, mass)) AS distrust",
    ]
    if with_means:
        score_exprs += [
            "sum(if(trusted, mean, 0)) AS mean_trust",
            "sum(if(trusted, 0, mean)) AS mean_distrust",
        ]
    return (
        reduce(DataFrame.unionByName, frontiers)
        .groupBy("host")
        .agg(*map(expr, score_exprs))
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule.name)
        )
    )
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _extract_linked_hosts() -> Column:
    hosts = regexp_extract_all(
        regexp_replace("html", _NON_RENDERED_PATTERN, ""), lit(_LINKED_HOST), 1
    )
    return array_distinct(transform(hosts, lower_ascii))


def _build_seeds(pages: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("rule.verdict") == verdict) > count("*")

    word_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    is_blocked = has_majority(BLOCK) | col("host").rlike(
        f"(?<![a-z])(?:{word_pattern})(?![a-z])"
    )
    return pages.groupBy("host").agg(
        when(is_blocked, False).when(has_majority(ALLOW), True).alias("trusted")
    )
