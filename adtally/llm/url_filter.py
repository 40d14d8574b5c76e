"""Allow or block pages by URL rules, falling back to host reputation in the link graph when no rule matches.

Trust is personalised PageRank seeded from trusted hosts (Gyöngyi et al., "Combating Web Spam with
TrustRank", 2004). Distrust is seeded from blocked hosts and runs on the reversed graph, because linking to spam is
what makes a host suspicious (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    ifnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    split_part,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from adtally.operators.skew import join_lookup
from adtally.scratch import materialize, scratch_space

ALLOW, BLOCK = "allow", "block"

# A host becomes a blocked seed if its name contains one of these as a whole word.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_STEPS_PER_CHECKPOINT = 5


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_url_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host`` and ``path`` from ``url``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Block rules win ties on length. Rules are
    inlined in the query plan, so pass long host lists as seeds instead.
    """
    host, path = (
        regexp_extract(ifnull("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, array(lit(rule.host + rule.path), lit(rule.verdict)))

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    best_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    parsed_df = pages_df.withColumns({"host": _ascii_lower(host), "path": path})
    return parsed_df.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def build_link_edges(pages_df: DataFrame) -> DataFrame:
    """Build host edges from links in ``html``. ``weight`` counts the ``source`` pages that link to ``target``."""
    targets = array_distinct(
        transform(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)), _ascii_lower)
    )
    return _aggregate_edge_weights(
        pages_df.select(col("host").alias("source"), explode(targets).alias("target"))
    )


def build_republishing_edges(pages_df: DataFrame, min_chars: int = 200) -> DataFrame:
    """Build edges from hosts that republish an ``<article>`` to its original host, the one with the lowest ``page_id``.

    Republishing endorses the source just as a link does, and mirror sites rarely link to their source.
    """
    article = substring_index(
        split_part("html", lit("<article"), lit(2)), "</article>", 1
    )
    articles_df = pages_df.select("page_id", "host", article.alias("article")).filter(
        length("article") >= min_chars
    )
    copies_df = articles_df.groupBy(xxhash64("article").alias("article"), "host").agg(
        F.min("page_id").alias("page_id")
    )
    origins_df = copies_df.groupBy("article").agg(
        F.min(struct("page_id", "host"))["host"].alias("target")
    )
    return _aggregate_edge_weights(
        join_lookup(copies_df, origins_df, "article").select(
            col("host").alias("source"), "target"
        )
    )


def select_seed_hosts(
    labelled_df: DataFrame, blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Return ``host`` and ``verdict`` for hosts with a majority verdict across pages or a blocked word in the name."""
    has_blocked_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(blocked_words)).cast("array<string>")
    )
    mostly_allowed, mostly_blocked = (
        2 * count_if(col("verdict") == verdict) > count("*")
        for verdict in (ALLOW, BLOCK)
    )
    verdict = when(has_blocked_word | mostly_blocked, BLOCK).when(mostly_allowed, ALLOW)
    return (
        labelled_df.filter("host != ''")
        .groupBy("host")
        .agg(verdict.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


def propagate_reputation(
    edges_df: DataFrame, seeds_df: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from a seed, using ``steps`` power iterations.

    Each seed class has a total mass of 1. Trust propagates along outgoing edges and distrust along incoming edges,
    in proportion to edge weight. Mass at dangling nodes is dropped, as is mass that would reach a seed of the
    opposite class. ``suspicion`` is distrust divided by the restart mass of a single blocked seed.

    Edges with nulls or non-positive weights are ignored, and duplicate edges are summed. Seeds are deduplicated,
    and a host that is both allowed and blocked is treated as blocked.
    """
    with scratch_space(edges_df.sparkSession) as save:
        valid_seeds_df = seeds_df.filter(
            col("host").isNotNull() & col("verdict").isin(ALLOW, BLOCK)
        )
        unique_seeds_df = save(
            valid_seeds_df.groupBy("host").agg(
                bool_and(col("verdict") == ALLOW).alias("trusted")
            )
        )
        n_seeds = {True: 1, False: 1} | dict(
            unique_seeds_df.groupBy("trusted").count().collect()
        )
        restart_trust, restart_distrust = (
            (1 - damping) / n_seeds[trusted] for trusted in (True, False)
        )
        scores_df = restart_df = unique_seeds_df.select(
            "host",
            when(col("trusted"), restart_trust).otherwise(0.0).alias("trust"),
            when(col("trusted"), 0.0).otherwise(restart_distrust).alias("distrust"),
        )
        transitions_df = save(
            _build_transitions(
                save(edges_df.select("source", "target", "weight")),
                unique_seeds_df,
                damping,
            )
        )
        for step in range(1, steps + 1):
            contributions_df = join_lookup(
                transitions_df, scores_df, "host"
            ).selectExpr(
                "next AS host",
                "if(forward, trust * share, 0) AS trust",
                "if(forward, 0, distrust * share) AS distrust",
            )
            scores_df = (
                contributions_df.unionByName(restart_df)
                .groupBy("host")
                .sum()
                .toDF(*restart_df.columns)
            )
            if step % _STEPS_PER_CHECKPOINT == 0 and step < steps:
                scores_df = save(scores_df)
        reachable_df = scores_df.filter("trust > 0 OR distrust > 0")
        return materialize(
            reachable_df.withColumn("suspicion", col("distrust") / restart_distrust)
        )


def apply_host_reputation(
    labelled_df: DataFrame,
    reputation_df: DataFrame,
    min_suspicion: float = 1.0,
    max_ratio: float = 3.0,
) -> DataFrame:
    """Fill null verdicts from ``apply_url_rules`` and add each host's ``trust``, ``distrust`` and ``suspicion``.

    A host is blocked if its suspicion is at least ``min_suspicion`` and its distrust exceeds ``max_ratio`` times its
    trust. All other hosts are allowed, including those unreachable from any seed and the empty host of a missing URL.
    Every row gets a verdict, including duplicates and rows without an id, and empty input returns no rows. Other
    columns are preserved unless they share an output column's name.
    """
    score_cols = ["trust", "distrust", "suspicion"]
    scored_df = join_lookup(
        labelled_df.drop(*score_cols), reputation_df, "host", "left"
    ).fillna(0.0, score_cols)
    is_suspicious = (col("suspicion") >= min_suspicion) & (
        col("distrust") > max_ratio * col("trust")
    )
    return scored_df.withColumn(
        "verdict", coalesce("verdict", when(is_suspicious, BLOCK).otherwise(ALLOW))
    )


def filter_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], seeds_df: DataFrame | None = None
) -> DataFrame:
    """Assign a verdict to each page (``page_id``, ``url``, ``html``) using URL rules and host reputation.

    Reputation uses both link and republishing edges; null or empty ``html`` contributes no edges. ``seeds_df`` has
    ``host`` and ``verdict``, and by default is derived from the rules by ``select_seed_hosts``.
    """
    labelled_df = apply_url_rules(pages_df, rules)
    edges_df = build_link_edges(labelled_df).unionByName(
        build_republishing_edges(labelled_df)
    )
    return apply_host_reputation(
        labelled_df,
        propagate_reputation(
            edges_df, select_seed_hosts(labelled_df) if seeds_df is None else seeds_df
        ),
    )


def _build_transitions(
    edges_df: DataFrame, seeds_df: DataFrame, damping: float
) -> DataFrame:
    """Compute the damped transition weight ``share`` from ``host`` to ``next``: trust if ``forward``, else distrust."""
    arcs_df = (
        edges_df.dropna()
        .filter("weight > 0")
        .selectExpr(
            "stack(2, source, target, true, target, source, false) AS (host, next, forward)",
            "weight",
        )
    )
    totals_df = arcs_df.groupBy("host", "forward").agg(F.sum("weight").alias("total"))
    joined_df = join_lookup(
        join_lookup(arcs_df, totals_df, ["host", "forward"]),
        seeds_df.toDF("next", "trusted"),
        "next",
        "left",
    )
    share = damping * col("weight") / col("total")
    return joined_df.filter("trusted IS NULL OR trusted = forward").select(
        "host", "next", "forward", share.alias("share")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _aggregate_edge_weights(edges_df: DataFrame) -> DataFrame:
    cross_host_df = edges_df.filter(
        "source != target AND source != '' AND target != ''"
    )
    return cross_host_df.groupBy("source", "target").agg(count("*").alias("weight"))
