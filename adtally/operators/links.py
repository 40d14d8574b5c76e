"""Group campaigns that are connected by shared orders or creatives and must be reconciled together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr

from adtally.model import CAMPAIGN, LEVELS
from adtally.operators.levels import is_level_in, explode_levels
from adtally.operators.skew import join_lookup
from adtally.scratch import SaveFn, materialize


def find_campaign_groups(rows: DataFrame) -> DataFrame:
    """Return each campaign in the typed rows with its group's entity counts and ``group_id`` (minimum campaign id).

    Campaigns that share an entity are each linked to the one with the smallest id rather than pairwise,
    so the edge count is linear in the number of memberships instead of quadratic.
    """
    entity_keys = ["ext_id", "level"]
    campaign_id = col(CAMPAIGN.ext_id)
    memberships = materialize(
        explode_levels(rows).select(*entity_keys, campaign_id).distinct()
    )
    min_campaigns = memberships.groupBy(*entity_keys).agg(
        F.min(campaign_id).alias("low"), count("*").alias("n_campaigns")
    )
    shared_memberships = join_lookup(
        memberships, min_campaigns.filter("n_campaigns > 1"), entity_keys
    )
    roots = connected_components(
        shared_memberships.select(campaign_id.alias("high"), "low").filter("high > low")
    )

    count_columns = [f"n_{level.name}s" for level in LEVELS]
    campaigns = (
        min_campaigns.groupBy(col("low").alias("node"))
        .agg(
            *(
                count_if(is_level_in(level)).alias(name)
                for level, name in zip(LEVELS, count_columns)
            )
        )
        .join(roots, "node", "left")
        .select(
            col("node").alias(CAMPAIGN.ext_id),
            coalesce("root", "node").alias("group_id"),
            *count_columns,
        )
    )
    group_sizes = campaigns.groupBy("group_id").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    return join_lookup(campaigns.drop(*count_columns), group_sizes, "group_id").select(
        CAMPAIGN.ext_id, "group_id", *count_columns
    )


def connected_components(edges: DataFrame, save_fn: SaveFn = materialize) -> DataFrame:
    """Map each non-root ``node`` to ``root``, its component's smallest node, given edges with ``high`` > ``low``.

    Alternates large-star and small-star steps, which converges in a polylogarithmic number of iterations
    even on a long chain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    edges = save_fn(edges.distinct())
    while not _has_converged(edges):
        edges = save_fn(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, "low", "left").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    return (
        join_lookup(edges, _get_min_neighbours(edges), "high")
        .selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
