"""Reconcile stored facts across the three hierarchy levels.

The tables are *balanced* if all three levels roll up to the same campaigns with the same six counter
totals. A level with no facts is distinct from one whose facts are zero. Where possible, facts are
pre-aggregated per entity before being joined to a dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from adtally.functions.counters import counter_sums, map_counters
from adtally.model import (
    ADDITIVE_LEVELS,
    CAMPAIGN,
    COUNTERS,
    CREATIVE,
    LEVELS,
    ORDER,
    HierarchyLevel,
    Tables,
)
from adtally.operators.facts import diff_facts, label_difference
from adtally.operators.hierarchy import join_to_campaign
from adtally.operators.levels import union_facts, is_level_in
from adtally.operators.skew import join_lookup
from adtally.scratch import SaveFn
from adtally.session import union_all

_IMPRESSION_COLUMNS = [f"{level.name}_impressions" for level in LEVELS]


def compute_campaign_totals(tables: Tables, level: HierarchyLevel) -> DataFrame:
    """Aggregate one level's facts into all-time totals per campaign, with entity and fact counts."""
    per_entity = (
        tables[level.facts]
        .groupBy(level.id)
        .agg(count("*").alias("n_facts"), *counter_sums())
    )
    if level is CAMPAIGN:
        return per_entity
    entity_counts = [count("*").alias(f"n_{level.name}s")]
    if level is CREATIVE:
        entity_counts.insert(0, count_distinct(ORDER.id).alias("n_orders"))
    return (
        join_to_campaign(per_entity, tables, level)
        .groupBy(CAMPAIGN.id)
        .agg(*entity_counts, F.sum("n_facts").alias("n_facts"), *counter_sums())
    )


def reconcile_level_totals(tables: Tables) -> DataFrame:
    """Return one row per campaign with facts at any level, reporting whether its all-time totals match across levels."""
    totals = union_all(
        compute_campaign_totals(tables, level).select(
            CAMPAIGN.id, lit(level.name).alias("level"), *COUNTERS
        )
        for level in LEVELS
    )
    return _compare_levels(totals, [CAMPAIGN.id])


def find_unbalanced_dates(tables: Tables) -> DataFrame:
    """Return the dates on which a campaign's levels differ. ``cancels_out`` is true if its all-time totals still match."""
    all_level_facts = union_all(
        join_to_campaign(tables[level.facts], tables, level).withColumn(
            "level", lit(level.name)
        )
        for level in LEVELS
    )
    per_date = all_level_facts.groupBy(CAMPAIGN.id, "log_date", "level").agg(
        *counter_sums()
    )
    all_time = _compare_levels(
        per_date.groupBy(CAMPAIGN.id, "level").agg(*counter_sums()), [CAMPAIGN.id]
    )
    cancels_out_flags = all_time.select(
        CAMPAIGN.id, (col("status") == "OK").alias("cancels_out")
    )
    unbalanced_dates = _compare_levels(per_date, [CAMPAIGN.id, "log_date"]).filter(
        col("status") != "OK"
    )
    return join_lookup(unbalanced_dates, cancels_out_flags, CAMPAIGN.id).select(
        CAMPAIGN.id, "log_date", "status", *_IMPRESSION_COLUMNS, "cancels_out"
    )


def find_unbalanced_orders(tables: Tables) -> DataFrame:
    """Return the dates on which a stored order differs from the sum of its creatives, with the counter deltas."""
    keys = [ORDER.id, "log_date"]
    creatives = tables[CREATIVE.facts].join(
        tables[CREATIVE.dimension].select(CREATIVE.id, ORDER.id), CREATIVE.id
    )
    differences = diff_facts(
        tables[ORDER.facts], creatives.groupBy(*keys).agg(*counter_sums()), keys
    )
    return differences.join(
        tables[ORDER.dimension].select(ORDER.id, CAMPAIGN.id), ORDER.id
    ).select(
        *keys,
        CAMPAIGN.id,
        label_difference("ORDER_ONLY", "CREATIVES_ONLY", "DIFFERENT").alias("status"),
        *COUNTERS,
    )


def recompute_parent_facts(tables: Tables, save: SaveFn) -> dict[str, DataFrame]:
    """Recompute order and campaign facts from the creative facts that join to a campaign."""
    per_order = save(
        join_to_campaign(tables[CREATIVE.facts], tables, CREATIVE)
        .groupBy(ORDER.id, CAMPAIGN.id, "log_date")
        .agg(*counter_sums())
    )
    return {
        ORDER.facts: per_order.drop(CAMPAIGN.id),
        CAMPAIGN.facts: per_order.groupBy(CAMPAIGN.id, "log_date").agg(*counter_sums()),
    }


def diff_parent_facts(before: Tables, after: Tables) -> DataFrame:
    """Return the inserts, updates and deletes that turn the order and campaign facts of ``before`` into those of ``after``."""
    keys = ["entity_id", "log_date", "level"]
    return diff_facts(
        union_facts(after, ADDITIVE_LEVELS), union_facts(before, ADDITIVE_LEVELS), keys
    ).select(
        "level",
        "entity_id",
        "log_date",
        label_difference("INSERT", "DELETE", "UPDATE").alias("action"),
        *map_counters("lhs.{c}"),
    )


def _compare_levels(level_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare counter totals across levels for each key. Expects one input row per key and level."""
    n_mismatches = expr(
        " + ".join(f"int(min({counter}) != max({counter}))" for counter in COUNTERS)
    )
    status = (
        when(count("*") < len(LEVELS), "MISSING_LEVEL")
        .when(n_mismatches > 0, "DIFFERENT")
        .otherwise("OK")
    )
    return level_totals.groupBy(*keys).agg(
        *(
            _impressions_at_level(level).alias(name)
            for level, name in zip(LEVELS, _IMPRESSION_COLUMNS)
        ),
        status.alias("status"),
        n_mismatches.alias("n_counters_off"),
    )


def _impressions_at_level(level: HierarchyLevel) -> Column:
    return F.max(when(is_level_in(level), col("impression_count")))
