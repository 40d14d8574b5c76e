"""Build daily facts from delivery rows and merge them into stored facts.

Campaign and order facts are additive. Creative facts are last-write-wins. Every step is an
aggregation, so rows with a hot key are partially aggregated before being shuffled to a single task.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct, when, zeroifnull

from adtally.functions.counters import any_counter, counter_sums, map_counters
from adtally.functions.days import day_number
from adtally.model import ADDITIVE_LEVELS, COUNTERS, LEVELS, HierarchyLevel
from adtally.operators.levels import is_level_in, explode_levels
from adtally.operators.skew import repartition_for_sort
from adtally.session import union_all

# A merge task holds all its keys in memory, at a few hundred bytes each.
FACTS_PER_TASK = 250_000


def roll_up(
    rows: DataFrame,
    file: str = "src_file",
    levels: Sequence[HierarchyLevel] = LEVELS,
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate typed rows into facts per file, ``level``, ``ext_id`` and ``log_date``.

    Each fact has the counters, ``n_rows``, the ``src_row`` and ``parent_ext_id`` of its first
    row, and the ``extra_aggs`` columns. A sum that overflows 64 bits is null.
    """
    agg_templates = {
        True: "try_sum({c}) FILTER (WHERE adds)",
        False: "max_by({c}, src_row) FILTER (WHERE NOT adds)",
    }
    required_aggs = ", ".join(
        template
        for additive, template in agg_templates.items()
        if any(level.additive == additive for level in levels)
    )
    return (
        explode_levels(rows, "parent_ext_id", levels=levels)
        .withColumn("adds", is_level_in(*ADDITIVE_LEVELS))
        .groupBy(file, "level", "ext_id", "log_date")
        .agg(
            count("*").alias("n_rows"),
            *map_counters(f"coalesce({required_aggs})"),
            F.min("src_row").alias("src_row"),
            min_by("parent_ext_id", "src_row").alias("parent_ext_id"),
            *extra_aggs,
        )
    )


def get_latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Return ``order_by`` and ``value_columns`` from the latest row per key, with the key's row count as ``n_versions``."""
    return (
        repartition_for_sort(rows, keys)
        .groupBy(*keys)
        .agg(
            F.max(struct(*order_by, *value_columns)).alias("last"),
            count("*").alias("n_versions"),
        )
        .select(*keys, "last.*", "n_versions")
    )


def upsert_add_facts(
    stored: DataFrame,
    incoming: DataFrame,
    level: HierarchyLevel,
    *,
    by_date: bool = False,
    n_facts: int | None = None,
) -> DataFrame:
    """Upsert incoming facts, adding to the stored counters on a match. ``action`` and ``n_added`` record the outcome.

    ``incoming`` has the stored columns plus ``n_rows``, and may contain duplicate keys.
    See ``_union_for_merge`` for ``by_date`` and ``n_facts``.
    """
    action = (
        when(count("n_rows") == 0, "UNTOUCHED")
        .when(count("n_rows") == count("*"), "INSERTED")
        .otherwise("UPDATED")
    )
    return (
        _union_for_merge(
            stored, incoming.select(*stored.columns, "n_rows"), level, by_date, n_facts
        )
        .groupBy(level.id, "log_date")
        .agg(
            action.alias("action"),
            zeroifnull(F.sum("n_rows")).alias("n_added"),
            *counter_sums(),
        )
    )


def upsert_replace_facts(
    stored: DataFrame,
    incoming: DataFrame,
    level: HierarchyLevel,
    version: Column,
    *,
    by_date: bool = False,
    n_facts: int | None = None,
) -> DataFrame:
    """Upsert incoming facts, overwriting the stored counters on a match. ``action`` records the outcome.

    If several incoming facts share a key, the one with the highest ``version`` (starting at 1) wins.
    See ``_union_for_merge`` for ``by_date`` and ``n_facts``.
    """
    versioned_incoming = incoming.select(*stored.columns, version.alias("version"))
    action = (
        when(F.max("version") == 0, "UNTOUCHED")
        .when(F.min("version") > 0, "INSERTED")
        .when(any_counter("min_by({c}, version) != max_by({c}, version)"), "REPLACED")
        .otherwise("SAME")
    )
    return (
        _union_for_merge(
            stored.withColumn("version", lit(0)),
            versioned_incoming,
            level,
            by_date,
            n_facts,
        )
        .groupBy(level.id, "log_date")
        .agg(action.alias("action"), *map_counters("max_by({c}, version)"))
    )


def delete_facts_at_dates(facts: DataFrame, log_dates: Collection[int]) -> DataFrame:
    """Drop the facts at exactly these timestamps. Facts at other times on the same days are kept."""
    return facts.filter(~col("log_date").isin(list(log_dates)))


def collect_distinct_days(facts: DataFrame) -> set[int]:
    """Collect the distinct day numbers that have facts. The result size is bounded by the date range, not the row count."""
    return {day for (day,) in facts.select(day_number()).distinct().collect()}


def diff_facts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are missing from one side or differ in any counter.

    Each side's counters are returned in the structs ``lhs`` and ``rhs``, null for a missing side. The counter
    columns hold left minus right. Other columns from either side are passed through.
    """
    counters = struct(*COUNTERS)
    sides = left.withColumn("lhs", counters).drop(*COUNTERS), right.withColumn(
        "rhs", counters
    ).drop(*COUNTERS)
    return (
        sides[0]
        .join(sides[1], list(keys), "full")
        .filter(~col("lhs").eqNullSafe(col("rhs")))
        .select("*", *map_counters("coalesce(lhs.{c}, 0) - coalesce(rhs.{c}, 0)"))
    )


def label_difference(left_only: str, right_only: str, both: str) -> Column:
    """Label a ``diff_facts`` row according to which sides are present."""
    return (
        when(col("rhs").isNull(), left_only)
        .when(col("lhs").isNull(), right_only)
        .otherwise(both)
    )


def _union_for_merge(
    stored: DataFrame,
    incoming: DataFrame,
    level: HierarchyLevel,
    by_date: bool,
    n_facts: int | None,
) -> DataFrame:
    """Union the stored and incoming facts of a merge.

    ``by_date`` range-partitions the result by date and id, so that one shuffle serves both the merge and a write by
    day. This skips map-side aggregation of duplicate keys, so it is meant for facts that are already rolled up.
    If ``n_facts``, the total row count of both sides, is given, partitions target at most ``FACTS_PER_TASK`` rows each.
    """
    facts = union_all([stored, incoming])
    if not by_date:
        return facts
    if n_facts is None:
        return facts.repartitionByRange("log_date", level.id)
    n_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_facts / FACTS_PER_TASK),
    )
    return facts.repartitionByRange(n_partitions, "log_date", level.id)
