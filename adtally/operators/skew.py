"""Skew-tolerant joins and running aggregates, for data where one key or file holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftright, zeroifnull

BLOCK_BITS = 18


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table of any size that has one row per join key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles both sides and splits
    skewed partitions, but only if each side reads directly from a shuffle. A table that was just
    aggregated by the join key does not, so it is rebalanced first to discard its partitioning.
    """
    return rows.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def repartition_for_sort(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows by key into partitions of bounded size, ahead of a sort-based aggregation.

    Aggregating structs makes each task sort all its rows, and one split of a compressed file holds millions.
    Partitioning by a derived hash column means the aggregation cannot rely on that partitioning, so Spark
    is free to split any oversized partition.
    """
    return (
        rows.withColumn("_portion", F.hash(*keys))
        .hint("rebalance", "_portion")
        .drop("_portion")
    )


def get_block_id(position: str) -> Column:
    """Return the block id of a position. Positions are unique, so a block has at most ``2 ** BLOCK_BITS`` rows."""
    return shiftright(position, BLOCK_BITS)


def add_running_sum(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running sum of ``value`` within each group, up to and including the current row.

    The last ``order_by`` column must be an integer that is unique among rows that tie on the other columns.
    """
    return _add_running_aggregate(
        rows,
        name,
        value,
        group,
        order_by,
        F.sum,
        lambda offset, block_sum: zeroifnull(offset) + block_sum,
    )


def add_running_max(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Add the running maximum of ``value`` per group, ignoring nulls. See ``add_running_sum`` for ``order_by``."""
    return _add_running_aggregate(rows, name, value, group, order_by, F.max, greatest)


def add_row_number(
    rows: DataFrame, name: str, group: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add a consecutive row number within each group, starting at 1. See ``add_running_sum`` for ``order_by``."""
    return add_running_sum(rows, name, lit(1), group, order_by)


def _add_running_aggregate(
    rows: DataFrame,
    name: str,
    value: Column,
    group: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate within each block and combine it with the aggregate of the preceding blocks.

    A window over the whole group would sort all its rows in a single task. Here the group-wide window
    sorts only one summary row per block.
    """
    *leading_cols, position = order_by
    block_keys = [*group, *leading_cols, "_block"]
    blocked_df = rows.withColumn("_block", get_block_id(position))
    prior_blocks_window = (
        Window.partitionBy(*group)
        .orderBy(*leading_cols, "_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        blocked_df.groupBy(*block_keys)
        .agg(agg_fn(value).alias("_total"))
        .select(
            *block_keys, agg_fn("_total").over(prior_blocks_window).alias("_carried")
        )
    )
    block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(position)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_value = combine_fn(col("_carried"), agg_fn(value).over(block_window))
    return blocked_df.join(offsets_df, block_keys).select(
        *rows.columns, running_value.alias(name)
    )
