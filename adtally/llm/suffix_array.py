"""Distributed suffix array construction over many sequences by prefix doubling, and repeat detection.

A suffix is identified by its sequence (``key``) and its offset in it (``place``). Its ``rank`` is the number of
smaller suffixes, so equal suffixes share a rank and the array never has to be collected. When many suffixes share
a prefix they are pre-aggregated, so that a heavily duplicated sequence does not skew a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    bool_or,
    col,
    count,
    count_if,
    ifnull,
    isnull,
    lead,
    lit,
    rank,
    row_number,
    shiftright,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from adtally.operators.skew import join_lookup
from adtally.scratch import SaveFn
from adtally.session import union_all
from adtally.shipping import ship_library

_POSITION_COLUMNS = ["key", "place"]
_SEGMENT_COLUMNS = ["key", "stretch"]


@dataclass(frozen=True)
class SuffixArray:
    """A distributed suffix array and the prefix ranks from each doubling pass.

    ``suffixes`` has ``key``, ``place``, ``length``, ``rank`` and ``shared``, plus any other input columns.
    A suffix's longest common prefix (LCP) with the next smaller suffix is at least ``shared`` and less than twice
    that, or 0 if ``shared`` is 0. ``prefix_ranks[h]`` ranks suffixes by their first ``h`` symbols, and contains at
    least every suffix whose first ``h`` symbols occur more than once.
    """

    suffixes: DataFrame
    prefix_ranks: dict[int, DataFrame]
    size: int


def build_suffix_array(symbols_df: DataFrame, save: SaveFn) -> SuffixArray:
    """Build a suffix array from ``key``, ``place`` and ``symbol``, a struct of 64-bit hashes ``high`` and ``low``.

    A common prefix cannot contain a unique symbol, so unique symbols are dropped and terminate the preceding suffixes.
    Each pass doubles the prefix length by combining the ranks at ``place`` and ``place + width``, and discards the
    segments whose suffixes are all resolved (Manber and Myers, 1993; discarding as in Dementiev et al., 2008).
    """
    passthrough_cols = [
        name
        for name in symbols_df.columns
        if name not in (*_POSITION_COLUMNS, "symbol")
    ]
    alphabet_df = (
        symbols_df.groupBy("symbol")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    alphabet_df = _count_smaller(
        alphabet_df, [], "symbol", shiftright("symbol.high", 52)
    )
    repeated_df = join_lookup(symbols_df, alphabet_df, "symbol")
    segment_id = col("place") - row_number().over(
        Window.partitionBy("key").orderBy("place")
    )
    segment_window = Window.partitionBy(*_SEGMENT_COLUMNS)
    ranked_df = repeated_df.withColumn("stretch", segment_id).withColumns(
        {
            "length": F.max("place").over(segment_window) - col("place") + 1,
            "rank": col("smaller"),
            "shared": lit(0),
        }
    )

    n_partitions = int(symbols_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width, size, prefix_ranks = 1, 0, {}
    while True:
        is_unresolved = (col("copies") > 1) & (col("length") >= width)
        metrics = Observation()
        next_rank = when(
            is_unresolved, lead("rank", width, -1).over(segment_window.orderBy("place"))
        )
        state_df = ranked_df.withColumns(
            {
                "following": next_rank,
                "live": bool_or(is_unresolved).over(segment_window),
            }
        ).observe(
            metrics,
            count("*").alias("n_rows"),
            count_if(col("following") >= 0).alias("n_longer"),
            F.max(when(is_unresolved, col("copies"))).alias("most_copies"),
        )
        state_df = save(
            state_df.select(
                *_POSITION_COLUMNS,
                *passthrough_cols,
                "stretch",
                "length",
                "rank",
                "shared",
                "following",
                "live",
            )
        )
        prefix_ranks[width], size = state_df, max(size, metrics.get["n_rows"])
        if not metrics.get["n_longer"]:
            break
        active_df = state_df.filter("live")
        is_skewed = metrics.get["most_copies"] > size / n_partitions
        ranked_df = (
            _split_skewed_ranks(active_df, size.bit_length() // 2)
            if is_skewed
            else _split_ranks_by_window(active_df)
        )
        lcp_lower_bound = when(col("smaller") > 0, width).otherwise(col("shared"))
        ranked_df = ranked_df.withColumns(
            {"rank": col("rank") + zeroifnull("smaller"), "shared": lcp_lower_bound}
        )
        width *= 2

    resolved_df = union_all(
        df if pass_width == width else df.filter("NOT live")
        for pass_width, df in prefix_ranks.items()
    )
    return SuffixArray(
        resolved_df.select(
            *_POSITION_COLUMNS, *passthrough_cols, "length", "rank", "shared"
        ),
        prefix_ranks,
        size,
    )


def find_longest_previous_matches(
    suffix_array: SuffixArray, save: SaveFn, block_bits: int = 12
) -> DataFrame:
    """Return the suffixes that share a prefix with an earlier one, with the longest match length as ``matched``.

    "Earlier" is by ``key`` and ``place``. Suffixes that share a prefix form an LCP interval, and these intervals
    nest. A suffix's match length is the depth of the innermost interval in which it is not the earliest.
    """
    position = struct(*_POSITION_COLUMNS)
    entries_df = save(
        suffix_array.suffixes.groupBy("rank", "shared").agg(
            F.min(position).alias("first"), count("*").alias("copies")
        )
    )
    depths_df = _resolve_lcp_intervals(
        _compute_lcp(entries_df, suffix_array.prefix_ranks),
        suffix_array.size,
        block_bits,
        save,
    )
    per_rank_df = entries_df.select("rank", "first").join(depths_df, "rank", "left")
    match_length = when(position == col("first"), col("depth")).otherwise(col("length"))
    matches_df = (
        join_lookup(suffix_array.suffixes, per_rank_df, "rank")
        .withColumn("matched", match_length)
        .filter("matched > 0")
    )
    return matches_df.drop("rank", "shared", "length", "first", "depth")


def _count_smaller(
    counts_df: DataFrame, group_cols: Sequence[str], order_col: str, block_id: Column
) -> DataFrame:
    """Add ``smaller``, the exclusive prefix sum of ``copies`` per group, summed in blocks to split up large groups."""
    partitioned_df = counts_df.withColumn("block", block_id).repartition(
        *group_cols, "block"
    )

    def prefix_sum(*partition_cols: str, by: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("copies").over(window))

    totals_df = partitioned_df.groupBy(*group_cols, "block").agg(
        F.sum("copies").alias("copies")
    )
    offsets_df = totals_df.select(
        *group_cols, "block", prefix_sum(*group_cols, by="block").alias("carried")
    )
    n_smaller = col("carried") + prefix_sum(*group_cols, "block", by=order_col)
    return partitioned_df.join(offsets_df, [*group_cols, "block"]).select(
        *counts_df.columns, n_smaller.alias("smaller")
    )


def _split_ranks_by_window(state_df: DataFrame) -> DataFrame:
    """Within each rank, count the suffixes whose ``following`` rank is lower (``smaller``) or equal (``copies``)."""
    salt_if_resolved = when(isnull("following"), F.hash(*_POSITION_COLUMNS))
    rank_window = Window.partitionBy("rank", "spread").orderBy("following")
    return state_df.withColumn("spread", salt_if_resolved).withColumns(
        {
            "smaller": rank().over(rank_window) - 1,
            "copies": count("*").over(rank_window.rangeBetween(0, 0)),
        }
    )


def _split_skewed_ranks(state_df: DataFrame, block_bits: int) -> DataFrame:
    """Variant of ``_split_ranks_by_window`` that uses extra shuffles to handle a rank too large for one task."""
    pair_counts_df = (
        state_df.filter("following IS NOT NULL")
        .groupBy("rank", "following")
        .agg(count("*").alias("copies"))
    )
    splits_df = _count_smaller(
        pair_counts_df, ["rank"], "following", shiftright("following", block_bits)
    )
    return join_lookup(state_df, splits_df, ["rank", "following"], "left")


def _compute_lcp(
    entries_df: DataFrame, prefix_ranks: dict[int, DataFrame]
) -> DataFrame:
    """Return ``rank``, ``first`` and ``common`` (the LCP with the next smaller suffix) for each distinct suffix.

    The pass that separated two adjacent suffixes determines the LCP's highest bit. Each remaining octal digit is the
    number of consecutive equal ranks among the next seven at that digit's width.
    """
    previous_df = entries_df.select(
        (col("rank") + col("copies")).alias("rank"), col("first").alias("other")
    )
    lower_bounds_df = entries_df.select("rank", "first", col("shared").alias("common"))
    pairs_df = lower_bounds_df.filter("common > 1").join(previous_df, "rank")
    segment_window = Window.partitionBy(*_SEGMENT_COLUMNS).orderBy("place")
    ranks_equal = zip_with(
        "at_first", "at_other", lambda left, right: ifnull(left == right, lit(False))
    )
    n_equal = zeroifnull(
        array_position(array_append(ranks_equal, False), False) - 1
    ).cast("int")
    for width in reversed(sorted(prefix_ranks)[:-2:3]):
        lookahead_ranks = array(
            *(lead("rank", step * width).over(segment_window) for step in range(7))
        )
        ranks_df = (
            prefix_ranks[width]
            .filter(col("length") >= width)
            .select(*_POSITION_COLUMNS, lookahead_ranks)
        )
        for side in ("first", "other"):
            join_keys = {
                "key": col(side)["key"],
                "place": col(side)["place"] + col("common"),
            }
            joined_df = pairs_df.withColumns(join_keys).join(
                ranks_df.toDF(*_POSITION_COLUMNS, f"at_{side}"),
                _POSITION_COLUMNS,
                "left",
            )
            pairs_df = joined_df.drop(*_POSITION_COLUMNS)
        pairs_df = pairs_df.select(
            "rank", "first", "other", (col("common") + width * n_equal).alias("common")
        )
    return lower_bounds_df.filter("common <= 1").unionByName(pairs_df.drop("other"))


def _resolve_lcp_intervals(
    entries_df: DataFrame, size: int, block_bits: int, save: SaveFn
) -> DataFrame:
    """Return ``rank`` and ``depth`` for each distinct suffix sharing a positive-depth interval with an earlier one.

    Each block of ``2 ** block_bits`` ranks resolves the intervals it fully contains. For an interval that crosses a
    block boundary, only the earliest suffix moves to the next level, where blocks are wider by the same factor.
    """
    ship_library(entries_df.sparkSession)
    schema = entries_df.select(
        "rank", "first", "common", lit(0).alias("depth")
    ).schema.toNullable()
    resolved_dfs = []
    for shift in range(block_bits, max(size.bit_length(), 1) + block_bits, block_bits):
        is_top_level = size >> shift == 0
        blocks = entries_df.select("rank", "first", "common").groupBy(
            shiftright("rank", shift)
        )
        level_df = save(
            blocks.applyInArrow(
                lambda block: _contract_block(block, is_top_level), schema
            )
        )
        resolved_dfs.append(level_df.filter("depth > 0").select("rank", "depth"))
        entries_df = level_df.filter("depth IS NULL")
    return union_all(resolved_dfs)


def _contract_block(block: pa.Table, is_whole_array: bool) -> pa.Table:
    """Merge adjacent entries whose LCP is a local maximum, assigning it as the depth of the later occurrence."""
    block = block.sort_by("rank")
    positions = block.select(["first"])
    while any(pa.types.is_struct(dtype) for dtype in positions.schema.types):
        positions = positions.flatten()
    sort_keys = [(name, "ascending") for name in positions.column_names]
    position_ranks = pc.sort_indices(
        pc.sort_indices(positions, sort_keys, null_placement="at_start")
    ).to_pylist()

    stack, results = [], []
    for row, lcp in enumerate(block["common"].to_pylist() + [0] * is_whole_array):
        while len(stack) > 1 and stack[-1][1] >= max(lcp, stack[-2][1]):
            (right, depth), (left, left_lcp) = stack.pop(), stack.pop()
            earlier, later = (
                (left, right)
                if position_ranks[left] < position_ranks[right]
                else (right, left)
            )
            stack.append((earlier, left_lcp))
            if depth:
                results.append((later, None, depth))
        stack.append((row, lcp))
    if not is_whole_array:
        results += [(row, lcp, None) for row, lcp in stack]
    rows, lcps, depths = (
        pa.array([result[field] for result in results], pa.int32())
        for field in range(3)
    )
    return (
        block.select(["rank", "first"])
        .take(rows)
        .append_column("common", lcps)
        .append_column("depth", depths)
    )
