"""Locate the few feed rows that introduce entities, so that names are read from those rows only.

A set of row positions is stored as a bitmap, with one ``mask`` per ``src_file`` and 64-row ``word``. It takes a few
bits per feed row regardless of cardinality, so Spark can broadcast it even when a list of positions would be too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, shiftright

_TURN_MULTIPLIER = f"{2**64}BD"


def get_first_positions(staged: DataFrame) -> DataFrame:
    """Return the ``turn`` and ``src_row`` of the first row for each ``level`` and ``ext_id`` in the staged facts.

    The two are packed into one number for comparison, because a struct would force a sort-based aggregation.
    """
    src_row_expr = f"bigint(min(turn * {_TURN_MULTIPLIER} + src_row) - min(turn) * {_TURN_MULTIPLIER}) AS src_row"
    return staged.groupBy("ext_id", "level").agg(
        expr(src_row_expr), F.min("turn").alias("turn")
    )


def build_position_masks(positions: DataFrame) -> DataFrame:
    """Encode the given ``src_file`` and ``src_row`` pairs as a bitmap."""
    grouped = positions.groupBy("src_file", shiftright("src_row", 6).alias("word"))
    return grouped.agg(expr("bit_or(shiftleft(1L, int(src_row & 63))) AS mask"))


def filter_by_positions(rows: DataFrame, masks: DataFrame) -> DataFrame:
    """Return the rows whose position is set in a bitmap from ``build_position_masks``."""
    join_condition = "src_file = mask_file AND shiftright(src_row, 6) = word AND getbit(mask, int(src_row & 63)) = 1"
    return rows.join(
        masks.withColumnRenamed("src_file", "mask_file"),
        expr(join_condition),
        "left_semi",
    )
