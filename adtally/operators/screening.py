"""File-level validation checks that do not depend on the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    sequence,
    when,
    xxhash64,
)

from adtally.functions.conversion import to_integer
from adtally.functions.counters import any_counter
from adtally.functions.days import day_number
from adtally.model import (
    CAMPAIGN,
    COUNTERS,
    CREATIVE,
    INTEGER_FIELDS,
    LEVELS,
    DateStyle,
    HierarchyLevel,
)
from adtally.operators.allow_list import flag_listed
from adtally.operators.facts import roll_up
from adtally.operators.ledger import MAX_TURN, TURN_BIT
from adtally.operators.levels import is_level_in, explode_levels
from adtally.operators.normalize import is_valid_row, cast_rows

ENTITY_COUNT_COLUMNS = tuple(f"n_{level.name}s" for level in LEVELS)


def counts_are_plausible() -> Column:
    """Check that a file has strictly fewer campaigns than orders, and fewer orders than creatives."""
    n_campaigns, n_orders, n_creatives = map(col, ENTITY_COUNT_COLUMNS)
    return (n_campaigns < n_orders) & (n_orders < n_creatives)


def count_entities(files: DataFrame, listed_rows: DataFrame) -> DataFrame:
    """Count allow-listed rows and distinct entities per ``src_file`` in ``files``, and flag whether it ``passed``."""
    ids = listed_rows.select(
        "src_file", *(to_integer(level.ext_id).alias(level.ext_id) for level in LEVELS)
    )
    counts = ids.groupBy("src_file").agg(
        count("*").alias("rows_kept"),
        *(
            count_distinct(level.ext_id).alias(name)
            for level, name in zip(LEVELS, ENTITY_COUNT_COLUMNS)
        ),
    )
    file_counts = files.select("src_file").join(counts, "src_file", "left").fillna(0)
    return file_counts.withColumn("passed", counts_are_plausible())


def stage_rows(
    rows: DataFrame, advertisers: DataFrame, date_style: DateStyle
) -> DataFrame:
    """Stage the ``turn``, position, date, ids and counters of raw rows, with ``is_listed`` and ``is_good`` flags.

    This is the only pass of a load that casts dates and counters. Values of unlisted advertisers are set to null.
    """
    masked_columns = {
        name: when(col("is_listed"), col(name))
        for name in ("date_text", *INTEGER_FIELDS)
    }
    typed_rows = cast_rows(
        flag_listed(rows, advertisers).withColumns(masked_columns), date_style
    )
    return typed_rows.select(
        "turn",
        "src_row",
        "log_date",
        *INTEGER_FIELDS,
        "is_listed",
        is_valid_row().alias("is_good"),
    )


def stage_facts(rows: DataFrame, levels: Sequence[HierarchyLevel]) -> DataFrame:
    """Roll up staged rows by ``turn``, flagging facts that include an invalid row.

    Unlisted rows collapse into one fact per turn and level, which counts them in ``n_rows`` but not in ``n_kept``.
    """
    return roll_up(
        rows,
        "turn",
        levels,
        [count("is_listed").alias("n_kept"), bool_and("is_good").alias("is_good")],
    )


def stage_creative_versions(rows: DataFrame) -> DataFrame:
    """Project each allow-listed row to a creative fact with the same schema as ``stage_facts``.

    A file has about one row per creative and date, so a shuffle just to roll them up would gain nothing.
    ``ledger.get_latest_per_turn`` deduplicates them within the shuffle that the next join needs anyway.
    """
    return rows.filter("is_listed").selectExpr(
        "turn",
        f"'{CREATIVE.name}' AS level",
        f"{CREATIVE.ext_id} AS ext_id",
        "log_date",
        "1L AS n_rows",
        *COUNTERS,
        "src_row",
        f"{CREATIVE.parent_ext_id} AS parent_ext_id",
        "1L AS n_kept",
        "is_good",
    )


def stage_entities(rows: DataFrame) -> DataFrame:
    """Aggregate valid rows per entity into a ``turns`` bitmask, ``n_rows`` and the parent (null if rows conflict)."""
    return (
        explode_levels(rows.filter("is_good"), "parent_ext_id")
        .groupBy("ext_id", "level")
        .agg(
            expr(f"bit_or({TURN_BIT}) AS turns"),
            count("*").alias("n_rows"),
            expr(
                "if(min(parent_ext_id) = max(parent_ext_id), min(parent_ext_id), NULL) AS parent_ext_id"
            ),
        )
    )


def find_parent_conflicts(entities: DataFrame) -> DataFrame:
    """Find the staged entities whose rows reference more than one parent."""
    return entities.filter("parent_ext_id IS NULL").select("ext_id", "level")


def get_parent_references(
    staged: DataFrame, entities: DataFrame, conflicts: DataFrame
) -> DataFrame:
    """Return, per entity and ``parent_ext_id``, a bitmask of the ``turns`` whose first row for the entity has that parent."""
    conflicting_refs = (
        staged.join(conflicts, ["ext_id", "level"], "left_semi")
        .groupBy("ext_id", "level", "turn")
        .agg(min_by("parent_ext_id", "src_row").alias("parent_ext_id"))
        .groupBy("ext_id", "level", "parent_ext_id")
        .agg(expr(f"bit_or({TURN_BIT}) AS turns"))
    )
    return (
        entities.filter("parent_ext_id IS NOT NULL")
        .select(*conflicting_refs.columns)
        .union(conflicting_refs)
    )


def compute_row_stats(staged: DataFrame) -> DataFrame:
    """Compute rows read and kept, the first kept row's date (``cleared_date``) and distinct ``days`` per non-empty ``turn``.

    Every row rolls up to a campaign, so aggregating that level, the smallest, is sufficient.
    """
    return (
        staged.filter(is_level_in(CAMPAIGN))
        .groupBy("turn")
        .agg(
            F.sum("n_rows").alias("rows_read"),
            F.sum("n_kept").alias("rows_kept"),
            expr("min_by(log_date, src_row) FILTER (WHERE n_kept > 0) AS cleared_date"),
            collect_set(day_number()).alias("days"),
        )
    )


def compute_entity_stats(staged: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute distinct entity counts, two validation flags and a ``fingerprint`` of the facts per ``turn`` with kept rows."""
    counts = (
        entities.groupBy("turns")
        .agg(
            *(
                count_if(is_level_in(level)).alias(name)
                for level, name in zip(LEVELS, ENTITY_COUNT_COLUMNS)
            )
        )
        .withColumn("turn", explode(sequence(lit(1), lit(MAX_TURN))))
        .filter("getbit(turns, turn) = 1")
        .groupBy("turn")
        .agg(*(F.sum(name).alias(name) for name in ENTITY_COUNT_COLUMNS))
    )
    return (
        staged.filter("n_kept > 0")
        .groupBy("turn")
        .agg(
            bool_and(col("is_good") & ~any_counter("{c} IS NULL")).alias("values_ok"),
            bit_xor(xxhash64("*")).alias("fingerprint"),
        )
        .join(counts, "turn", "left")
        .withColumn("counts_ok", counts_are_plausible())
    )
