"""Views with a ``level`` column, so that all three levels are processed in one scan and one shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from adtally.model import CAMPAIGN, COUNTERS, CREATIVE, LEVELS, HierarchyLevel, Tables
from adtally.session import union_all


def is_level_in(*levels: HierarchyLevel) -> Column:
    return col("level").isin([level.name for level in levels])


def explode_levels(
    rows: DataFrame, *fields: str, levels: Sequence[HierarchyLevel] = LEVELS
) -> DataFrame:
    """Explode each delivery row into one row per level, adding ``level``, ``ext_id`` and the requested fields.

    The supported fields are ``name`` and ``parent_ext_id``.
    """
    stack_args = []
    for level in levels:
        source_columns = {
            "name": level.name_field,
            "parent_ext_id": level.parent_ext_id,
        }
        stack_args += [
            f"'{level.name}'",
            level.ext_id,
            *(source_columns[field] for field in fields),
        ]
    aliases = ", ".join(["level", "ext_id", *fields])
    return rows.selectExpr(
        "*", f"stack({len(levels)}, {', '.join(stack_args)}) AS ({aliases})"
    )


def union_facts(tables: Tables, levels: Sequence[HierarchyLevel] = LEVELS) -> DataFrame:
    """Union the fact tables into ``level``, ``entity_id``, ``log_date`` and the counters."""
    return union_all(
        tables[level.facts].selectExpr(
            f"'{level.name}' AS level",
            f"{level.id} AS entity_id",
            "log_date",
            *COUNTERS,
        )
        for level in levels
    )


def get_key_maps(
    tables: Tables, levels: Sequence[HierarchyLevel] = LEVELS
) -> DataFrame:
    """Map each stored entity's ``level`` and ``ext_id`` to its surrogate id, ``entity_id``."""
    return union_all(
        tables[level.dimension].selectExpr(*_key_columns(level)) for level in levels
    )


def get_max_ids(
    tables: Tables, levels: Sequence[HierarchyLevel] = LEVELS
) -> dict[str, int]:
    """Return each dimension's maximum surrogate id by level name, or 0 if the dimension is empty."""
    max_ids = dict(
        get_key_maps(tables, levels).groupBy("level").agg(F.max("entity_id")).collect()
    )
    return {level.name: max_ids.get(level.name, 0) for level in levels}


def case_by_level(values: Mapping[str, object]) -> Column:
    """Build a CASE expression that maps each row's ``level`` to the given SQL expression or number."""
    cases = " ".join(f"WHEN '{name}' THEN {value}" for name, value in values.items())
    return expr(f"CASE level {cases} END")


def union_dimensions(tables: Tables) -> DataFrame:
    """Union the dimension tables. A campaign's ``parent_id`` is its advertiser's external id."""
    return union_all(
        tables[level.dimension].selectExpr(
            *_key_columns(level),
            "name",
            "preview_url" if level is CREATIVE else "string(NULL) AS preview_url",
            f"{level.parent_id} AS parent_id",
            (
                "advertiser_name"
                if level is CAMPAIGN
                else "string(NULL) AS advertiser_name"
            ),
        )
        for level in LEVELS
    )


def union_facts_with_ext_ids(tables: Tables) -> DataFrame:
    """Return ``union_facts`` with each entity's ``ext_id`` (null if the dimension row is missing)."""
    joined = union_facts(tables).join(
        get_key_maps(tables), ["entity_id", "level"], "left"
    )
    return joined.select("level", "entity_id", "log_date", "ext_id", *COUNTERS)


def _key_columns(level: HierarchyLevel) -> list[str]:
    return [
        f"'{level.name}' AS level",
        f"{level.ext_id} AS ext_id",
        f"{level.id} AS entity_id",
    ]
