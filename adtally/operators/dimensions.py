"""Register new entities and resolve their surrogate ids.

Dimensions are insert-only. An entity's first row permanently sets its name and parent. New surrogate
ids are assigned sequentially after the maximum stored id, in order of first occurrence and without gaps.
The first row is selected by aggregation, so each sort task shuffles an entity's name and URL only once.

``file`` is the column that orders the files: either the file name or the file's position in a load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from adtally.functions.conversion import null_to_empty
from adtally.model import CAMPAIGN, CREATIVE, LEVELS, HierarchyLevel, Tables
from adtally.operators.allow_list import with_advertiser_name
from adtally.operators.levels import (
    is_level_in,
    case_by_level,
    get_key_maps,
    get_max_ids,
    explode_levels,
)
from adtally.operators.skew import repartition_for_sort, add_row_number
from adtally.session import union_all


def get_first_rows(
    rows: DataFrame,
    levels: Sequence[HierarchyLevel] = LEVELS,
    file: str = "src_file",
    fields: Sequence[str] = (),
) -> DataFrame:
    """Return the file, ``src_row`` and ``fields`` of the first typed row per combination of level and parent ids.

    The result includes every entity's first row. Deduplicating before exploding by level means that each row
    is sorted once rather than once per level. Rows are repartitioned first to limit how much each task sorts.
    """
    id_columns = dict.fromkeys(
        name
        for level in reversed(levels)
        for name in (level.ext_id, level.parent_ext_id)
    )
    repartitioned = repartition_for_sort(rows, [levels[-1].ext_id])
    return (
        repartitioned.groupBy(*id_columns)
        .agg(F.min(struct(file, "src_row", *fields)).alias("first"))
        .select(*id_columns, "first.*")
    )


def get_first_occurrences(
    occurrences: DataFrame, file: str = "src_file", attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the file, ``src_row``, ``parent_ext_id`` and attributes of the first row per ``level`` and ``ext_id``."""
    return (
        occurrences.groupBy("ext_id", "level")
        .agg(
            F.min(struct(file, "src_row", "parent_ext_id", *attributes)).alias("first")
        )
        .select("level", "ext_id", "first.*")
    )


def filter_new_entities(
    entities: DataFrame, tables: Tables, levels: Sequence[HierarchyLevel] = LEVELS
) -> DataFrame:
    """Return the rows whose ``level`` and ``ext_id`` have no matching dimension row."""
    return entities.join(get_key_maps(tables, levels), ["ext_id", "level"], "left_anti")


def new_keys(
    occurrences: DataFrame,
    tables: Tables,
    levels: Sequence[HierarchyLevel] = LEVELS,
    file: str = "src_file",
    attributes: Sequence[str] = (),
) -> DataFrame:
    """Return the first occurrence of each new entity, with its newly assigned ``entity_id``."""
    unregistered = filter_new_entities(
        get_first_occurrences(occurrences, file, attributes), tables, levels
    )
    numbered = add_row_number(unregistered, "number", ["level"], [file, "src_row"])
    entity_id = (case_by_level(get_max_ids(tables, levels)) + col("number")).alias(
        "entity_id"
    )
    return numbered.select(
        "level", "ext_id", entity_id, file, "src_row", "parent_ext_id", *attributes
    )


def new_entities(
    rows: DataFrame,
    tables: Tables,
    levels: Sequence[HierarchyLevel] = LEVELS,
    file: str = "src_file",
) -> DataFrame:
    """Return ``new_keys`` for typed rows, with ``name``, ``preview_url`` and ``listed_id`` where the level stores them."""
    attributes = {
        "name": null_to_empty("name"),
        "preview_url": when(
            is_level_in(CREATIVE),
            null_to_empty("preview_url") if CREATIVE in levels else lit(""),
        ),
        "listed_id": when(is_level_in(CAMPAIGN), col("listed_id")),
    }
    fields = [
        "listed_id",
        *(level.name_field for level in levels),
        *(["preview_url"] if CREATIVE in levels else []),
    ]
    candidate_rows = (
        get_first_rows(rows, levels, file, fields) if len(levels) > 1 else rows
    )
    occurrences = explode_levels(
        candidate_rows, "parent_ext_id", "name", levels=levels
    ).withColumns(attributes)
    return new_keys(occurrences, tables, levels, file, list(attributes))


def build_key_map(tables: Tables, keys: DataFrame, level: HierarchyLevel) -> DataFrame:
    """Union one level's stored and new keys, using that level's column names."""
    all_keys = union_all(
        [get_key_maps(tables, [level]), keys.filter(is_level_in(level))]
    )
    return all_keys.select(
        col("ext_id").alias(level.ext_id), col("entity_id").alias(level.id)
    )


def with_surrogate_ids(
    facts: DataFrame, tables: Tables, keys: DataFrame, level: HierarchyLevel
) -> DataFrame:
    """Return one level's rolled-up facts, joined to their stored or new surrogate ids."""
    level_facts = facts.filter(is_level_in(level)).withColumnRenamed(
        "ext_id", level.ext_id
    )
    return level_facts.join(build_key_map(tables, keys, level), level.ext_id)


def build_new_dimension_rows(
    level: HierarchyLevel, entities: DataFrame, advertisers: DataFrame, tables: Tables
) -> DataFrame:
    """Build the rows to append to a level's dimension from the ``new_entities`` of that level and its parent."""
    rows = entities.filter(is_level_in(level))
    if level is CAMPAIGN:
        campaigns = rows.withColumnRenamed("listed_id", "ext_advertiser_id")
        rows = with_advertiser_name(campaigns, advertisers).drop("ext_advertiser_id")
    column_mapping = {
        "entity_id": level.id,
        "ext_id": level.ext_id,
        "parent_ext_id": level.parent_ext_id,
    }
    rows = rows.withColumnsRenamed(column_mapping)
    if level.parent:
        rows = rows.join(
            build_key_map(tables, entities, level.parent), level.parent_ext_id
        )
    return rows.select(*tables[level.dimension].columns)


def resolve_keys(rows: DataFrame, tables: Tables, keys: DataFrame) -> DataFrame:
    """Return each typed row's three surrogate ids and ``n_created``, the number of entities it created."""
    position = struct("src_file", "src_row")
    all_keys = union_all(
        [
            get_key_maps(tables),
            keys.select("level", "ext_id", "entity_id", position.alias("created_by")),
        ]
    )
    rows = rows.withColumn("n_created", lit(0))
    for level in LEVELS:
        level_keys = all_keys.filter(is_level_in(level)).select(
            col("ext_id").alias(level.ext_id),
            col("entity_id").alias(level.id),
            "created_by",
        )
        n_created = col("n_created") + position.eqNullSafe(col("created_by")).cast(
            "int"
        )
        rows = (
            rows.join(level_keys, level.ext_id)
            .withColumn("n_created", n_created)
            .drop("created_by")
        )
    return rows.select(
        "src_row", "log_date", *(level.id for level in LEVELS), "n_created"
    )
