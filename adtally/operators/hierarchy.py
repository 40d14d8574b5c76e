"""Following stored parents, and finding the places where the hierarchy is broken.

A campaign fact always *reaches* its campaign. An order or creative fact reaches one through stored
parents, and only if every dimension row on the way exists, the campaign's included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, when

from adtally.model import CAMPAIGN, FEED_ORDER, LEVELS, HierarchyLevel, Tables
from adtally.operators.allow_list import get_listed_numeric_ids
from adtally.operators.levels import (
    union_facts,
    is_level_in,
    get_key_maps,
    get_max_ids,
    explode_levels,
)
from adtally.operators.skew import join_lookup
from adtally.scratch import materialize
from adtally.session import union_all


def lineage(tables: Tables, level: HierarchyLevel) -> DataFrame:
    """The surrogate ids of each entity that reaches a campaign, and of all its ancestors."""
    if level.parent is None:
        return tables[level.dimension].select(level.id)
    entities = tables[level.dimension].select(level.id, level.parent_id)
    return entities.join(lineage(tables, level.parent), level.parent_id)


def join_to_campaign(
    facts: DataFrame, tables: Tables, level: HierarchyLevel
) -> DataFrame:
    """The facts of a level that reach a campaign, with the ids of their ancestors."""
    return facts if level is CAMPAIGN else facts.join(lineage(tables, level), level.id)


def get_stored_parents(tables: Tables, level: HierarchyLevel) -> DataFrame:
    """Each stored entity's ``ext_id`` and ``parent_ext_id``, which is null if the parent has no row."""
    entities = tables[level.dimension].select(level.ext_id, level.parent_id)
    if level.parent:
        parents = tables[level.parent.dimension].select(
            level.parent_id, level.parent_ext_id
        )
        entities = entities.join(parents, level.parent_id, "left")
    return entities.selectExpr(
        f"{level.ext_id} AS ext_id", f"{level.parent_ext_id} AS parent_ext_id"
    )


def find_parent_conflicts(rows: DataFrame, tables: Tables) -> DataFrame:
    """The parents that typed rows claim for an entity other than its home.

    A stored entity's home is its stored parent; any other's is the parent in its first row.
    """
    entity = ["ext_id", "level"]
    claims = materialize(
        explode_levels(rows, "parent_ext_id")
        .groupBy(*entity, col("parent_ext_id").alias("claimed_parent"))
        .agg(
            count("*").alias("n_rows"),
            F.sum("impression_count").alias("impression_count"),
            F.min(struct(*FEED_ORDER)).alias("first"),
        )
    )
    first_claims = claims.groupBy(*entity).agg(
        min_by("claimed_parent", "first").alias("parent_ext_id")
    )
    stored = [
        get_stored_parents(tables, level).withColumn("level", lit(level.name))
        for level in LEVELS
    ]
    homes = union_all(
        [*stored, first_claims.join(get_key_maps(tables), entity, "left_anti")]
    )
    return (
        claims.join(homes.withColumnRenamed("parent_ext_id", "home_parent"), entity)
        .filter(~col("claimed_parent").eqNullSafe(col("home_parent")))
        .selectExpr(
            "level",
            "ext_id",
            "claimed_parent",
            "home_parent",
            "n_rows",
            "impression_count",
            "first.src_file AS first_file",
        )
    )


def get_foreign_keys(tables: Tables) -> DataFrame:
    """Every stored row that points at a dimension: its ``table_name``, and the ``level`` and ``entity_id`` meant."""
    facts = [
        union_facts(tables, [level]).withColumn("table_name", lit(level.facts))
        for level in LEVELS
    ]
    children = [
        tables[level.dimension].selectExpr(
            f"'{level.dimension}' AS table_name",
            f"'{level.parent.name}' AS level",
            f"{level.parent_id} AS entity_id",
        )
        for level in LEVELS
        if level.parent
    ]
    return union_all([*facts, *children])


def find_orphaned_keys(tables: Tables) -> DataFrame:
    """Per table, the surrogate ids that its rows point at but that no dimension row has."""
    return (
        get_foreign_keys(tables)
        .groupBy("table_name", "level", "entity_id")
        .agg(
            count("*").alias("n_rows"),
            F.sum("impression_count").alias("impression_count"),
            F.min("log_date").alias("first_log_date"),
            F.max("log_date").alias("last_log_date"),
        )
        .join(get_key_maps(tables), ["entity_id", "level"], "left")
        .filter(col("ext_id").isNull())
        .selectExpr(
            "table_name",
            "entity_id AS missing_id",
            "n_rows",
            "impression_count",
            "first_log_date",
            "last_log_date",
        )
    )


def find_dangling_ids_above_max(tables: Tables) -> dict[str, int]:
    """Per level name, the smallest id beyond the dimension's largest that stored rows already point at.

    The new entity that gets such an id inherits those rows. Sound tables have none, and Parquet's
    statistics then answer for the fact tables without a scan.
    """
    beyond = " OR ".join(
        f"(level = '{name}' AND entity_id > {last})"
        for name, last in get_max_ids(tables).items()
    )
    return dict(
        get_foreign_keys(tables)
        .filter(beyond)
        .groupBy("level")
        .agg(F.min("entity_id"))
        .collect()
    )


def find_delisted_entities(tables: Tables, advertisers: DataFrame) -> DataFrame:
    """``level``, ``entity_id`` and ``campaign_id`` of all that is stored under an unlisted advertiser."""
    listed = get_listed_numeric_ids(advertisers).select(
        col("number").alias("ext_advertiser_id")
    )
    campaigns = join_lookup(
        tables[CAMPAIGN.dimension], listed, "ext_advertiser_id", "left_anti"
    )
    branches = {
        **{level.dimension: tables[level.dimension] for level in LEVELS},
        CAMPAIGN.dimension: campaigns,
    }
    return union_all(
        lineage(branches, level).selectExpr(
            f"'{level.name}' AS level", f"{level.id} AS entity_id", CAMPAIGN.id
        )
        for level in LEVELS
    )


def drop_entities(tables: Tables, entities: DataFrame) -> dict[str, DataFrame]:
    """The six tables without the given entities and their facts."""
    remaining = {}
    for level in LEVELS:
        ids = entities.filter(is_level_in(level)).select(
            col("entity_id").alias(level.id)
        )
        for table in (level.dimension, level.facts):
            remaining[table] = tables[table].join(ids, level.id, "left_anti")
    return remaining


def count_campaign_descendants(tables: Tables, entities: DataFrame) -> DataFrame:
    """Per campaign among ``delisted_entities``, how many entities and facts hang under it."""
    facts = (
        union_facts(tables)
        .groupBy("level", "entity_id")
        .agg(
            count("*").alias("n_facts"),
            F.sum(when(is_level_in(CAMPAIGN), col("impression_count"))).alias("shown"),
        )
    )
    sizes = (
        entities.join(facts, ["level", "entity_id"], "left")
        .groupBy(CAMPAIGN.id)
        .agg(
            *(
                count_if(is_level_in(level)).alias(f"n_{level.name}s")
                for level in LEVELS
                if level.parent
            ),
            *(
                F.sum(when(is_level_in(level), col("n_facts"))).alias(
                    f"n_{level.name}_facts"
                )
                for level in LEVELS
            ),
            F.sum("shown").alias("impression_count"),
        )
        .fillna(0)
    )
    return (
        tables[CAMPAIGN.dimension]
        .select(CAMPAIGN.id, CAMPAIGN.ext_id, "ext_advertiser_id")
        .join(sizes, CAMPAIGN.id)
    )
