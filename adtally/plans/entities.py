"""Jobs for campaigns, orders and creatives: registration, surrogate keys, names and parent relationships.

All jobs read the valid feed rows from every file, and no file is rejected. The registration jobs append to the
target's dimension tables, falling back to ``data_dir`` for any that the target does not have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.model import CAMPAIGN, CREATIVE, LEVELS, ORDER, HierarchyLevel
from adtally.operators import dimensions, hierarchy, links, names
from adtally.operators.levels import get_max_ids, explode_levels
from adtally.plans import sql
from adtally.plans.common import get_valid_feed_rows, get_target_warehouse
from adtally.scratch import materialize, scratch_space
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Append, TablesWithFallback


def register_campaigns(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new campaigns to the campaign dimension, taking advertiser names from the allow-list."""
    return _register_entities(Dataset(spark, data_dir), CAMPAIGN, target)


REGISTER_CAMPAIGNS_SQL = f"""WITH {sql.SURROGATE_KEYS_CTE}
SELECT ext_campaign_id, campaign_id, name, ext_advertiser_id, advertiser_name, false AS is_new FROM dim_campaign
UNION ALL
SELECT ext_id, entity_id, name, ext_advertiser_id, advertiser_name, true FROM newcomers WHERE level = 'campaign'"""


def register_orders(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new campaigns and orders to their dimensions. An order's parent is the first campaign it appears with."""
    return _register_entities(Dataset(spark, data_dir), ORDER, target)


REGISTER_ORDERS_SQL = f"""WITH {sql.SURROGATE_KEYS_CTE}
SELECT ext_order_id, order_id, name, campaign_id, false AS is_new FROM dim_order
UNION ALL
SELECT n.ext_id, n.entity_id, n.name, parent.entity_id, true
FROM newcomers n JOIN keys parent ON parent.ext_id = n.parent_ext_id AND parent.level = 'campaign'
WHERE n.level = 'order'"""


def register_creatives(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new entities to all three dimensions. A creative's parent is the first order it appears with."""
    return _register_entities(Dataset(spark, data_dir), CREATIVE, target)


REGISTER_CREATIVES_SQL = f"""WITH {sql.SURROGATE_KEYS_CTE}
SELECT ext_creative_id, creative_id, name, preview_url, order_id, false AS is_new FROM dim_creative
UNION ALL
SELECT n.ext_id, n.entity_id, n.name, n.preview_url, parent.entity_id, true
FROM newcomers n JOIN keys parent ON parent.ext_id = n.parent_ext_id AND parent.level = 'order'
WHERE n.level = 'creative'"""


def _register_entities(
    dataset: Dataset, lowest_level: HierarchyLevel, target: str | None
) -> DataFrame:
    """Append new entities down to ``lowest_level`` in one commit, and return that dimension with an ``is_new`` flag."""
    warehouse = get_target_warehouse(dataset.spark, target)
    base_snapshot = warehouse.snapshot()
    tables = TablesWithFallback(dataset, base_snapshot)
    with scratch_space(dataset.spark) as save_fn:
        new_entities_df = save_fn(
            dimensions.new_entities(
                get_valid_feed_rows(dataset), tables, lowest_level.lineage
            )
        )
        changes = {
            level.dimension: Append(
                dimensions.build_new_dimension_rows(
                    level, new_entities_df, dataset["advertiser_list"], tables
                )
            )
            for level in lowest_level.lineage
        }
        dimension_df = warehouse.commit(base_snapshot, tables.completed(changes))[
            lowest_level.dimension
        ]
    is_new = (
        col(lowest_level.id) > get_max_ids(tables, [lowest_level])[lowest_level.name]
    )
    return dimension_df.select(
        lowest_level.ext_id,
        *dimension_df.drop(lowest_level.ext_id).columns,
        is_new.alias("is_new"),
    )


def resolve_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row's three surrogate keys, including those of entities that are new in this feed."""
    dataset = Dataset(spark, data_dir)
    ext_id_cols = [level.ext_id for level in LEVELS]
    feed_df = materialize(
        get_valid_feed_rows(dataset).select(
            "src_file", "src_row", "log_date", "ext_advertiser_id", *ext_id_cols
        )
    )
    new_keys_df = materialize(
        dimensions.new_keys(
            explode_levels(dimensions.get_first_rows(feed_df), "parent_ext_id"), dataset
        )
    )
    return dimensions.resolve_keys(feed_df, dataset, new_keys_df)


RESOLVE_SURROGATE_KEYS_SQL = f"""WITH {sql.SURROGATE_KEYS_CTE}
SELECT src_row, log_date, max(entity_id) FILTER (level = 'campaign') AS campaign_id,
       max(entity_id) FILTER (level = 'order') AS order_id, max(entity_id) FILTER (level = 'creative') AS creative_id,
       (SELECT count(*) FROM newcomers n WHERE n.src_row = sightings.src_row)::INT AS n_created
FROM sightings JOIN keys USING (level, ext_id) GROUP BY src_row, log_date"""


def entity_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's name history, with a version number and the first and last date of each version."""
    return names.build_name_history(get_valid_feed_rows(Dataset(spark, data_dir)))


_IN_ORDER = "PARTITION BY level, ext_id ORDER BY log_date, src_file, src_row"

ENTITY_NAME_HISTORY_SQL = f"""WITH {sql.OCCURRENCES_CTE},
marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER ({_IN_ORDER}) AS starts FROM sightings WHERE name <> ''),
numbered AS (SELECT *, sum(starts::INT) OVER ({_IN_ORDER})::BIGINT AS version_no FROM marked)
SELECT level, ext_id, version_no, name, min(log_date) AS first_log_date, max(log_date) AS last_log_date,
       count(*) AS n_rows, version_no = max(version_no) OVER (PARTITION BY level, ext_id) AS is_current
FROM numbered GROUP BY level, ext_id, version_no, name"""


def outdated_entity_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored entity and advertiser names that no longer match the latest feed or allow-list."""
    dataset = Dataset(spark, data_dir)
    return names.find_outdated_names(
        get_valid_feed_rows(dataset), dataset["advertiser_list"], dataset
    )


OUTDATED_ENTITY_NAMES_SQL = f"""WITH {sql.OCCURRENCES_CTE}, {sql.STORED_KEYS_CTE},
latest AS (
    SELECT level, ext_id, last(name ORDER BY log_date, src_file, src_row) AS current_value
    FROM sightings WHERE name <> '' GROUP BY ALL)
SELECT level, entity_id, 'name' AS attribute, ext_id, name AS stored_value, current_value
FROM stored_keys JOIN latest USING (level, ext_id) WHERE name <> current_value
UNION ALL
SELECT 'campaign', campaign_id, 'advertiser_name', ext_campaign_id, c.advertiser_name, listed.advertiser_name
FROM dim_campaign c JOIN listed ON listed.ext_advertiser_id = c.ext_advertiser_id::VARCHAR
WHERE c.advertiser_name <> listed.advertiser_name"""


def parent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entities whose parent in the feed differs from the registered one, a hidden cause of rejected files."""
    dataset = Dataset(spark, data_dir)
    return hierarchy.find_parent_conflicts(get_valid_feed_rows(dataset), dataset)


PARENT_CONFLICTS_SQL = f"""WITH {sql.SURROGATE_KEYS_CTE},
homes AS (
    SELECT level, ext_id, parent_ext_id AS home_parent FROM newcomers
    UNION ALL SELECT 'campaign', ext_campaign_id, ext_advertiser_id FROM dim_campaign
    UNION ALL SELECT 'order', ext_order_id, ext_campaign_id FROM dim_order LEFT JOIN dim_campaign USING (campaign_id)
    UNION ALL SELECT 'creative', ext_creative_id, ext_order_id FROM dim_creative LEFT JOIN dim_order USING (order_id))
SELECT level, ext_id, parent_ext_id AS claimed_parent, home_parent, count(*) AS n_rows,
       sum(impression_count)::BIGINT AS impression_count, min(src_file) AS first_file
FROM sightings JOIN homes USING (level, ext_id) WHERE parent_ext_id IS DISTINCT FROM home_parent GROUP BY ALL"""


def linked_campaign_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group campaigns into connected components by shared orders or creatives. Totals only reconcile per group."""
    return links.find_campaign_groups(get_valid_feed_rows(Dataset(spark, data_dir)))


LINKED_CAMPAIGN_GROUPS_SQL = f"""WITH RECURSIVE {sql.OCCURRENCES_CTE},
members AS (SELECT DISTINCT level, ext_id, ext_campaign_id FROM sightings),
links AS (
    SELECT DISTINCT a.ext_campaign_id AS one, b.ext_campaign_id AS other
    FROM members a JOIN members b USING (level, ext_id)),
chains AS (
    SELECT one, other FROM links UNION SELECT chains.one, links.other
    FROM chains JOIN links ON chains.other = links.one),
labels AS (SELECT one AS ext_campaign_id, min(other) AS group_id FROM chains GROUP BY one),
sizes AS (
    SELECT group_id, count(DISTINCT ext_campaign_id) AS n_campaigns, count(DISTINCT ext_order_id) AS n_orders,
           count(DISTINCT ext_creative_id) AS n_creatives
    FROM good JOIN labels USING (ext_campaign_id) GROUP BY group_id)
SELECT ext_campaign_id, group_id, n_campaigns, n_orders, n_creatives FROM labels JOIN sizes USING (group_id)"""
