"""Individual load steps as standalone jobs, for tracing the lineage of a row or an id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.model import CAMPAIGN, COUNTERS, CREATIVE, ORDER
from adtally.operators.dimensions import get_first_rows, get_first_occurrences, new_keys
from adtally.operators.hierarchy import join_to_campaign
from adtally.operators.levels import get_key_maps, explode_levels
from adtally.plans import sql
from adtally.plans.common import get_valid_feed_rows, get_allowed_feed_rows
from adtally.sources.dataset import Dataset


def semi_join_allow_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that match the allow-list, before type conversion."""
    dataset = Dataset(spark, data_dir)
    return get_allowed_feed_rows(dataset).select(*dataset["feed_rows"].columns)


SEMI_JOIN_ALLOW_LIST_SQL = f"WITH {sql.ALLOW_LIST_CTE} FROM feed_rows SEMI JOIN listed USING (ext_advertiser_id)"


def scan_key_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from external id to surrogate key for each stored entity."""
    return get_key_maps(Dataset(spark, data_dir))


SCAN_KEY_MAPS_SQL = (
    f"WITH {sql.STORED_KEYS_CTE} SELECT level, ext_id, entity_id FROM stored_keys"
)


def dedupe_entities_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid row of each entity in the feed, with the parent it references."""
    return get_first_occurrences(
        explode_levels(
            get_first_rows(get_valid_feed_rows(Dataset(spark, data_dir))),
            "parent_ext_id",
        )
    )


DEDUPE_ENTITIES_FIRST_SQL = f"WITH {sql.FIRST_OCCURRENCES_CTE} SELECT level, ext_id, src_file, src_row, parent_ext_id FROM firsts"


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed entities missing from the dimensions, each with its new surrogate key and source row."""
    dataset = Dataset(spark, data_dir)
    return new_keys(
        explode_levels(get_first_rows(get_valid_feed_rows(dataset)), "parent_ext_id"),
        dataset,
    )


ASSIGN_SURROGATE_KEYS_SQL = f"""WITH {sql.SURROGATE_KEYS_CTE}
SELECT level, ext_id, entity_id, src_file, src_row, parent_ext_id FROM newcomers"""


def join_order_to_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order fact to its campaign through the stored parent key."""
    dataset = Dataset(spark, data_dir)
    return join_to_campaign(dataset[ORDER.facts], dataset, ORDER).select(
        CAMPAIGN.id, ORDER.id, "log_date", *COUNTERS
    )


JOIN_ORDER_TO_CAMPAIGN_SQL = f"""WITH {sql.FACTS_WITH_CAMPAIGN_CTE}
SELECT * EXCLUDE (level, creative_id) FROM reached WHERE level = 'order'"""


def join_creative_to_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each creative fact to its order and campaign through the stored parent keys."""
    dataset = Dataset(spark, data_dir)
    facts = join_to_campaign(dataset[CREATIVE.facts], dataset, CREATIVE)
    return facts.select(CAMPAIGN.id, ORDER.id, CREATIVE.id, "log_date", *COUNTERS)


JOIN_CREATIVE_TO_CAMPAIGN_SQL = f"WITH {sql.FACTS_WITH_CAMPAIGN_CTE} SELECT * EXCLUDE (level) FROM reached WHERE level = 'creative'"
