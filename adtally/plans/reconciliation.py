"""Jobs that reconcile the six stored tables against one another. See ``operators.balance`` for terminology."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.model import CAMPAIGN, CREATIVE, ORDER
from adtally.operators import balance, hierarchy
from adtally.plans import sql
from adtally.sources.dataset import Dataset


def totals_from_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate campaign facts to all-time totals per campaign, including campaigns with no dimension row."""
    return balance.compute_campaign_totals(Dataset(spark, data_dir), CAMPAIGN)


TOTALS_FROM_CAMPAIGNS_SQL = f"SELECT campaign_id, count(*) AS n_facts, {sql.COUNTER_SUMS} FROM campaign_daily GROUP BY ALL"


def totals_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up order facts to all-time totals per campaign, joining through the stored dimension tables."""
    return balance.compute_campaign_totals(Dataset(spark, data_dir), ORDER)


TOTALS_FROM_ORDERS_SQL = f"""WITH {sql.FACTS_WITH_CAMPAIGN_CTE}
SELECT campaign_id, count(DISTINCT order_id) AS n_orders, count(*) AS n_facts, {sql.COUNTER_SUMS}
FROM reached WHERE level = 'order' GROUP BY ALL"""


def totals_from_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up creative facts to all-time totals per campaign, joining through the stored dimension tables."""
    return balance.compute_campaign_totals(Dataset(spark, data_dir), CREATIVE)


TOTALS_FROM_CREATIVES_SQL = f"""WITH {sql.FACTS_WITH_CAMPAIGN_CTE}
SELECT campaign_id, count(DISTINCT order_id) AS n_orders, count(DISTINCT creative_id) AS n_creatives,
       count(*) AS n_facts, {sql.COUNTER_SUMS}
FROM reached WHERE level = 'creative' GROUP BY ALL"""


def _level_comparison_sql(group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, max(impression_count) FILTER (level = 'campaign') AS campaign_impressions,
           max(impression_count) FILTER (level = 'order') AS order_impressions,
           max(impression_count) FILTER (level = 'creative') AS creative_impressions,
           CASE WHEN count(*) < 3 THEN 'MISSING_LEVEL' WHEN count(DISTINCT [{sql.COUNTER_COLUMNS}]) > 1 THEN 'DIFFERENT'
                ELSE 'OK' END AS status,
           {sql.for_each_counter("(count(DISTINCT {c}) > 1)::INT", " + ")} AS n_counters_off
    FROM (SELECT {group_keys}, level, {sql.COUNTER_SUMS} FROM reached GROUP BY ALL) GROUP BY {group_keys}"""


def check_cross_level_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each campaign's all-time totals match across the three hierarchy levels."""
    return balance.reconcile_level_totals(Dataset(spark, data_dir))


CHECK_CROSS_LEVEL_SUMS_SQL = (
    f"WITH {sql.FACTS_WITH_CAMPAIGN_CTE} {_level_comparison_sql('campaign_id')}"
)


def reconcile_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign dates whose totals differ across levels, including errors that cancel out in the all-time check."""
    return balance.find_unbalanced_dates(Dataset(spark, data_dir))


RECONCILE_CAMPAIGN_DAYS_SQL = f"""WITH {sql.FACTS_WITH_CAMPAIGN_CTE},
dates AS ({_level_comparison_sql("campaign_id, log_date")}),
all_time AS ({_level_comparison_sql("campaign_id")})
SELECT campaign_id, log_date, dates.status, dates.campaign_impressions, dates.order_impressions,
       dates.creative_impressions, all_time.status = 'OK' AS cancels_out
FROM dates JOIN all_time USING (campaign_id) WHERE dates.status <> 'OK'"""


def reconcile_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order facts that differ from the sum of their creatives, e.g. after a creative moves within its campaign."""
    return balance.find_unbalanced_orders(Dataset(spark, data_dir))


RECONCILE_ORDERS_SQL = f"""
WITH creatives AS (
    SELECT order_id, log_date, {sql.COUNTER_SUMS} FROM creative_daily JOIN dim_creative USING (creative_id) GROUP BY ALL)
SELECT order_id, log_date, campaign_id,
       CASE WHEN c.log_date IS NULL THEN 'ORDER_ONLY' WHEN o.log_date IS NULL THEN 'CREATIVES_ONLY'
            ELSE 'DIFFERENT' END AS status,
       {sql.for_each_counter("coalesce(o.{c}, 0) - coalesce(c.{c}, 0) AS {c}")}
FROM order_daily o FULL JOIN creatives c USING (order_id, log_date) JOIN dim_order USING (order_id)
WHERE {sql.for_each_counter("o.{c} IS DISTINCT FROM c.{c}", " OR ")}"""


def audit_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference a missing dimension row. Roll-ups silently drop the affected rows."""
    return hierarchy.find_orphaned_keys(Dataset(spark, data_dir))


AUDIT_ORPHANS_SQL = f"""WITH {sql.FACTS_CTE}, {sql.STORED_KEYS_CTE}
SELECT level || '_daily' AS table_name, entity_id AS missing_id, count(*) AS n_rows,
       sum(impression_count)::BIGINT AS impression_count, min(log_date) AS first_log_date,
       max(log_date) AS last_log_date
FROM facts ANTI JOIN stored_keys USING (level, entity_id) GROUP BY ALL
UNION ALL
SELECT 'dim_order', campaign_id, count(*), NULL, NULL, NULL
FROM dim_order ANTI JOIN dim_campaign USING (campaign_id) GROUP BY campaign_id
UNION ALL
SELECT 'dim_creative', order_id, count(*), NULL, NULL, NULL
FROM dim_creative ANTI JOIN dim_order USING (order_id) GROUP BY order_id"""
