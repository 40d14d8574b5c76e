"""Reporting jobs for campaign managers and analysts, built on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import reports, trends
from adtally.plans import sql
from adtally.sources.dataset import Dataset


def advertiser_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery, click rate and completion rate per advertiser and month, with subtotals and a grand total."""
    return reports.advertiser_months(Dataset(spark, data_dir))


ADVERTISER_MONTH_REPORT_SQL = f"""
WITH names AS (
    SELECT ext_advertiser_id, arg_max(advertiser_name, campaign_id) AS advertiser_name FROM dim_campaign GROUP BY ALL),
sums AS (
    SELECT ext_advertiser_id, {sql.MONTH_EXPR} AS month, count(DISTINCT campaign_id) AS n_campaigns, {sql.COUNTER_SUMS}
    FROM campaign_daily JOIN dim_campaign USING (campaign_id)
    GROUP BY CUBE (ext_advertiser_id, month) HAVING count(*) > 0)
SELECT coalesce(ext_advertiser_id::VARCHAR, 'ALL') AS advertiser, coalesce(month, 'ALL') AS log_month, advertiser_name,
       n_campaigns, {sql.COUNTER_COLUMNS}, if(impression_count > 0, click_count / impression_count, NULL) AS click_rate,
       if(impression_count > 0, viewed100_count / impression_count, NULL) AS completion_rate
FROM sums LEFT JOIN names USING (ext_advertiser_id)"""


def campaign_view_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's view funnel by video quartile, flagging the stage with the largest drop-off."""
    return reports.view_funnel(Dataset(spark, data_dir)["campaign_daily"])


CAMPAIGN_VIEW_FUNNEL_SQL = f"""
WITH stages AS (
    SELECT campaign_id, impression_count, unnest([25, 50, 75, 100]) AS stage,
           unnest([viewed25_count, viewed50_count, viewed75_count, viewed100_count]) AS n_views,
           unnest([impression_count, viewed25_count, viewed50_count, viewed75_count]) AS n_before
    FROM (SELECT campaign_id, {sql.COUNTER_SUMS} FROM campaign_daily GROUP BY ALL))
SELECT campaign_id, stage, n_views, n_before - n_views AS n_lost,
       if(impression_count > 0, n_views / impression_count, NULL) AS reach_rate,
       if(n_before > 0, n_views / n_before, NULL) AS step_rate,
       row_number() OVER (PARTITION BY campaign_id ORDER BY n_lost DESC, stage) = 1 AS is_worst
FROM stages"""


def top_creatives_per_campaign(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return each campaign's top ``places`` creatives by completed views, with their share of the campaign total."""
    return reports.top_creatives(Dataset(spark, data_dir), places)


TOP_CREATIVES_PER_CAMPAIGN_SQL = f"""WITH {sql.FACTS_WITH_CAMPAIGN_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY viewed100_count DESC, creative_id)::INT AS place,
           sum(viewed100_count) OVER (PARTITION BY campaign_id) AS total
    FROM (SELECT campaign_id, creative_id, {sql.COUNTER_SUMS} FROM reached WHERE level = 'creative' GROUP BY ALL))
SELECT campaign_id, place, creative_id, name AS creative_name, impression_count, viewed100_count,
       if(total > 0, viewed100_count / total, NULL) AS view_share
FROM ranked JOIN dim_creative USING (creative_id) WHERE place <= 3"""

_CAMPAIGN_DAYS = f"""days AS (
    SELECT campaign_id, {sql.DAY_EXPR} AS log_day, sum(impression_count)::BIGINT AS impression_count
    FROM campaign_daily WHERE log_date <> 0 GROUP BY ALL)"""


def campaign_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pacing per campaign and day: trailing 7-day, prior 7-day, month-to-date and lifetime impressions."""
    return trends.compute_running_totals(Dataset(spark, data_dir)["campaign_daily"])


CAMPAIGN_RUNNING_TOTALS_SQL = f"""WITH {_CAMPAIGN_DAYS}
SELECT d.*, sum(past.impression_count) FILTER (d.log_day - past.log_day < 7)::BIGINT AS last_7_days,
       coalesce(sum(past.impression_count) FILTER (d.log_day - past.log_day BETWEEN 7 AND 13), 0)::BIGINT
           AS prior_7_days,
       sum(past.impression_count) FILTER (past.log_day >= date_trunc('month', d.log_day))::BIGINT AS month_to_date,
       sum(past.impression_count)::BIGINT AS lifetime
FROM days d JOIN days past ON past.campaign_id = d.campaign_id AND past.log_day <= d.log_day GROUP BY ALL"""


def campaign_delivery_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in daily campaign impressions against the prior 14 days, which load validation misses."""
    return trends.detect_delivery_anomalies(Dataset(spark, data_dir)["campaign_daily"])


CAMPAIGN_DELIVERY_ANOMALIES_SQL = f"""WITH {_CAMPAIGN_DAYS},
assessed AS (
    SELECT d.*, count(*) AS n_history_days, median(past.impression_count) AS baseline
    FROM days d JOIN days past ON past.campaign_id = d.campaign_id AND d.log_day - past.log_day BETWEEN 1 AND 14
    GROUP BY ALL)
SELECT *, if(impression_count > baseline, 'SPIKE', 'DROP') AS direction FROM assessed
WHERE n_history_days >= 7 AND baseline > 0 AND (impression_count > 3 * baseline OR 3 * impression_count < baseline)"""


def order_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between each order's active days and count the gap days on which its campaign had other active orders."""
    return trends.find_delivery_gaps(Dataset(spark, data_dir))


ORDER_DELIVERY_GAPS_SQL = f"""
WITH active AS (
    SELECT order_id, campaign_id, {sql.DAY_EXPR} AS log_day FROM order_daily JOIN dim_order USING (order_id)
    WHERE log_date <> 0 GROUP BY ALL HAVING sum(impression_count) > 0),
gaps AS (
    SELECT order_id, campaign_id, log_day + 1 AS gap_start,
           lead(log_day) OVER (PARTITION BY order_id ORDER BY log_day) - 1 AS gap_end
    FROM active QUALIFY gap_end >= gap_start)
SELECT order_id, gap_start, gap_end, gap_end - gap_start + 1 AS n_days, campaign_id,
       (SELECT count(DISTINCT log_day) FROM active
        WHERE active.campaign_id = gaps.campaign_id AND log_day BETWEEN gap_start AND gap_end) AS n_days_others_active
FROM gaps"""


def creative_wear_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure creative click rate decay by weeks since launch, for each launch-month cohort."""
    return trends.compute_wear_out(Dataset(spark, data_dir)["creative_daily"])


CREATIVE_WEAR_OUT_SQL = f"""
WITH usable AS (
    SELECT *, {sql.DAY_EXPR} AS log_day, min({sql.DAY_EXPR}) OVER (PARTITION BY creative_id) AS launch_day FROM creative_daily
    WHERE log_date <> 0 AND impression_count > 0 AND click_count BETWEEN 0 AND impression_count),
weeks AS (
    SELECT creative_id, strftime(launch_day, '%Y-%m') AS launch_month, ((log_day - launch_day) // 7)::INT AS age_week,
           {sql.COUNTER_SUMS}
    FROM usable GROUP BY ALL),
launches AS (SELECT launch_month, count(DISTINCT creative_id) AS n_launched FROM weeks GROUP BY ALL)
SELECT launch_month, age_week, count(*) AS n_creatives, count(*) / max(n_launched) AS share_on_air,
       sum(impression_count)::BIGINT AS impression_count, sum(click_count)::BIGINT AS click_count,
       avg(click_count / impression_count) AS mean_click_rate
FROM weeks JOIN launches USING (launch_month) GROUP BY ALL"""
