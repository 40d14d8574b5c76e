"""Time series metrics for ad delivery. Facts with an unknown date are excluded.

Facts are first aggregated per entity and calendar day, so window sizes are bounded by the number of
days, regardless of how many rows an entity has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    first,
    floor,
    get,
    lag,
    lit,
    row_number,
    shiftright,
    size,
    sort_array,
    trunc,
    when,
)

from adtally.functions.counters import has_valid_click_rate
from adtally.functions.days import day_number, has_known_date, format_month
from adtally.model import CAMPAIGN, CREATIVE, ORDER, HierarchyLevel, Tables
from adtally.operators.skew import join_lookup


def aggregate_daily_impressions(
    facts_df: DataFrame, level: HierarchyLevel
) -> DataFrame:
    """Sum ``impression_count`` per entity and ``day`` number."""
    return (
        facts_df.filter(has_known_date())
        .groupBy(level.id, day_number().alias("day"))
        .agg(F.sum("impression_count").alias("impression_count"))
    )


def compute_running_totals(campaign_facts_df: DataFrame) -> DataFrame:
    """Compute last 7 days, prior 7 days, month-to-date and lifetime impressions per campaign and day."""
    campaign_window = Window.partitionBy(CAMPAIGN.id).orderBy("day")
    month_window = Window.partitionBy(CAMPAIGN.id, trunc("log_day", "month")).orderBy(
        "day"
    )
    impression_sum = F.sum("impression_count")
    return (
        aggregate_daily_impressions(campaign_facts_df, CAMPAIGN)
        .withColumn("log_day", date_from_unix_date("day"))
        .select(
            CAMPAIGN.id,
            "log_day",
            "impression_count",
            impression_sum.over(campaign_window.rangeBetween(-6, 0)).alias(
                "last_7_days"
            ),
            coalesce(
                impression_sum.over(campaign_window.rangeBetween(-13, -7)), lit(0)
            ).alias("prior_7_days"),
            impression_sum.over(month_window).alias("month_to_date"),
            impression_sum.over(campaign_window).alias("lifetime"),
        )
    )


def detect_delivery_anomalies(
    campaign_facts_df: DataFrame,
    history_days: int = 14,
    min_history_days: int = 7,
    factor: int = 3,
) -> DataFrame:
    """Return campaign days whose impressions are more than ``factor`` times above or below the trailing median."""
    history_window = (
        Window.partitionBy(CAMPAIGN.id).orderBy("day").rangeBetween(-history_days, -1)
    )
    history_size = size("history")

    def get_middle_value(index: Column) -> Column:
        return get("history", shiftright(index, 1)).cast("decimal(20, 0)")

    # Twice the median is an integer, which keeps the comparisons exact.
    twice_median = col("twice_median")
    twice_current = col("impression_count").cast("decimal(20, 0)") * 2
    direction = when(twice_current > twice_median * factor, "SPIKE").when(
        twice_current * factor < twice_median, "DROP"
    )
    return (
        aggregate_daily_impressions(campaign_facts_df, CAMPAIGN)
        .withColumn(
            "history", sort_array(collect_list("impression_count").over(history_window))
        )
        .filter(history_size >= min_history_days)
        .withColumn(
            "twice_median",
            get_middle_value(history_size - 1) + get_middle_value(history_size),
        )
        .filter((twice_median > 0) & direction.isNotNull())
        .select(
            CAMPAIGN.id,
            date_from_unix_date("day").alias("log_day"),
            "impression_count",
            history_size.cast("bigint").alias("n_history_days"),
            (twice_median.cast("double") / 2).alias("baseline"),
            direction.alias("direction"),
        )
    )


def find_delivery_gaps(tables: Tables) -> DataFrame:
    """Find gaps between an order's active days, and count the days in each gap on which its campaign was active.

    Each campaign's active days are numbered once, so the count follows from the row numbers on either
    side of the gap.
    """
    active_order_days_df = (
        aggregate_daily_impressions(tables[ORDER.facts], ORDER)
        .filter("impression_count > 0")
        .join(tables[ORDER.dimension].select(ORDER.id, CAMPAIGN.id), ORDER.id)
    )
    campaign_days_df = (
        active_order_days_df.select(CAMPAIGN.id, "day")
        .distinct()
        .withColumn(
            "nth_day", row_number().over(Window.partitionBy(CAMPAIGN.id).orderBy("day"))
        )
    )
    order_window = Window.partitionBy(ORDER.id).orderBy("day")

    def get_gap_size(column: str) -> Column:
        return (col(column) - lag(column).over(order_window) - 1).cast("bigint")

    return (
        join_lookup(active_order_days_df, campaign_days_df, [CAMPAIGN.id, "day"])
        .select(
            ORDER.id,
            date_from_unix_date(lag("day").over(order_window) + 1).alias("gap_start"),
            date_from_unix_date(col("day") - 1).alias("gap_end"),
            get_gap_size("day").alias("n_days"),
            CAMPAIGN.id,
            get_gap_size("nth_day").alias("n_days_others_active"),
        )
        .filter("n_days > 0")
    )


def compute_wear_out(creative_facts_df: DataFrame) -> DataFrame:
    """Compute click rates and the share of creatives still active, per launch month cohort and week since launch."""
    sum_cols = [
        F.sum(counter).alias(counter) for counter in ("impression_count", "click_count")
    ]
    launch_day = col("launch_day")
    weekly_df = (
        creative_facts_df.filter(has_known_date() & has_valid_click_rate())
        .groupBy(CREATIVE.id, day_number().alias("day"))
        .agg(*sum_cols)
        .withColumn("launch_day", F.min("day").over(Window.partitionBy(CREATIVE.id)))
        .groupBy(
            CREATIVE.id,
            launch_day,
            floor((col("day") - launch_day) / 7).cast("int").alias("age_week"),
        )
        .agg(*sum_cols)
    )
    cohorts_df = weekly_df.groupBy(
        format_month(date_from_unix_date(launch_day)).alias("launch_month"), "age_week"
    ).agg(
        count("*").alias("n_creatives"),
        *sum_cols,
        avg(col("click_count") / col("impression_count")).alias("mean_click_rate"),
    )
    cohort_size = first("n_creatives").over(
        Window.partitionBy("launch_month").orderBy("age_week")
    )
    return cohorts_df.select(
        "launch_month",
        "age_week",
        "n_creatives",
        (col("n_creatives") / cohort_size).alias("share_on_air"),
        "impression_count",
        "click_count",
        "mean_click_rate",
    )
