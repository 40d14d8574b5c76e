"""Forecast a week of campaign impressions as a per-campaign level times a shared weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_from_unix_date,
    expm1,
    floor,
    forall,
    get,
    greatest,
    lit,
    log1p,
    pmod,
    posexplode,
    sort_array,
    when,
)

from adtally.functions.days import (
    SECONDS_PER_DAY,
    day_number,
    epoch_day,
    has_known_date,
)
from adtally.model import CAMPAIGN
from adtally.scratch import materialize

_WEEK_OFFSETS = range(7)


def forecast_week(campaign_facts: DataFrame, first_day: date) -> DataFrame:
    """Forecast seven days from ``first_day`` for each campaign with impressions on all seven preceding days.

    The model is fitted in log space. Seasonality is each weekday's mean deviation from its weekly mean,
    over all full weeks of delivery before ``first_day``, regardless of age. A campaign's level is the
    median of its deseasonalized last week, which makes it robust to a single spike or outage.
    ``actual_impressions`` and the seasonal naive baseline ``week_before`` are included for evaluation.
    """
    start_day = epoch_day(first_day)
    day_offset = day_number() - start_day
    weekday_sums = (
        F.sum(when(pmod(day_offset, lit(7)) == weekday, col("impression_count")))
        for weekday in _WEEK_OFFSETS
    )
    weeks = materialize(
        campaign_facts.filter(
            has_known_date() & (col("log_date") < (start_day + 7) * SECONDS_PER_DAY)
        )
        .groupBy(CAMPAIGN.id, floor(day_offset / 7).alias("week"))
        .agg(array(*weekday_sums).alias("days"))
    )

    full_weeks = weeks.filter(
        (col("week") < 0) & forall("days", lambda impressions: impressions > 0)
    )
    log_impressions = [log1p(col("days")[weekday]) for weekday in _WEEK_OFFSETS]
    weekday_means = [
        mean or 0.0 for mean in full_weeks.agg(*map(avg, log_impressions)).first()
    ]
    seasonality = [mean - sum(weekday_means) / 7 for mean in weekday_means]

    level = sort_array(
        array(
            *(
                value - seasonal_effect
                for value, seasonal_effect in zip(log_impressions, seasonality)
            )
        )
    )[3]
    actuals = weeks.filter("week = 0").select(CAMPAIGN.id, col("days").alias("actual"))
    return (
        full_weeks.filter("week = -1")
        .withColumn("level", level)
        .join(actuals, CAMPAIGN.id, "left")
        .select("*", posexplode("days").alias("weekday", "week_before"))
        .select(
            CAMPAIGN.id,
            date_from_unix_date(col("weekday") + start_day).alias("log_day"),
            get("actual", "weekday").alias("actual_impressions"),
            "week_before",
            greatest(
                expm1(col("level") + get(lit(seasonality), "weekday")), lit(0.0)
            ).alias("forecast"),
        )
    )
