"""Approximate aggregation, prediction and clustering jobs. Tests validate their results against error bounds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import click_rates, forecast, sketches, view_profiles
from adtally.plans.common import get_valid_feed_rows
from adtally.sources.dataset import Dataset


def approx_active_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active campaigns, orders and creatives per day and over trailing 7- and 28-day windows."""
    return sketches.estimate_active_entities(
        get_valid_feed_rows(Dataset(spark, data_dir))
    )


def approx_impression_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily impression quantiles per level and month, for setting validation thresholds on new files."""
    return sketches.estimate_impression_quantiles(Dataset(spark, data_dir))


def predict_click_rates(
    spark: SparkSession, data_dir: str, cutoff: date = date(2016, 4, 27)
) -> DataFrame:
    """Return each creative's predicted and actual click rate from ``cutoff`` onward, training on earlier facts."""
    return click_rates.predict_rates(Dataset(spark, data_dir), cutoff)


def forecast_campaign_impressions(
    spark: SparkSession, data_dir: str, first_day: date = date(2016, 4, 25)
) -> DataFrame:
    """Forecast one week of daily impressions for active campaigns, training on the days before ``first_day``."""
    return forecast.forecast_week(Dataset(spark, data_dir)["campaign_daily"], first_day)


def cluster_view_profiles(
    spark: SparkSession, data_dir: str, n_clusters: int = 4
) -> DataFrame:
    """Cluster creatives by their video viewer retention profiles."""
    profiles = view_profiles.build_view_profiles(
        Dataset(spark, data_dir)["creative_daily"]
    )
    return view_profiles.cluster_profiles(profiles, n_clusters)
