"""Predict click rates by hierarchical shrinkage of each creative towards its order, campaign and global mean."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from adtally.functions.counters import has_valid_click_rate, safe_divide
from adtally.functions.days import day_number, epoch_day, has_known_date
from adtally.model import CAMPAIGN, CREATIVE, ORDER, Tables
from adtally.operators.skew import join_lookup
from adtally.scratch import materialize


def predict_rates(
    tables: Tables,
    cutoff: date,
    half_life_days: float = 10.0,
    prior_impressions: float = 300.0,
    prior_creatives: float = 1.0,
) -> DataFrame:
    """Return actual and predicted click rates for each creative with facts on or after ``cutoff``.

    Predictions use only earlier facts, decayed exponentially by ``half_life_days`` to account for ad fatigue.
    A creative's own rate has a weight (``trust``) of 0.5 at ``prior_impressions``, and the remaining weight
    goes to its order's rate. An order's rate is the weighted mean of its creatives plus ``prior_creatives``
    pseudo-observations at its campaign's rate; campaigns are shrunk towards the global mean in the same way.
    A new creative therefore falls back to its nearest known ancestor's rate. ``baseline_rate``, the
    unweighted mean of all training rates, is the benchmark for evaluation.
    """
    age_days = epoch_day(cutoff) - day_number()
    decay = when(age_days > 0, F.pow(lit(0.5), age_days / half_life_days)).otherwise(
        0.0
    )
    impressions = col("impression_count")
    clicks = col("click_count")
    smoothed_impressions = F.sum(decay * impressions) + prior_impressions
    creatives = materialize(
        tables[CREATIVE.facts]
        .filter(has_known_date() & has_valid_click_rate())
        .groupBy(CREATIVE.id)
        .agg(
            F.sum(when(age_days > 0, impressions).otherwise(0)).alias(
                "train_impressions"
            ),
            F.sum(when(age_days > 0, clicks)).alias("train_clicks"),
            (
                F.sum(when(age_days <= 0, clicks))
                / F.sum(when(age_days <= 0, impressions))
            ).alias("actual_rate"),
            (F.sum(decay * impressions) / smoothed_impressions).alias("trust"),
            (F.sum(decay * clicks) / smoothed_impressions).alias("trusted_rate"),
        )
        .join(
            tables[CREATIVE.dimension].select(CREATIVE.id, ORDER.id),
            CREATIVE.id,
            "left",
        )
    )
    baseline_rate, global_rate = creatives.agg(
        zeroifnull(avg(safe_divide("train_clicks", "train_impressions"))),
        zeroifnull(try_divide(F.sum("trusted_rate"), F.sum("trust"))),
    ).first()

    def shrink_towards(prior: Column) -> Column:
        return (col("trusted_rate") + prior * prior_creatives) / (
            col("trust") + prior_creatives
        )

    pooled_sums = [
        F.sum("trust").alias("trust"),
        F.sum("trusted_rate").alias("trusted_rate"),
    ]
    orders = (
        creatives.groupBy(ORDER.id)
        .agg(*pooled_sums)
        .join(tables[ORDER.dimension].select(ORDER.id, CAMPAIGN.id), ORDER.id, "left")
    )
    campaign_rates = (
        orders.groupBy(CAMPAIGN.id)
        .agg(*pooled_sums)
        .select(CAMPAIGN.id, shrink_towards(lit(global_rate)).alias("parent_rate"))
    )
    parent_rate = coalesce("parent_rate", lit(global_rate))
    order_rates = join_lookup(orders, campaign_rates, CAMPAIGN.id, "left").select(
        ORDER.id, shrink_towards(parent_rate).alias("parent_rate")
    )
    return join_lookup(
        creatives.filter("actual_rate IS NOT NULL"), order_rates, ORDER.id, "left"
    ).select(
        CREATIVE.id,
        "train_impressions",
        "actual_rate",
        lit(baseline_rate).alias("baseline_rate"),
        least(col("trusted_rate") + (1 - col("trust")) * parent_rate, lit(1.0)).alias(
            "predicted_rate"
        ),
    )
