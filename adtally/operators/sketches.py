"""Approximate metrics from mergeable sketches, which need one pass over the data and shuffle only the sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    trunc,
)

from adtally.functions.days import day_number, log_day, format_month
from adtally.model import LEVELS, Tables
from adtally.operators.levels import union_facts

_WINDOWS = {"active_1_day": 1, "active_7_days": 7, "active_28_days": 28}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_active_entities(df: DataFrame, lg_config_k: int = 15) -> DataFrame:
    """Estimate the distinct entities with impressions in the last 1, 7 and 28 days, per level and day.

    Expects typed feed rows. One HyperLogLog sketch is built per level and day, and the longer windows
    merge the daily sketches. The default ``lg_config_k`` gives a standard error of 0.6%.
    """
    daily_sketches_df = (
        df.filter("impression_count > 0")
        .groupBy(day_number().alias("day"))
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(level.ext_id, lg_config_k).alias(level.name)
                for level in LEVELS
            ),
        )
        .unpivot(["day", "n_rows"], [level.name for level in LEVELS], "level", "sketch")
    )
    level_window = Window.partitionBy("level").orderBy("day")
    estimate_cols = (
        hll_sketch_estimate(
            hll_union_agg("sketch").over(level_window.rangeBetween(1 - n_days, 0))
        ).alias(name)
        for name, n_days in _WINDOWS.items()
    )
    return daily_sketches_df.select(
        "level", date_from_unix_date("day").alias("log_day"), "n_rows", *estimate_cols
    )


def estimate_impression_quantiles(tables: Tables, accuracy: int = 5_000) -> DataFrame:
    """Return the min, max and approximate quantiles of ``impression_count`` per level and month.

    The quantiles have a relative rank error of ``1 / accuracy``.
    """
    quantiles = percentile_approx(
        "impression_count", list(_QUANTILES.values()), accuracy
    )
    return (
        union_facts(tables)
        .groupBy("level", trunc(log_day(), "month").alias("log_month"))
        .agg(
            count("*").alias("n_facts"),
            F.min("impression_count").alias("min_impressions"),
            F.max("impression_count").alias("max_impressions"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .withColumn("log_month", format_month(col("log_month")))
    )
