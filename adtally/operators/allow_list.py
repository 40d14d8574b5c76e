"""Advertiser allow-list operators. Ids are matched as strings, before any casting: ``007`` does not match ``7``.

The list grows with the business, so there is no broadcast hint. Spark broadcasts it while it is
small enough, and otherwise falls back to a shuffle join and splits the skewed partitions of large advertisers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    try_sum,
)

from adtally.functions.conversion import null_to_empty, to_integer
from adtally.operators.skew import join_lookup

_ADVERTISER_ID = "ext_advertiser_id"


def deduplicate_allow_list(advertisers: DataFrame) -> DataFrame:
    """Return one row per non-empty id, with the name from its last entry and its entry count."""
    return (
        _entries(advertisers)
        .groupBy(_ADVERTISER_ID)
        .agg(
            max_by(null_to_empty("advertiser_name"), "src_row").alias(
                "advertiser_name"
            ),
            count("*").alias("n_entries"),
        )
    )


def get_listed_numeric_ids(advertisers: DataFrame) -> DataFrame:
    """Return each distinct ``number`` parsed from the listed ids, with the smallest matching id string as ``spelling``."""
    numeric_ids = advertisers.select(
        _ADVERTISER_ID, to_integer(_ADVERTISER_ID).alias("number")
    ).dropna()
    return numeric_ids.groupBy("number").agg(F.min(_ADVERTISER_ID).alias("spelling"))


def filter_listed(rows: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Return the untyped rows of listed advertisers. Duplicate allow-list entries do not duplicate rows."""
    return rows.join(
        _entries(advertisers).select(_ADVERTISER_ID), _ADVERTISER_ID, "left_semi"
    )


def flag_listed(rows: DataFrame, advertisers: DataFrame) -> DataFrame:
    """Add ``is_listed`` to untyped rows: true for rows that ``filter_listed`` keeps, null otherwise."""
    return join_lookup(
        rows,
        _entries(advertisers)
        .select(_ADVERTISER_ID)
        .distinct()
        .withColumn("is_listed", lit(True)),
        _ADVERTISER_ID,
        "left",
    )


def with_advertiser_name(
    rows: DataFrame, advertisers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``advertiser_name`` to untyped rows. With ``how="left"``, unlisted rows are kept with a null name."""
    return join_lookup(
        rows, deduplicate_allow_list(advertisers).drop("n_entries"), _ADVERTISER_ID, how
    )


def summarize_unlisted_advertisers(
    rows: DataFrame, advertisers: DataFrame
) -> DataFrame:
    """Summarize the rows the allow-list drops per advertiser id, with any numerically equal listed id as ``near_match``."""
    per_advertiser = rows.groupBy(
        null_to_empty(_ADVERTISER_ID).alias(_ADVERTISER_ID)
    ).agg(
        count("*").alias("n_rows"),
        count_distinct("src_file").alias("n_files"),
        try_sum(coalesce(to_integer("impression_count"), lit(0))).alias(
            "impression_count"
        ),
    )
    unlisted = per_advertiser.join(
        _entries(advertisers), _ADVERTISER_ID, "left_anti"
    ).withColumn("number", to_integer(_ADVERTISER_ID))
    return join_lookup(
        unlisted, get_listed_numeric_ids(advertisers), "number", "left"
    ).select(
        _ADVERTISER_ID,
        "n_rows",
        "n_files",
        "impression_count",
        col("spelling").alias("near_match"),
    )


def _entries(advertisers: DataFrame) -> DataFrame:
    return advertisers.filter(col(_ADVERTISER_ID) != "")
