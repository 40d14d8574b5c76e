"""Track name changes that insert-only dimensions don't record. Names are compared exactly; empty ones are ignored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, max_by, min_by

from adtally.model import CAMPAIGN, Tables
from adtally.operators.allow_list import deduplicate_allow_list
from adtally.operators.facts import get_latest_per_key
from adtally.operators.levels import union_dimensions, is_level_in, explode_levels
from adtally.operators.skew import get_block_id, join_lookup
from adtally.scratch import materialize
from adtally.session import union_all

_ENTITY_KEYS = ["ext_id", "level"]


def build_name_history(rows: DataFrame) -> DataFrame:
    """Return one row per run of an entity's consecutive typed rows with the same name, by date and then feed order.

    Most entities only ever have one name and need just an aggregation. Only the rows of renamed
    entities are sorted.
    """
    named_rows = _get_named_rows(rows).withColumn("n_rows", lit(1))
    spans = materialize(
        named_rows.groupBy(*_ENTITY_KEYS, "name").agg(*_span_aggregates())
    )
    renamed_keys = materialize(
        spans.groupBy(*_ENTITY_KEYS).count().filter("count > 1").drop("count")
    )
    unchanged = spans.join(renamed_keys, _ENTITY_KEYS, "left_anti").withColumns(
        {"version_no": lit(1), "is_current": lit(True)}
    )
    return union_all(
        [
            _find_name_runs(named_rows.join(renamed_keys, _ENTITY_KEYS, "left_semi")),
            unchanged,
        ]
    ).select(
        "level",
        "ext_id",
        "version_no",
        "name",
        "first_log_date",
        "last_log_date",
        "n_rows",
        "is_current",
    )


def find_outdated_names(
    rows: DataFrame, advertisers: DataFrame, tables: Tables
) -> DataFrame:
    """Find stored names that differ from the latest typed row, and advertiser names that differ from the allow-list."""
    entities = union_dimensions(tables)
    latest = get_latest_per_key(
        _get_named_rows(rows),
        _ENTITY_KEYS,
        ["log_date", "src_file", "src_row"],
        ["name"],
    )
    entity_names = entities.join(
        latest.select(*_ENTITY_KEYS, col("name").alias("current_value")), _ENTITY_KEYS
    )

    advertiser_names = deduplicate_allow_list(advertisers).selectExpr(
        "ext_advertiser_id", "advertiser_name AS current_value"
    )
    campaigns = entities.filter(is_level_in(CAMPAIGN)).withColumn(
        "ext_advertiser_id", col("parent_id").cast("string")
    )
    comparisons = {
        "name": entity_names,
        "advertiser_name": join_lookup(
            campaigns, advertiser_names, "ext_advertiser_id"
        ),
    }
    return union_all(
        df.selectExpr(
            "level",
            "entity_id",
            f"'{attribute}' AS attribute",
            "ext_id",
            f"{attribute} AS stored_value",
            "current_value",
        )
        for attribute, df in comparisons.items()
    ).filter("stored_value != current_value")


def _get_named_rows(rows: DataFrame) -> DataFrame:
    return explode_levels(rows, "name").filter(col("name") != "")


def _span_aggregates() -> list[Column]:
    return [
        F.min("log_date").alias("first_log_date"),
        F.max("log_date").alias("last_log_date"),
        F.sum("n_rows").alias("n_rows"),
    ]


def _find_name_runs(named_rows: DataFrame) -> DataFrame:
    """Find runs within blocks of bounded size, then number them across each entity's block summaries."""
    sort_keys = ["log_date", "src_file", "block"]
    block_keys = [*_ENTITY_KEYS, *sort_keys]
    block_window = Window.partitionBy(*block_keys).orderBy("src_row")
    local_runs = materialize(
        named_rows.withColumn("block", get_block_id("src_row"))
        .withColumn("changes", col("name") != lag("name").over(block_window))
        .withColumn("run", count_if("changes").over(block_window))
        .groupBy(*block_keys, "run", "name")
        .agg(count("*").alias("n_rows"))
    )

    entity_window = Window.partitionBy(*_ENTITY_KEYS).orderBy(*sort_keys)
    starts_run = ~col("first_name").eqNullSafe(lag("last_name").over(entity_window))
    block_summaries = (
        local_runs.groupBy(*block_keys)
        .agg(
            min_by("name", "run").alias("first_name"),
            max_by("name", "run").alias("last_name"),
            F.max("run").alias("n_changes"),
        )
        .withColumn("n_started", starts_run.cast("bigint") + col("n_changes"))
        .select(
            *block_keys,
            (F.sum("n_started").over(entity_window) - col("n_changes")).alias(
                "first_version"
            ),
            F.sum("n_started")
            .over(Window.partitionBy(*_ENTITY_KEYS))
            .alias("n_versions"),
        )
    )
    version = col("first_version") + col("run")
    return (
        local_runs.join(block_summaries, block_keys)
        .groupBy(
            *_ENTITY_KEYS,
            "name",
            version.alias("version_no"),
            (version == col("n_versions")).alias("is_current"),
        )
        .agg(*_span_aggregates())
    )
