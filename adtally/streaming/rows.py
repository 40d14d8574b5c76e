"""Tables maintained incrementally from a stream of delivery rows, regardless of late data or batch boundaries.

``rows_df`` is any streaming DataFrame with the schema of a feed's raw text rows. See ``streaming.sink`` for
``interval``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.counters import counter_sums
from adtally.model import ADDITIVE_LEVELS, COUNTERS, Tables
from adtally.operators.allow_list import with_advertiser_name
from adtally.operators.dimensions import filter_new_entities
from adtally.operators.facts import collect_distinct_days
from adtally.operators.file_audits import (
    ARRIVAL_ORDER,
    CREATIVE_DATE_KEY,
    with_arrival_time,
)
from adtally.operators.levels import explode_levels
from adtally.operators.normalize import (
    get_invalid_rows,
    get_valid_rows,
    is_valid_row,
    cast_rows,
)
from adtally.scratch import SaveFn
from adtally.sources.dataset import SCHEMAS
from adtally.sources.warehouse import (
    Append,
    Change,
    Replace,
    ReplaceDays,
    Snapshot,
    Warehouse,
)
from adtally.streaming.sink import merge_stream, start

DAILY_COUNTERS_TABLE = "daily_counters"
CREATIVE_LATEST_TABLE = "creative_latest"
NEW_ENTITIES_TABLE = "new_entities"
FILE_CHECKS_TABLE = "file_checks"


def read_row_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream delivery rows from the Parquet files that land in a folder."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SCHEMAS["feed_rows"]).options(**options).parquet(folder)
    )


def upsert_daily_counters(
    rows_df: DataFrame,
    advertisers_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``daily_counters``: the count and counter sums of valid rows per campaign or order and date."""
    group_key = ["level", "ext_id", "log_date"]

    def sum_counters(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_key).agg(
            F.sum("n_rows").alias("n_rows"), *counter_sums()
        )

    exploded_df = explode_levels(
        get_valid_rows(rows_df, advertisers_df), levels=ADDITIVE_LEVELS
    )
    counters_df = exploded_df.select(*group_key, lit(1).alias("n_rows"), *COUNTERS)
    return _upsert_by_day(
        counters_df, sum_counters, warehouse, DAILY_COUNTERS_TABLE, interval
    )


def upsert_creative_latest(
    rows_df: DataFrame,
    files_df: DataFrame,
    advertisers_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``creative_latest``: per creative and date, the valid row from the last dated file to arrive.

    The table stores each row's arrival time and position, so an out-of-order older version cannot overwrite it.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*CREATIVE_DATE_KEY)
            .agg(
                F.max(struct(*ARRIVAL_ORDER, *COUNTERS)).alias("last"),
                F.sum("n_versions").alias("n_versions"),
            )
            .select(*CREATIVE_DATE_KEY, "n_versions", "last.*")
        )

    timestamped_df = with_arrival_time(
        get_valid_rows(rows_df, advertisers_df), files_df
    )
    versions_df = timestamped_df.select(
        *CREATIVE_DATE_KEY, lit(1).alias("n_versions"), *ARRIVAL_ORDER, *COUNTERS
    )
    return _upsert_by_day(
        versions_df, keep_latest, warehouse, CREATIVE_LATEST_TABLE, interval
    )


def append_new_entities(
    rows_df: DataFrame,
    advertisers_df: DataFrame,
    tables: Tables,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each entity missing from the dimension tables to ``new_entities`` once, with its first valid row."""
    entity_key = ["ext_id", "level"]

    def merge_batch(
        batch_df: DataFrame, snapshot: Snapshot, save: SaveFn
    ) -> dict[str, Change]:
        first_rows_df = batch_df.groupBy(*entity_key).agg(
            F.min(struct("src_file", "src_row", "name")).alias("first")
        )
        new_entities_df = filter_new_entities(first_rows_df, tables)
        if NEW_ENTITIES_TABLE in snapshot:
            new_entities_df = new_entities_df.join(
                snapshot[NEW_ENTITIES_TABLE], entity_key, "left_anti"
            )
        inserts_df = new_entities_df.select(
            "level", "ext_id", "first.src_row", "first.src_file", "first.name"
        )
        return {NEW_ENTITIES_TABLE: Append(inserts_df)}

    exploded_df = explode_levels(
        get_valid_rows(rows_df, advertisers_df), "name"
    ).select(*entity_key, "src_file", "src_row", "name")
    return merge_stream(
        exploded_df, merge_batch, warehouse, NEW_ENTITIES_TABLE, interval
    )


def upsert_file_checks(
    rows_df: DataFrame,
    advertisers_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``file_checks``: running counts of dropped, invalid and valid rows per file."""

    def merge_batch(
        batch_df: DataFrame, snapshot: Snapshot, save: SaveFn
    ) -> dict[str, Change]:
        combined_df = (
            batch_df.unionByName(snapshot[FILE_CHECKS_TABLE])
            if FILE_CHECKS_TABLE in snapshot
            else batch_df
        )
        agg_exprs = [
            (F.min if name == "first_bad_row" else F.sum)(name).alias(name)
            for name in batch_df.columns[1:]
        ]
        return {
            FILE_CHECKS_TABLE: Replace(combined_df.groupBy("src_file").agg(*agg_exprs))
        }

    is_allowed = col("advertiser_name").isNotNull()
    is_valid = is_allowed & is_valid_row()
    is_invalid = is_allowed & ~is_valid_row()
    conditions = {
        "rows_read": lit(True),
        "rows_dropped": ~is_allowed,
        "rows_bad": is_invalid,
        "rows_good": is_valid,
    }
    metrics_df = cast_rows(
        with_advertiser_name(rows_df, advertisers_df, "left")
    ).select(
        "src_file",
        *(
            condition.cast("bigint").alias(name)
            for name, condition in conditions.items()
        ),
        when(is_invalid, col("src_row")).alias("first_bad_row"),
        when(is_valid, col("impression_count")).otherwise(0).alias("impression_count"),
    )
    return merge_stream(metrics_df, merge_batch, warehouse, FILE_CHECKS_TABLE, interval)


def quarantine_invalid_rows(
    rows_df: DataFrame,
    advertisers_df: DataFrame,
    warehouse: Warehouse,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write allow-listed rows that fail validation to a Parquet folder, unchanged and exactly once."""
    writer = (
        get_invalid_rows(rows_df, advertisers_df)
        .writeStream.format("parquet")
        .option("path", folder)
    )
    return start(writer, warehouse, "quarantine", interval)


def _upsert_by_day(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert each micro-batch into the affected day partitions. ``aggregate`` must accept its own output as input."""

    def merge_batch(
        batch_df: DataFrame, snapshot: Snapshot, save: SaveFn
    ) -> dict[str, Change]:
        if table not in snapshot:
            return {table: Replace(aggregate(batch_df))}
        updates_df = save(aggregate(batch_df))
        days = collect_distinct_days(updates_df)
        merged_df = aggregate(snapshot.on_days(table, days).unionByName(updates_df))
        return {table: ReplaceDays(merged_df, days)} if days else {}

    return merge_stream(stream_df, merge_batch, warehouse, table, interval)
