"""Audit the contents of delivery files and compare them with each other and with the stored facts.

``files`` is a directory listing, ``rows`` are valid typed rows, and ``listed_rows`` are the untyped rows of
allow-listed advertisers. These audits never reject a file.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    min_by,
    struct,
    unix_seconds,
    when,
)

from adtally.functions.conversion import to_log_date
from adtally.functions.counters import (
    any_counter,
    counter_sums,
    map_counters,
    has_monotonic_views,
)
from adtally.functions.days import day_number, epoch_day, log_day, on_days
from adtally.model import CAMPAIGN, COUNTERS, CREATIVE, FEED_ORDER, DateStyle, Tables
from adtally.operators.facts import (
    diff_facts,
    label_difference,
    collect_distinct_days,
    get_latest_per_key,
)
from adtally.operators.files import (
    filter_dated_files,
    get_file_versions,
    get_first_row_dates,
)
from adtally.operators.levels import explode_levels
from adtally.scratch import materialize

CREATIVE_DATE_KEY = [CREATIVE.ext_id, "log_date"]
ARRIVAL_ORDER = ["arrived_at", *FEED_ORDER]


def compute_control_totals(rows: DataFrame) -> DataFrame:
    """Sum all rows per file, level and entity. Duplicate rows are included in the totals at every level."""
    return (
        explode_levels(rows)
        .groupBy("src_file", "level", "ext_id")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("log_date").alias("n_log_dates"),
            *counter_sums(),
        )
    )


def find_implausible_rows(rows: DataFrame) -> DataFrame:
    """Return rows with a negative counter, more clicks than impressions, or view counts that increase with video progress."""
    return rows.select(
        "src_row",
        "src_file",
        CAMPAIGN.ext_id,
        *CREATIVE_DATE_KEY,
        any_counter("{c} < 0").alias("has_negative"),
        (col("click_count") > col("impression_count")).alias("clicks_exceed"),
        (~has_monotonic_views()).alias("views_rise"),
    ).filter("has_negative OR clicks_exceed OR views_rise")


def find_overwritten_rows(rows: DataFrame) -> DataFrame:
    """Return rows overwritten at creative level by a later row in the same file, but still summed at parent levels."""
    keys = [*CREATIVE_DATE_KEY, "src_file"]
    latest_rows = materialize(
        rows.groupBy(*keys)
        .agg(
            count("*").alias("n_rows"),
            F.max("src_row").alias("winner_src_row"),
            struct(*map_counters("max_by({c}, src_row)")).alias("winner"),
        )
        .filter("n_rows > 1")
    )
    kind = (
        when(~any_counter("{c} != 0"), "ZERO")
        .when(any_counter("{c} != winner.{c}"), "CONFLICT")
        .otherwise("COPY")
    )
    return (
        rows.join(latest_rows, keys)
        .filter("src_row < winner_src_row")
        .select(
            "src_row",
            "src_file",
            CAMPAIGN.ext_id,
            *CREATIVE_DATE_KEY,
            "winner_src_row",
            kind.alias("kind"),
            *COUNTERS,
        )
    )


def with_arrival_time(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of dated files, each with its file's ``arrived_at``."""
    return rows.join(
        filter_dated_files(files).select("src_file", "arrived_at"), "src_file"
    )


def get_latest_campaign_delivery(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Aggregate daily campaign delivery using only the last row to arrive per creative and ``log_date``."""
    latest_rows = get_latest_per_key(
        with_arrival_time(rows, files),
        CREATIVE_DATE_KEY,
        ARRIVAL_ORDER,
        [CAMPAIGN.ext_id, *COUNTERS],
    )
    return latest_rows.groupBy(CAMPAIGN.ext_id, log_day().alias("log_day")).agg(
        count_distinct(CREATIVE.ext_id).alias("n_creatives"),
        F.sum(col("n_versions") - 1).alias("n_superseded"),
        *counter_sums(),
    )


def file_dates(
    files: DataFrame, listed_rows: DataFrame, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Compare the dates in each dated file's allow-listed rows with the date in its file name."""
    date_counts = (
        listed_rows.groupBy("src_file", "date_text")
        .agg(count("*").alias("n_rows"), F.min("src_row").alias("src_row"))
        .withColumn("log_date", to_log_date(col("date_text"), date_style))
    )
    is_date_mismatch = log_day().cast("string") != col("name_date")
    return (
        filter_dated_files(files)
        .join(date_counts, "src_file", "left")
        .groupBy("src_file", "name_date")
        .agg(
            min_by("log_date", "src_row").alias("first_log_date"),
            F.sum(when(col("log_date").isNull(), col("n_rows"))).alias("n_bad_dates"),
            count_distinct("log_date").alias("n_log_dates"),
            F.min(log_day()).alias("first_day"),
            F.max(log_day()).alias("last_day"),
            F.sum(when(is_date_mismatch, col("n_rows"))).alias("n_off_day"),
        )
        .fillna(0, ["n_bad_dates", "n_off_day"])
    )


def compute_day_coverage(
    files: DataFrame, rows: DataFrame, year: int, month: int
) -> DataFrame:
    """For each day of a month, count the files named for it and the rows dated on it, and report their arrival delay."""
    first_day = epoch_day(date(year, month, 1))
    days = range(first_day, first_day + monthrange(year, month)[1])
    calendar = files.sparkSession.range(
        days.start, days.stop, numPartitions=1
    ).selectExpr(
        "date_from_unix_date(int(id)) AS log_day",
        "string(date_from_unix_date(int(id))) AS name_date",
    )
    file_counts = (
        filter_dated_files(files)
        .groupBy("name_date")
        .agg(count("*").alias("n_named_files"))
    )
    delay = day_number(unix_seconds("arrived_at")) - day_number()
    delivery_stats = (
        with_arrival_time(rows.filter(on_days(days)), files)
        .groupBy(
            log_day().alias("log_day"),
            "src_file",
            CAMPAIGN.ext_id,
            delay.alias("delay"),
        )
        .count()
        .groupBy("log_day")
        .agg(
            F.sum("count").alias("n_rows"),
            count_distinct("src_file").alias("n_source_files"),
            count_distinct(CAMPAIGN.ext_id).alias("n_campaigns"),
            F.min("delay").alias("first_delay_days"),
            F.max("delay").alias("last_delay_days"),
        )
    )
    return (
        calendar.join(file_counts, "name_date", "left")
        .join(delivery_stats, "log_day", "left")
        .drop("name_date")
        .fillna(0, ["n_named_files", "n_rows", "n_source_files", "n_campaigns"])
    )


def diff_corrections(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the facts that each correction file adds, removes or changes relative to the previous version.

    A file's counters have sign +1 in its own diff and -1 in the next version's diff.
    """
    signed_files = materialize(
        get_file_versions(files)
        .filter("previous_file IS NOT NULL")
        .selectExpr(
            "src_file AS later_file",
            "previous_file",
            "stack(2, src_file, 1, previous_file, -1) AS (side, sign)",
        )
        .withColumnRenamed("side", "src_file")
    )
    file_facts = (
        rows.filter(
            col("src_file").isin([row.src_file for row in signed_files.collect()])
        )
        .groupBy("src_file", *CREATIVE_DATE_KEY)
        .agg(*map_counters("max_by({c}, src_row)"))
    )
    change = (
        when(F.sum("sign") > 0, "ADDED")
        .when(F.sum("sign") < 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        file_facts.join(signed_files, "src_file")
        .groupBy(
            col("later_file").alias("src_file"), *CREATIVE_DATE_KEY, "previous_file"
        )
        .agg(change.alias("change"), *map_counters("sum(sign * {c})"))
        .filter((col("change") != "CHANGED") | any_counter("{c} != 0"))
    )


def find_omitted_facts(
    files: DataFrame,
    listed_rows: DataFrame,
    rows: DataFrame,
    tables: Tables,
    date_style: DateStyle = DateStyle(),
) -> DataFrame:
    """For each dated file, return the stored creative facts that loading it would delete without replacing."""
    delete_dates = materialize(
        get_first_row_dates(listed_rows, date_style)
        .dropna()
        .join(filter_dated_files(files), "src_file", "left_semi")
    )
    is_delete_date = col("log_date").isin(
        sorted({row.log_date for row in delete_dates.collect()})
    )
    return (
        _stored_creative_facts(tables)
        .filter(is_delete_date)
        .join(delete_dates, "log_date")
        .join(
            rows.select("src_file", *CREATIVE_DATE_KEY).distinct(),
            ["src_file", *CREATIVE_DATE_KEY],
            "left_anti",
        )
        .select("src_file", CREATIVE.id, *CREATIVE_DATE_KEY, *COUNTERS)
    )


def diff_feed_against_store(rows: DataFrame, tables: Tables) -> DataFrame:
    """Diff the feed's latest rows against the stored creative facts, on the days that both cover."""
    stored = _stored_creative_facts(tables).drop(CREATIVE.id)
    feed_facts = materialize(
        get_latest_per_key(
            rows.filter(on_days(collect_distinct_days(stored))),
            CREATIVE_DATE_KEY,
            FEED_ORDER,
            COUNTERS,
        )
    )
    return diff_facts(
        feed_facts,
        stored.filter(on_days(collect_distinct_days(feed_facts))),
        CREATIVE_DATE_KEY,
    ).select(
        *CREATIVE_DATE_KEY,
        label_difference("FEED_ONLY", "STORE_ONLY", "DIFFERENT").alias("status"),
        "src_file",
        *COUNTERS,
    )


def _stored_creative_facts(tables: Tables) -> DataFrame:
    return tables[CREATIVE.facts].join(
        tables[CREATIVE.dimension].select(CREATIVE.id, CREATIVE.ext_id), CREATIVE.id
    )
