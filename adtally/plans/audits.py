"""Jobs that aggregate and audit the delivery files, before a load or to troubleshoot one. No file is rejected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators import facts, file_audits, screening
from adtally.operators.files import filter_dated_files
from adtally.plans import sql
from adtally.plans.common import (
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    get_valid_feed_rows,
    get_allowed_feed_rows,
)
from adtally.sources.dataset import Dataset


def rollup_three_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each file to daily facts, summing rows per campaign and order and keeping the last row per creative."""
    return facts.roll_up(get_valid_feed_rows(Dataset(spark, data_dir))).drop(
        "src_row", "parent_ext_id"
    )


ROLLUP_THREE_LEVELS_SQL = f"""WITH {sql.OCCURRENCES_CTE}
SELECT src_file, level, ext_id, log_date, count(*) AS n_rows,
       {sql.for_each_counter("if(level = 'creative', arg_max({c}, src_row), sum({c}))::BIGINT AS {c}")}
FROM sightings GROUP BY src_file, level, ext_id, log_date"""


def file_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's control totals per campaign, order and creative, for reconciliation with loaded data."""
    return file_audits.compute_control_totals(
        get_valid_feed_rows(Dataset(spark, data_dir))
    )


FILE_CONTROL_TOTALS_SQL = f"""WITH {sql.OCCURRENCES_CTE}
SELECT src_file, level, ext_id, count(*) AS n_rows, count(DISTINCT log_date) AS n_log_dates, {sql.COUNTER_SUMS}
FROM sightings GROUP BY ALL"""


def check_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each dated file has fewer campaigns than orders and fewer orders than creatives."""
    dataset = Dataset(spark, data_dir)
    return screening.count_entities(
        filter_dated_files(dataset["feed_files"]), get_allowed_feed_rows(dataset)
    )


CHECK_ENTITY_COUNTS_SQL = f"""WITH {sql.KEPT}, {sql.DATED_FILES_CTE}
SELECT src_file, count(src_row) AS rows_kept, count(DISTINCT ext_campaign_id) AS n_campaigns,
       count(DISTINCT ext_order_id) AS n_orders, count(DISTINCT ext_creative_id) AS n_creatives,
       n_campaigns < n_orders AND n_orders < n_creatives AS passed
FROM dated LEFT JOIN kept USING (src_file) GROUP BY src_file"""


def audit_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with implausible counters, which a load accepts without validation."""
    return file_audits.find_implausible_rows(
        get_valid_feed_rows(Dataset(spark, data_dir))
    )


AUDIT_COUNTERS_SQL = f"""WITH {sql.VALID_ROWS_CTE}
SELECT src_row, src_file, ext_campaign_id, ext_creative_id, log_date, least({sql.COUNTER_COLUMNS}) < 0 AS has_negative,
       click_count > impression_count AS clicks_exceed,
       viewed25_count > impression_count OR viewed50_count > viewed25_count OR viewed75_count > viewed50_count
           OR viewed100_count > viewed75_count AS views_rise
FROM good WHERE has_negative OR clicks_exceed OR views_rise"""


def overwritten_creative_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that a later row in the same file overwrites at creative level.

    These rows still count towards the order and campaign totals.
    """
    return file_audits.find_overwritten_rows(
        get_valid_feed_rows(Dataset(spark, data_dir))
    )


OVERWRITTEN_CREATIVE_ROWS_SQL = f"""WITH {sql.VALID_ROWS_CTE}
SELECT src_row, src_file, ext_campaign_id, ext_creative_id, log_date, first(src_row) OVER latest AS winner_src_row,
       CASE WHEN {sql.for_each_counter("{c} = 0", " AND ")} THEN 'ZERO'
            WHEN {sql.for_each_counter("{c} = first({c}) OVER latest", " AND ")} THEN 'COPY' ELSE 'CONFLICT' END AS kind,
            {sql.COUNTER_COLUMNS}
FROM good WINDOW latest AS (PARTITION BY src_file, ext_creative_id, log_date ORDER BY src_row DESC)
QUALIFY src_row < winner_src_row"""


def deduplicated_campaign_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily campaign delivery across all dated files, using only the latest row per creative and date."""
    dataset = Dataset(spark, data_dir)
    return file_audits.get_latest_campaign_delivery(
        dataset["feed_files"], get_valid_feed_rows(dataset)
    )


DEDUPLICATED_CAMPAIGN_DAYS_SQL = f"""WITH {sql.VALID_ROWS_CTE}, {sql.DATED_FILES_CTE},
winners AS (
    SELECT *, count(*) OVER versions - 1 AS beaten FROM good JOIN dated USING (src_file)
    WINDOW versions AS (PARTITION BY ext_creative_id, log_date)
    QUALIFY row_number() OVER (versions ORDER BY arrived_at DESC, src_file DESC, src_row DESC) = 1)
SELECT ext_campaign_id, log_day, count(DISTINCT ext_creative_id) AS n_creatives, sum(beaten)::BIGINT AS n_superseded,
       {sql.COUNTER_SUMS}
FROM winners GROUP BY ALL"""


def audit_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the date in each file name with the file's row dates, to detect multi-day files and late rows."""
    dataset = Dataset(spark, data_dir)
    return file_audits.file_dates(
        dataset["feed_files"], get_allowed_feed_rows(dataset), dataset.dates
    )


AUDIT_FILE_DATES_SQL = f"""WITH {sql.KEPT}, {sql.DATED_FILES_CTE}
SELECT src_file, name_date, first(log_date ORDER BY src_row) AS first_log_date,
       count(src_row) - count(log_date) AS n_bad_dates, count(DISTINCT log_date) AS n_log_dates,
       min(log_day) AS first_day, max(log_day) AS last_day, count(*) FILTER (log_day::VARCHAR <> name_date) AS n_off_day
FROM dated LEFT JOIN kept USING (src_file) GROUP BY ALL"""


def month_coverage(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Report file counts, row counts and arrival delays for each day of a month, ahead of month-end close."""
    dataset = Dataset(spark, data_dir)
    return file_audits.compute_day_coverage(
        dataset["feed_files"], get_valid_feed_rows(dataset), year, month
    )


MONTH_COVERAGE_SQL = f"""WITH {sql.VALID_ROWS_CTE}, {sql.DATED_FILES_CTE},
calendar AS (SELECT DATE '2016-05-01' + n::INT AS log_day FROM range(31) days(n)),
delivered AS (
    SELECT *, make_timestamp(epoch_us(arrived_at))::DATE - log_day AS delay FROM good JOIN dated USING (src_file))
SELECT log_day, (SELECT count(*) FROM dated WHERE name_date = log_day::VARCHAR) AS n_named_files,
       count(src_row) AS n_rows, count(DISTINCT src_file) AS n_source_files,
       count(DISTINCT ext_campaign_id) AS n_campaigns,
       min(delay)::INT AS first_delay_days, max(delay)::INT AS last_delay_days
FROM calendar LEFT JOIN delivered USING (log_day) GROUP BY log_day"""


def diff_corrected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows each corrected file adds, removes or changes relative to the previous file for its date."""
    dataset = Dataset(spark, data_dir)
    return file_audits.diff_corrections(
        dataset["feed_files"], get_valid_feed_rows(dataset)
    )


DIFF_CORRECTED_FILES_SQL = f"""WITH {sql.VALID_ROWS_CTE}, {sql.DATED_FILES_CTE},
pairs AS (
    SELECT src_file AS later_file,
           lag(src_file) OVER (PARTITION BY name_date ORDER BY arrived_at, src_file) AS previous_file
    FROM dated QUALIFY previous_file IS NOT NULL),
contents AS (SELECT * FROM good QUALIFY src_row = max(src_row) OVER (PARTITION BY src_file, ext_creative_id, log_date)),
later AS (SELECT * FROM pairs JOIN contents ON src_file = later_file),
earlier AS (SELECT * FROM pairs JOIN contents ON src_file = previous_file)
SELECT later_file AS src_file, ext_creative_id, log_date, previous_file,
       CASE WHEN earlier.src_row IS NULL THEN 'ADDED' WHEN later.src_row IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change,
       {sql.for_each_counter("coalesce(later.{c}, 0) - coalesce(earlier.{c}, 0) AS {c}")}
FROM later FULL JOIN earlier USING (later_file, previous_file, ext_creative_id, log_date)
WHERE {sql.for_each_counter("later.{c} IS DISTINCT FROM earlier.{c}", " OR ")}"""


def stale_creative_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored creative facts each file omits for its date, which would fail the balance check on reload."""
    dataset = Dataset(spark, data_dir)
    return file_audits.find_omitted_facts(
        dataset["feed_files"],
        get_allowed_feed_rows(dataset),
        get_valid_feed_rows(dataset),
        dataset,
        dataset.dates,
    )


STALE_CREATIVE_FACTS_SQL = f"""WITH {sql.VALID_ROWS_CTE}, {sql.DATED_FILES_CTE},
cleared AS (
    SELECT src_file, log_date FROM kept JOIN dated USING (src_file)
    QUALIFY src_row = min(src_row) OVER (PARTITION BY src_file))
SELECT src_file, creative_id, ext_creative_id, log_date, {sql.COUNTER_COLUMNS}
FROM cleared JOIN creative_daily USING (log_date) JOIN dim_creative USING (creative_id)
ANTI JOIN good USING (src_file, ext_creative_id, log_date)"""


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the stored creative facts and the source files, for days present in both."""
    dataset = Dataset(spark, data_dir)
    return file_audits.diff_feed_against_store(get_valid_feed_rows(dataset), dataset)


RECONCILE_FEED_WITH_STORE_SQL = f"""WITH {sql.VALID_ROWS_CTE},
fed AS (
    SELECT * FROM good
    QUALIFY row_number() OVER (PARTITION BY ext_creative_id, log_date ORDER BY src_file DESC, src_row DESC) = 1),
stored AS (SELECT *, {sql.DAY_EXPR} AS log_day FROM creative_daily JOIN dim_creative USING (creative_id))
SELECT ext_creative_id, log_date,
       CASE WHEN creative_id IS NULL THEN 'FEED_ONLY' WHEN src_row IS NULL THEN 'STORE_ONLY'
            ELSE 'DIFFERENT' END AS status,
       src_file, {sql.for_each_counter("coalesce(fed.{c}, 0) - coalesce(stored.{c}, 0) AS {c}")}
FROM fed FULL JOIN stored USING (ext_creative_id, log_date, log_day)
WHERE log_day IN (SELECT log_day FROM fed INTERSECT SELECT log_day FROM stored)
  AND ({sql.for_each_counter("fed.{c} IS DISTINCT FROM stored.{c}", " OR ")})"""
