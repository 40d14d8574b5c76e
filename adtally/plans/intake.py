"""Ingestion jobs: file selection, header validation, type conversion and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adtally.functions.csv_text import header_names
from adtally.model import HEADER_NAMES, INTEGER_FIELDS
from adtally.operators import allow_list, files, normalize
from adtally.plans import sql
from adtally.plans.common import DEFAULT_MONTH, DEFAULT_YEAR
from adtally.scratch import make_unique_path, write_table
from adtally.sources.dataset import Dataset


def select_feed_files(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return each feed file with its row count and flags for whether its name is dated and in the given month."""
    dataset = Dataset(spark, data_dir)
    return files.with_row_counts(
        files.classify_files(dataset["feed_files"], year, month), dataset["feed_rows"]
    )


SELECT_FEED_FILES_SQL = r"""
SELECT file_name, regexp_extract(file_name, '\.([^.]*)$', 1) AS extension,
       nullif(regexp_extract(file_name, '\d{4}-\d\d-\d\d'), '') AS name_date,
       extension = 'csv' AND name_date IS NOT NULL AS is_dated,
       is_dated AND regexp_matches(file_name, '2016-05-\d\d') AS in_month,
       (SELECT count(*) FROM feed_rows WHERE src_file = file_name) AS n_rows
FROM feed_files"""


def check_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate columns per feed or raw file, and how many files share its header."""
    dataset = Dataset(spark, data_dir)
    feed_headers = dataset["feed_files"].select(
        lit("feed").alias("folder"), "file_name", "header_names"
    )
    raw_headers = dataset["raw_files"].select(
        lit("raw"), "file_name", header_names(col("header_line"))
    )
    return files.detect_header_drift(feed_headers.union(raw_headers))


CHECK_FILE_HEADERS_SQL = f"""
WITH headers AS (
    SELECT 'feed' AS folder, file_name, [coalesce(name, '') FOR name IN coalesce(header_names, [])] AS names
    FROM feed_files
    UNION ALL
    SELECT 'raw', file_name,
           [if(name LIKE '"%"', replace(name[2:-2], '""', '"'), name)
            FOR name IN coalesce(regexp_extract_all(nullif(header_line, '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1), [])]
    FROM raw_files),
checked AS (SELECT *, {list(HEADER_NAMES.values())} AS required, list_sort(list_distinct(names)) AS given FROM headers)
SELECT folder, file_name, len(names) AS n_columns,
       coalesce(array_to_string([name FOR name IN list_sort(required) IF name NOT IN names], '|'), '') AS missing_names,
       coalesce(array_to_string([name FOR name IN given IF name NOT IN required], '|'), '') AS extra_names,
       coalesce(array_to_string([name FOR name IN given IF len([n FOR n IN names IF n = name]) > 1], '|'), '')
           AS repeated_names,
       missing_names = '' AS header_ok, count(*) OVER (PARTITION BY names) AS n_same_layout
FROM checked"""


def quarantine_ragged_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine CSV records whose field count differs from the header's, to help trace truncated exports."""
    dataset = Dataset(spark, data_dir)
    ragged_records = files.find_ragged_records(
        dataset["raw_files"], dataset["raw_lines"]
    )
    return write_table(ragged_records, target or make_unique_path(spark, "quarantine"))


QUARANTINE_RAGGED_RECORDS_SQL = """
SELECT src_row, src_file,
       length(regexp_replace(line_text, '"[^"]*"|[^,"]', '', 'g')) + 1 AS n_fields,
       length(regexp_replace(header_line, '"[^"]*"|[^,"]', '', 'g')) + 1 AS n_header_fields,
       if(n_fields < n_header_fields, 'SHORT', 'LONG') AS problem, line_text
FROM raw_lines JOIN raw_files ON src_file = file_name
WHERE line_text <> '' AND header_line <> '' AND n_fields <> n_header_fields"""


def normalize_delivery_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows for allow-listed advertisers with the advertiser name, dropping rows that fail to parse."""
    dataset = Dataset(spark, data_dir)
    return normalize.normalize_rows(
        dataset["feed_rows"], dataset["advertiser_list"], dataset.dates
    )


NORMALIZE_DELIVERY_ROWS_SQL = f"""WITH {sql.VALID_ROWS_CTE}
SELECT src_row, src_file, log_date, log_day, ext_advertiser_id, advertiser_name, ext_campaign_id, campaign_name,
       ext_order_id, order_name, ext_creative_id, creative_name, preview_url, {sql.COUNTER_COLUMNS}
FROM good"""


def quarantine_bad_values(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every field value that would make its file fail type conversion, so the sender can correct it."""
    dataset = Dataset(spark, data_dir)
    invalid_fields = normalize.get_invalid_fields(
        dataset["feed_rows"], dataset["advertiser_list"], dataset.dates
    )
    return write_table(invalid_fields, target or make_unique_path(spark, "quarantine"))


QUARANTINE_BAD_VALUES_SQL = f"""WITH {sql.ALLOW_LIST_CTE},
fields AS (
    SELECT src_row, field_name, src_file, coalesce(text, '') AS raw_value
    FROM (FROM feed_rows SEMI JOIN listed USING (ext_advertiser_id))
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (date_text, {", ".join(INTEGER_FIELDS)})))
SELECT *, CASE WHEN trim(raw_value, ' ') = '' THEN 'EMPTY' WHEN field_name = 'date_text' THEN 'BAD_DATE'
               ELSE 'BAD_INTEGER' END AS reason
FROM fields
WHERE if(field_name = 'date_text', {sql.parse_timestamp_sql("raw_value")} IS NULL, {sql.parse_integer_sql("raw_value")} IS NULL)"""


def parse_log_dates(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Parse each distinct date string in the feed to epoch seconds, in UTC and in ``zone``; null if unparseable."""
    dataset = Dataset(spark, data_dir)
    return normalize.summarize_date_strings(dataset["feed_rows"], zone, dataset.dates)


PARSE_LOG_DATES_SQL = f"""
WITH texts AS (SELECT coalesce(date_text, '') AS date_text, count(*) AS n_rows FROM feed_rows GROUP BY 1),
clocks AS (SELECT *, {sql.parse_timestamp_sql("date_text")} AS clock FROM texts)
SELECT date_text, n_rows, epoch(clock)::BIGINT AS log_date, clock::DATE AS log_day,
       epoch(clock AT TIME ZONE 'America/New_York')::BIGINT AS zoned_log_date
FROM clocks"""


def report_unlisted_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows the allow-list silently drops, flagging IDs that differ from a listed ID only in format."""
    dataset = Dataset(spark, data_dir)
    return allow_list.summarize_unlisted_advertisers(
        dataset["feed_rows"], dataset["advertiser_list"]
    )


REPORT_UNLISTED_ADVERTISERS_SQL = f"""WITH {sql.ALLOW_LIST_CTE},
dropped AS (
    SELECT coalesce(ext_advertiser_id, '') AS ext_advertiser_id, count(*) AS n_rows,
           count(DISTINCT src_file) AS n_files,
           coalesce(sum({sql.parse_integer_sql("impression_count")}), 0)::BIGINT AS impression_count
    FROM feed_rows ANTI JOIN listed USING (ext_advertiser_id) GROUP BY 1)
SELECT dropped.*, min(listed.ext_advertiser_id) AS near_match
FROM dropped LEFT JOIN listed ON {sql.parse_integer_sql("dropped.ext_advertiser_id")} = {sql.parse_integer_sql("listed.ext_advertiser_id")}
GROUP BY ALL"""
