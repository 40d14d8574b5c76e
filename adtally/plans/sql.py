"""Shared SQL fragments for the ``..._SQL`` reference queries defined alongside the jobs.

Each query defines a job's expected result in DuckDB SQL, over views named after the input
tables. The jobs never run this SQL; the tests compare each job's output against it.
"""

from __future__ import annotations

from collections.abc import Sequence

from adtally.model import COUNTERS, INTEGER_FIELDS, LEVELS, TEXT_FIELDS, HierarchyLevel


def for_each_counter(template: str, separator: str = ", ") -> str:
    """Render the template for each counter, substituted as ``{c}``, and join the results with ``separator``."""
    return separator.join(template.format(c=counter) for counter in COUNTERS)


def union_over_levels(template: str, levels: Sequence[HierarchyLevel] = LEVELS) -> str:
    """Render the query template for each level, substituted as ``{l}``, and combine the results with UNION ALL."""
    return " UNION ALL ".join(f"({template.format(l=level)})" for level in levels)


def parse_integer_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({column}, ' ') AS BIGINT) END"


def parse_timestamp_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_matches({column}, '0000') THEN NULL
        WHEN regexp_full_match({column}, ' *\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)? *| *\d\d?/\d\d?/\d{{4}} *')
        THEN try_strptime(trim({column}, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) END"""


COUNTER_COLUMNS = for_each_counter("{c}")
COUNTER_SUMS = for_each_counter("sum({c})::BIGINT AS {c}")
DAY_EXPR = "make_timestamp(log_date * 1000000)::DATE"
MONTH_EXPR = f"strftime({DAY_EXPR}, '%Y-%m')"

DATED_FILES_CTE = r"""dated AS (
    SELECT file_name AS src_file, regexp_extract(file_name, '\d{4}-\d\d-\d\d') AS name_date, arrived_at
    FROM feed_files WHERE file_name LIKE '%.csv' AND name_date <> '')"""

ALLOW_LIST_CTE = """listed AS (
    SELECT ext_advertiser_id, coalesce(advertiser_name, '') AS advertiser_name FROM advertiser_list
    WHERE ext_advertiser_id <> ''
    QUALIFY src_row = max(src_row) OVER (PARTITION BY ext_advertiser_id))"""

KEPT = f"""{ALLOW_LIST_CTE},
kept AS (
    SELECT src_row, src_file, epoch({parse_timestamp_sql("date_text")})::BIGINT AS log_date, {DAY_EXPR} AS log_day, advertiser_name,
           {", ".join(f"{parse_integer_sql(name)} AS {name}" for name in INTEGER_FIELDS)},
           {", ".join(f"coalesce({name}, '') AS {name}" for name in TEXT_FIELDS)}
    FROM feed_rows JOIN listed USING (ext_advertiser_id))"""

VALID_ROWS_CTE = f"""{KEPT},
good AS (SELECT * FROM kept WHERE {" AND ".join(f"{name} IS NOT NULL" for name in ("log_date", *INTEGER_FIELDS))})"""

_OCCURRENCE_TEMPLATE = (
    "SELECT '{l.name}' AS level, {l.ext_id} AS ext_id, {l.name_field} AS name, {l.parent_ext_id} AS parent_ext_id, *"
    " FROM good"
)
OCCURRENCES_CTE = (
    f"{VALID_ROWS_CTE},\nsightings AS ({union_over_levels(_OCCURRENCE_TEMPLATE)})"
)

FIRST_OCCURRENCES_CTE = f"""{OCCURRENCES_CTE},
firsts AS (
    SELECT * FROM sightings QUALIFY row_number() OVER (PARTITION BY level, ext_id ORDER BY src_file, src_row) = 1)"""

_STORED_KEY_TEMPLATE = "SELECT '{l.name}' AS level, {l.ext_id} AS ext_id, {l.id} AS entity_id, name FROM {l.dimension}"
STORED_KEYS_CTE = f"stored_keys AS ({union_over_levels(_STORED_KEY_TEMPLATE)})"

SURROGATE_KEYS_CTE = f"""{FIRST_OCCURRENCES_CTE}, {STORED_KEYS_CTE},
newcomers AS (
    SELECT *, row_number() OVER (PARTITION BY level ORDER BY src_file, src_row)
              + (SELECT coalesce(max(entity_id), 0) FROM stored_keys s WHERE s.level = firsts.level) AS entity_id
    FROM firsts ANTI JOIN stored_keys USING (level, ext_id)),
keys AS (SELECT level, ext_id, entity_id FROM stored_keys UNION ALL SELECT level, ext_id, entity_id FROM newcomers)"""

_FACT_TEMPLATE = (
    "SELECT '{l.name}' AS level, {l.id} AS entity_id, * EXCLUDE ({l.id}) FROM {l.facts}"
)
FACTS_CTE = f"facts AS ({union_over_levels(_FACT_TEMPLATE)})"

FACTS_WITH_CAMPAIGN_CTE = f"""reached AS (
    SELECT 'campaign' AS level, campaign_id, NULL AS order_id, NULL AS creative_id, log_date, {COUNTER_COLUMNS}
    FROM campaign_daily
    UNION ALL
    SELECT 'order', campaign_id, order_id, NULL, log_date, {COUNTER_COLUMNS}
    FROM order_daily JOIN dim_order USING (order_id) JOIN dim_campaign USING (campaign_id)
    UNION ALL
    SELECT 'creative', campaign_id, order_id, creative_id, log_date, {COUNTER_COLUMNS}
    FROM creative_daily JOIN dim_creative USING (creative_id) JOIN dim_order USING (order_id)
    JOIN dim_campaign USING (campaign_id))"""
