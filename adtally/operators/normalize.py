"""Cast raw text rows to typed rows and validate them.

A row is *kept* if its advertiser is on the allow-list, and *valid* if it is kept and its date, four ids
and six counters all cast successfully. The same functions work on batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, trim, when

from adtally.functions.conversion import null_to_empty, to_integer, to_log_date
from adtally.functions.days import log_day
from adtally.model import (
    COUNTERS,
    FEED_ORDER,
    HEADER_NAMES,
    ID_FIELDS,
    INTEGER_FIELDS,
    TEXT_FIELDS,
    DateStyle,
)
from adtally.operators.allow_list import filter_listed, with_advertiser_name


def cast_rows(rows: DataFrame, date_style: DateStyle = DateStyle()) -> DataFrame:
    """Cast the delivery columns; ``date_text`` becomes ``log_date``. Invalid fields become null.

    ``listed_id`` keeps the advertiser id as a string, which is the allow-list's join key.
    The casts are wrapped in a generator (``inline``). Spark would copy a plain projection into every
    downstream filter and join condition, casting each field several times.
    """
    typed_struct = struct(
        *(expr.alias(name) for name, expr in _cast_expressions(date_style).items())
    )
    return rows.select(
        *(name for name in rows.columns if name not in HEADER_NAMES),
        *(null_to_empty(name).alias(name) for name in TEXT_FIELDS),
        col("ext_advertiser_id").alias("listed_id"),
        inline(array(typed_struct)),
    )


def cast_id_columns(rows: DataFrame) -> DataFrame:
    """Apply only the part of ``cast_rows`` needed to register entities. The rows must already be validated."""
    return rows.withColumns(
        {
            "listed_id": col("ext_advertiser_id"),
            **{name: to_integer(name) for name in ID_FIELDS},
        }
    )


def is_valid_row() -> Column:
    """Return a predicate that is true if every field of a typed row was cast successfully."""
    return F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("log_date", *INTEGER_FIELDS))
    )


def get_valid_rows(
    rows: DataFrame, advertisers: DataFrame, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Return the valid rows with typed columns."""
    return cast_rows(filter_listed(rows, advertisers), date_style).filter(
        is_valid_row()
    )


def get_invalid_rows(
    rows: DataFrame, advertisers: DataFrame, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Return the allow-listed rows that fail validation, unchanged."""
    any_invalid = reduce(
        or_, (expr.isNull() for expr in _cast_expressions(date_style).values())
    )
    return filter_listed(rows, advertisers).filter(any_invalid).select(*rows.columns)


def normalize_rows(
    rows: DataFrame, advertisers: DataFrame, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Return the valid rows with typed columns, their calendar day and the advertiser name from the allow-list."""
    return (
        cast_rows(with_advertiser_name(rows, advertisers), date_style)
        .filter(is_valid_row())
        .select(
            "src_row",
            "src_file",
            "log_date",
            log_day().alias("log_day"),
            "ext_advertiser_id",
            "advertiser_name",
            "ext_campaign_id",
            "campaign_name",
            "ext_order_id",
            "order_name",
            "ext_creative_id",
            "creative_name",
            "preview_url",
            *COUNTERS,
        )
    )


def get_invalid_fields(
    rows: DataFrame, advertisers: DataFrame, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Return one row per field that fails to cast in an allow-listed row, with its raw value and the reason."""
    cast_columns = ["date_text", *INTEGER_FIELDS]
    fields = get_invalid_rows(rows, advertisers, date_style).unpivot(
        FEED_ORDER, cast_columns, "field_name", "raw_value"
    )
    raw_value = null_to_empty("raw_value")
    is_date = col("field_name") == "date_text"
    reason = (
        when(trim(raw_value) == "", "EMPTY")
        .when(is_date, "BAD_DATE")
        .otherwise("BAD_INTEGER")
    )
    return fields.filter(
        when(is_date, to_log_date(raw_value, date_style))
        .otherwise(to_integer("raw_value"))
        .isNull()
    ).select(
        "src_row",
        "field_name",
        "src_file",
        raw_value.alias("raw_value"),
        reason.alias("reason"),
    )


def summarize_date_strings(
    rows: DataFrame, zone: str, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Return each distinct date string with its row count and its parsed value in UTC and in ``zone``."""
    date_counts = rows.groupBy(null_to_empty("date_text").alias("date_text")).agg(
        count("*").alias("n_rows")
    )
    date_text = col("date_text")
    return date_counts.withColumn(
        "log_date", to_log_date(date_text, replace(date_style, zone="UTC"))
    ).withColumns(
        {
            "log_day": log_day(),
            "zoned_log_date": to_log_date(date_text, replace(date_style, zone=zone)),
        }
    )


def _cast_expressions(date_style: DateStyle) -> dict[str, Column]:
    integer_casts = {name: to_integer(name) for name in INTEGER_FIELDS}
    return {"log_date": to_log_date(col("date_text"), date_style), **integer_casts}
