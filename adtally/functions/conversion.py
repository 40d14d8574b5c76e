"""Parse string fields from delivery files into typed values.

Invalid input returns null instead of raising an error. Results are independent of the session time
zone and of ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    expr,
    lit,
    regexp_replace,
    trim,
    try_to_timestamp,
    unix_seconds,
    when,
)

from adtally.model import DateStyle

# Spark casts also accept tabs, line breaks and partial dates, so validate the format with a regex too.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_ISO_DATE_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_US_DATE_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
_ISO_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"

# Smallest non-negative integer with a given number of digits, indexed by string length.
_MIN_VALUE_BY_LENGTH = (
    f"array(0L, 0L, {', '.join(f'{10**power}L' for power in range(1, 19))})"
)


def to_integer(col_name: str) -> Column:
    """Parse an optional sign followed by ASCII digits as a 64-bit integer, ignoring surrounding spaces.

    Fast path: if the parsed value has as many digits as the string has bytes, the string contains only digits.
    This skips the regex for nearly every field; it would otherwise account for over a third of the scan time.
    """
    cast_sql = f"try_cast({col_name} AS BIGINT)"
    digits_only_sql = (
        f"{cast_sql} >= get({_MIN_VALUE_BY_LENGTH}, octet_length({col_name}))"
    )
    return expr(
        f"if({digits_only_sql} OR {col_name} RLIKE r'{_INTEGER_PATTERN}', {cast_sql}, NULL)"
    )


def to_log_date(text: Column, dates: DateStyle = DateStyle()) -> Column:
    """Parse a date string into epoch seconds.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``M/d/yyyy`` and any additional formats enabled by ``dates``.
    A local time in a DST gap or overlap uses the UTC offset from before the transition.
    """
    trimmed = trim(text)
    is_iso = trimmed.rlike(
        rf"{_ISO_DATE_PATTERN}|{_ISO_TIME_PATTERN}\z"
        if dates.iso_times
        else _ISO_DATE_PATTERN
    )
    iso_text = when(is_iso, trimmed).when(
        trimmed.rlike(_US_DATE_PATTERN),
        regexp_replace(trimmed, _US_DATE_PATTERN, "$3-$1-$2"),
    )
    timestamp_ntz = iso_text.try_cast("timestamp_ntz")
    if dates.zone != "UTC":
        timestamp_ntz = convert_timezone(lit(dates.zone), lit("UTC"), timestamp_ntz)
    text_with_zone = concat(trimmed, lit(f" {dates.zone}"))
    fallbacks = [
        try_to_timestamp(text_with_zone, lit(f"{pattern} VV"))
        for pattern in dates.extra_formats
    ]
    if dates.iso_times:
        fallbacks.append(
            when(
                trimmed.rlike(rf"{_ISO_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), trimmed
            ).try_cast("timestamp_ltz")
        )
    epoch_seconds = (timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "bigint"
    )
    return coalesce(epoch_seconds, *map(unix_seconds, fallbacks))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with ``''``, since both represent an empty field in a file."""
    return coalesce(text, lit(""))
