"""Date arithmetic on ``log_date``. Epoch days count UTC days since 1970-01-01."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    lit,
    regexp_replace,
)

SECONDS_PER_DAY = 86_400

# Sentinel value that legacy imports stored for unparseable dates.
UNKNOWN_DATE = 0


def epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def day_number(log_date: Column | None = None) -> Column:
    """Convert epoch seconds to an epoch day. Defaults to the ``log_date`` column."""
    return floor(
        (col("log_date") if log_date is None else log_date) / SECONDS_PER_DAY
    ).cast("int")


def log_day(log_date: Column | None = None) -> Column:
    """Convert epoch seconds to a UTC date. Defaults to the ``log_date`` column."""
    return date_from_unix_date(day_number(log_date))


def local_day(time_zone: str) -> Column:
    """Convert ``log_date`` to a date in the given time zone."""
    utc_timestamp = expr(
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + log_date * INTERVAL 1 SECOND"
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast("date")


def format_month(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return regexp_replace(day.cast("string"), r"-[0-9]{2}\z", "")


def has_known_date() -> Column:
    return col("log_date") != UNKNOWN_DATE


def on_days(epoch_days: Iterable[int]) -> Column:
    """Check whether ``log_date`` falls on one of the given days, using ranges to allow Parquet predicate pushdown."""
    predicates = []
    for _, group in groupby(
        enumerate(sorted(set(epoch_days))), key=lambda pair: pair[1] - pair[0]
    ):
        day_range = [day for _, day in group]
        predicates.append(
            f"(log_date >= {day_range[0] * SECONDS_PER_DAY} AND log_date < {(day_range[-1] + 1) * SECONDS_PER_DAY})"
        )
    return expr(" OR ".join(predicates) or "false")
