"""Parse and filter file names. The date in a name is only used to select files and need not be a valid date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_substr,
    replace,
    substring_index,
    url_decode,
    when,
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def source_file_name() -> Column:
    """Return each row's source file name in a file scan, decoded from Spark's percent-encoded metadata."""
    return url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))


def file_extension(file_name: Column) -> Column:
    """Return the text after the last dot, or ``''`` if there is no dot."""
    return when(file_name.contains("."), substring_index(file_name, ".", -1)).otherwise(
        ""
    )


def extract_file_date(file_name: Column) -> Column:
    """Return the first ``dddd-dd-dd`` match in the file name, or null if there is none."""
    return regexp_substr(file_name, lit(_DATE_PATTERN))


def is_dated_csv(file_name: Column) -> Column:
    """Check whether the file name contains a date and ends in ``.csv`` (case-sensitive)."""
    return file_name.endswith(".csv") & file_name.rlike(_DATE_PATTERN)


def is_in_month(file_name: Column, year: int, month: int) -> Column:
    """Check whether the file name ends in ``.csv`` and contains a date in the given month at any position."""
    if not (1 <= year <= 9999 and 1 <= month <= 12):
        raise ValueError(f"no such month: {year}-{month}")
    return file_name.endswith(".csv") & file_name.rlike(
        f"{year:04d}-{month:02d}-[0-9]{{2}}"
    )
