"""Parse RFC 4180 CSV records with a variable number of fields.

``from_csv`` requires a fixed schema and does not expose a record's field count. Handling schema drift
and truncated records requires the fields as an array.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)

from adtally.model import HEADER_NAMES

# A quote starts a quoted field only as the field's first character; elsewhere it is a literal. Possessive
# quantifiers prevent backtracking, so matching takes linear time and constant stack space for any field length.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'


def split_record(record: Column) -> Column:
    """Split a record into an array of unquoted fields. A trailing comma adds an empty field."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}|[^,]*+),")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def has_odd_quotes(line: Column) -> Column:
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line, parsed as the start of a record, ends inside a quoted field."""
    return line.rlike(rf"\A(?:{_FIELD_PATTERN},)*+{_QUOTED_TEXT_PATTERN}\z")


def header_names(header_line: Column) -> Column:
    """Return the column names in a header record, or null if the record is null or empty."""
    return when(header_line != "", split_record(header_line))


def required_header_names() -> Column:
    return lit(list(HEADER_NAMES.values()))


def has_required_headers(header_names: Column) -> Column:
    """Check that a header contains an exact match for every required column name. Never returns null."""
    return header_names.isNotNull() & (
        size(array_except(required_header_names(), header_names)) == 0
    )
