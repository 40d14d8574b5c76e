"""Filter directory listings, parse their files and check file structure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    desc,
    first,
    lag,
    min_by,
    reverse,
    row_number,
    size,
    sort_array,
    transform,
    when,
)

from adtally.functions.conversion import null_to_empty, to_log_date
from adtally.functions.csv_text import (
    has_required_headers,
    header_names,
    required_header_names,
    split_record,
)
from adtally.functions.file_names import (
    file_extension,
    is_in_month,
    is_dated_csv,
    extract_file_date,
)
from adtally.model import HEADER_NAMES, DateStyle, Feed, RawFiles
from adtally.operators.skew import join_lookup


def classify_files(files: DataFrame, year: int, month: int) -> DataFrame:
    """Extract the extension and date from each ``file_name``, and flag whether it is a dated CSV and in the given month."""
    name = col("file_name")
    return files.select(
        name,
        file_extension(name).alias("extension"),
        extract_file_date(name).alias("name_date"),
        is_dated_csv(name).alias("is_dated"),
        is_in_month(name, year, month).alias("in_month"),
    )


def with_row_counts(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``n_rows``, the number of rows whose ``src_file`` matches each ``file_name``."""
    counts = rows.groupBy(col("src_file").alias("file_name")).agg(
        count("*").alias("n_rows")
    )
    return files.join(counts, "file_name", "left").fillna({"n_rows": 0})


def filter_dated_files(files: DataFrame) -> DataFrame:
    """Return the dated CSV files in a listing, with ``file_name`` renamed to ``src_file`` and ``name_date`` added."""
    name = col("src_file")
    dated_files = files.withColumnRenamed("file_name", "src_file").filter(
        is_dated_csv(name)
    )
    return dated_files.withColumn("name_date", extract_file_date(name))


def filter_month_files(files: DataFrame, year: int, month: int) -> DataFrame:
    """Return the dated files whose name contains a date in the given month."""
    return filter_dated_files(files).filter(is_in_month(col("src_file"), year, month))


def filter_file_by_name(files: DataFrame, name: str) -> DataFrame:
    """Return the listing entry for ``name``, if any, with ``file_name`` renamed to ``src_file``."""
    return files.withColumnRenamed("file_name", "src_file").filter(
        col("src_file") == name
    )


def get_file_versions(files: DataFrame) -> DataFrame:
    """Return the dated files, each with the first and the previous file to arrive for the same ``name_date``.

    ``previous_file`` is null for an original and set for a correction.
    """
    arrival_window = Window.partitionBy("name_date").orderBy("arrived_at", "src_file")
    return filter_dated_files(files).withColumns(
        {
            "original_file": first("src_file").over(arrival_window),
            "previous_file": lag("src_file").over(arrival_window),
        }
    )


def get_latest_uploads(uploads: DataFrame, lines: DataFrame) -> RawFiles:
    """Return the latest upload of each ``file_name`` and its lines. Later uploads overwrite earlier ones."""
    latest_first_window = Window.partitionBy("file_name").orderBy(
        desc("arrived_at"), desc("upload_id")
    )
    files = (
        uploads.withColumn("age", row_number().over(latest_first_window))
        .filter("age = 1")
        .drop("age")
    )
    return RawFiles(
        files,
        join_lookup(
            lines, files.selectExpr("upload_id", "file_name AS src_file"), "upload_id"
        ),
    )


def parse_records_by_header(raw: RawFiles) -> DataFrame:
    """Parse each non-empty record into columns using its own file's header, handling all layouts in one pass.

    If a header name is duplicated, the last occurrence wins. Unknown columns and extra fields are ignored, and
    fields missing from a short record become empty strings. A file missing a required header yields no rows.
    """
    names = col("names")
    last_positions = [
        size(names) - array_position(reverse(names), name)
        for name in HEADER_NAMES.values()
    ]
    layouts = (
        raw.files.withColumn("names", header_names(col("header_line")))
        .filter(has_required_headers(names))
        .select(
            col("file_name").alias("src_file"),
            array(*last_positions).cast("array<int>").alias("positions"),
        )
    )
    records = raw.lines.filter("line_text != ''").join(layouts, "src_file")
    field_exprs = [
        f"coalesce(get(fields, positions[{index}]), '') AS {column}"
        for index, column in enumerate(HEADER_NAMES)
    ]
    return records.withColumn("fields", split_record(col("line_text"))).selectExpr(
        "src_file", "src_row", *field_exprs
    )


def parse_feed(
    raw: RawFiles, advertisers: DataFrame, date_style: DateStyle = DateStyle()
) -> Feed:
    files = raw.files.withColumn("header_names", header_names(col("header_line"))).drop(
        "header_line"
    )
    return Feed(files, parse_records_by_header(raw), advertisers, date_style, raw)


def get_first_row_dates(
    listed_rows: DataFrame, date_style: DateStyle = DateStyle()
) -> DataFrame:
    """Return the ``log_date`` of each file's first allow-listed row, or null if invalid. Loading the file deletes that date's facts."""
    return (
        listed_rows.groupBy("src_file", "date_text")
        .agg(F.min("src_row").alias("src_row"))
        .groupBy("src_file")
        .agg(
            min_by(to_log_date(col("date_text"), date_style), "src_row").alias(
                "log_date"
            )
        )
    )


def detect_header_drift(headers: DataFrame) -> DataFrame:
    """Compare each row's ``header_names`` with the required names. Other columns are passed through."""
    passthrough_columns = [
        column for column in headers.columns if column != "header_names"
    ]
    names = col("names")
    layouts = headers.withColumn(
        "names", transform(coalesce("header_names", array()), null_to_empty)
    )
    duplicate_names = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    return join_lookup(
        layouts,
        layouts.groupBy("names").agg(count("*").alias("n_same_layout")),
        "names",
    ).select(
        *passthrough_columns,
        size(names).cast("bigint").alias("n_columns"),
        _join_sorted_names(array_except(required_header_names(), names)).alias(
            "missing_names"
        ),
        _join_sorted_names(array_except(names, required_header_names())).alias(
            "extra_names"
        ),
        _join_sorted_names(array_distinct(duplicate_names)).alias("repeated_names"),
        has_required_headers(names).alias("header_ok"),
        "n_same_layout",
    )


def find_ragged_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the non-empty records (``line_text``) with fewer or more fields than their file's ``header_line``."""
    header_field_counts = files.filter(col("header_line") != "").select(
        col("file_name").alias("src_file"),
        size(header_names(col("header_line"))).cast("bigint").alias("n_header_fields"),
    )
    return (
        lines.filter(col("line_text") != "")
        .withColumn("n_fields", size(split_record(col("line_text"))).cast("bigint"))
        .join(header_field_counts, "src_file")
        .filter(col("n_fields") != col("n_header_fields"))
        .withColumn(
            "problem",
            when(col("n_fields") < col("n_header_fields"), "SHORT").otherwise("LONG"),
        )
        .select(
            "src_row", "src_file", "n_fields", "n_header_fields", "problem", "line_text"
        )
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), "|")
