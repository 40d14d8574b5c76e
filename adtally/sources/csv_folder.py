"""Read a folder of delivery files and the allow-list in place from any Hadoop file system."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from adtally.functions.conversion import null_to_empty
from adtally.functions.csv_text import split_record
from adtally.model import HEADER_NAMES, DateStyle, Feed, RawFiles
from adtally.operators.files import (
    parse_records_by_header,
    filter_dated_files,
    filter_month_files,
    parse_feed,
)
from adtally.operators.skew import add_row_number
from adtally.scratch import SaveFn, materialize
from adtally.session import run_concurrently, create_small_df
from adtally.sources.csv_records import read_records
from adtally.sources.filesystem import Folder


def resolve_existing_file(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Return a file's folder and name. Raises ``FileNotFoundError`` if the file does not exist."""
    parent_dir, name = posixpath.split(str(path))
    folder = Folder(spark, parent_dir or ".")
    if not folder.exists(name):
        raise FileNotFoundError(path)
    return folder, name


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_name``, ``n_bytes`` and ``arrived_at`` for every file directly in a folder, regardless of name."""
    source_folder = Folder(spark, folder)
    if not source_folder.exists():
        raise FileNotFoundError(folder)
    files = [
        {
            "file_name": entry.name,
            "n_bytes": entry.n_bytes,
            "arrived_at": 1000 * entry.modified_ms,
        }
        for entry in source_folder.entries()
        if entry.is_file
    ]
    return create_small_df(
        spark, files, "file_name string, n_bytes bigint, arrived_at timestamp_ltz"
    )


def select_files(
    spark: SparkSession, folder: str, year: int | None = None, month: int | None = None
) -> DataFrame:
    """List a folder's files for one month, or all dated files if no month is given, without opening them."""
    listing = list_folder(spark, folder)
    return (
        filter_dated_files(listing)
        if year is None and month is None
        else filter_month_files(listing, year, month)
    )


def read_allow_list(
    spark: SparkSession, path: str, save: SaveFn = materialize
) -> DataFrame:
    """Read the allow-list entries. The first line is always skipped, and columns are mapped by position."""
    folder, name = resolve_existing_file(spark, path)
    records = read_records(folder, [name], save, skip_first_line=True, skip_bom=True)
    return records.withColumn("fields", split_record(col("line_text"))).select(
        "src_row",
        null_to_empty(get("fields", 0)).alias("ext_advertiser_id"),
        null_to_empty(get("fields", 1)).alias("advertiser_name"),
    )


def read_raw_files(
    folder: str, chosen: DataFrame, save: SaveFn = materialize, skip_bom: bool = False
) -> RawFiles:
    """Read the header and records of each ``src_file`` in ``chosen``, a subset of the folder listing.

    Column names must match exactly, so a byte order mark invalidates the first one unless ``skip_bom`` is set.
    """
    names = [row.src_file for row in chosen.select("src_file").collect()]
    records = read_records(
        Folder(chosen.sparkSession, folder), names, save, skip_bom=skip_bom
    )
    headers = records.filter("src_row = 1").selectExpr(
        "src_file", "line_text AS header_line"
    )
    listing = chosen.select("src_file", "arrived_at", "n_bytes")
    files = save(
        listing.join(headers, "src_file", "left").withColumnRenamed(
            "src_file", "file_name"
        )
    )
    return RawFiles(files, records.filter("src_row > 1"))


def scan_folder(
    spark: SparkSession,
    folder: str,
    year: int | None = None,
    month: int | None = None,
    *,
    skip_bom: bool = False,
) -> DataFrame:
    """Read a folder's dated files, or one month's, as string columns with a per-file ``row_no``."""
    rows = parse_records_by_header(
        read_raw_files(
            folder, select_files(spark, folder, year, month), skip_bom=skip_bom
        )
    )
    return add_row_number(rows, "row_no", ["src_file"], ["src_row"]).select(
        "src_file", "row_no", *HEADER_NAMES
    )


def read_feed(
    folder: str,
    allow_list: str,
    chosen: DataFrame,
    save: SaveFn = materialize,
    dates: DateStyle = DateStyle(),
    skip_bom: bool = False,
) -> Feed:
    """Build a feed from a folder's ``chosen`` files and the allow-list. Each file is read once."""
    spark = chosen.sparkSession
    raw, advertisers = run_concurrently(
        spark,
        lambda: read_raw_files(folder, chosen, save, skip_bom),
        lambda: save(read_allow_list(spark, allow_list, save)),
    )
    return parse_feed(raw, advertisers, dates)
