"""A folder of delivery data stored as Parquet tables named ``<table>.parquet``.

If the folder is also a warehouse, the tables in its latest snapshot take precedence, so any job can
run on the output of a load. An optional ``date_style.json`` file overrides the feed's default date
format.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from dataclasses import asdict
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from adtally.model import HEADER_NAMES, STORED_SCHEMAS, DateStyle, Feed, RawFiles
from adtally.operators.files import parse_feed
from adtally.sources.filesystem import Folder, escape_glob
from adtally.sources.warehouse import Warehouse

SCHEMAS = {
    "feed_files": "file_name string, header_names array<string>, arrived_at timestamp_ltz",
    "feed_rows": "src_row bigint, src_file string, "
    + ", ".join(f"{name} string" for name in HEADER_NAMES),
    "raw_files": "file_name string, header_line string",
    "raw_lines": "src_row bigint, src_file string, line_text string",
    "zone_files": "upload_id bigint, file_name string, arrived_at timestamp_ltz, header_line string, crlf boolean",
    "zone_lines": "src_row bigint, upload_id bigint, line_text string",
    "advertiser_list": "src_row bigint, ext_advertiser_id string, advertiser_name string",
    **STORED_SCHEMAS,
}

_DATE_STYLE_FILE = "date_style.json"


class Dataset(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Tables are opened lazily, so only those a job reads need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._snapshot = Warehouse(spark, self.folder).snapshot()
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._snapshot:
            return self._snapshot[table]
        if table not in self._opened:
            path = escape_glob(f"{self.folder}/{table}.parquet")
            self._opened[table] = self.spark.read.schema(SCHEMAS[table]).parquet(path)
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    @cached_property
    def dates(self) -> DateStyle:
        folder = self._snapshot.root
        return (
            DateStyle(**json.loads(folder.read(_DATE_STYLE_FILE)))
            if folder.exists(_DATE_STYLE_FILE)
            else DateStyle()
        )

    @property
    def feed(self) -> Feed:
        return Feed(
            self["feed_files"], self["feed_rows"], self["advertiser_list"], self.dates
        )

    @property
    def stored(self) -> dict[str, DataFrame]:
        """The three dimension tables and three fact tables."""
        return {table: self[table] for table in STORED_SCHEMAS}


def write_feed(
    raw: RawFiles, advertisers: DataFrame, dates: DateStyle, folder: str
) -> None:
    """Write delivery files to a dataset folder as raw CSV text and parsed fields, along with their date style."""
    feed = parse_feed(raw, advertisers)
    tables = {
        "raw_files": raw.files,
        "raw_lines": raw.lines,
        "feed_files": feed.files,
        "feed_rows": feed.rows,
    }
    for table, df in {**tables, "advertiser_list": advertisers}.items():
        df.write.parquet(f"{folder}/{table}.parquet")
    Folder(advertisers.sparkSession, folder).publish(
        _DATE_STYLE_FILE, json.dumps(asdict(dates)).encode()
    )
