"""Shared job defaults and helpers.

Every job takes a SparkSession and ``data_dir``, a directory in the layout of ``sources.dataset``, and
returns a DataFrame. Jobs never modify that directory. Jobs that write output also take a ``target``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.operators.allow_list import filter_listed
from adtally.operators.normalize import get_valid_rows
from adtally.scratch import make_unique_path
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Warehouse

DEFAULT_YEAR = 2016
DEFAULT_MONTH = 5
DEFAULT_FILE = "delivery_2016-05-02.csv"


def get_allowed_feed_rows(dataset: Dataset) -> DataFrame:
    """Return the raw string rows of allow-listed advertisers from all files."""
    return filter_listed(dataset["feed_rows"], dataset["advertiser_list"])


def get_valid_feed_rows(dataset: Dataset) -> DataFrame:
    """Return the typed rows of allow-listed advertisers from all files, dropping rows with any unparsable field."""
    return get_valid_rows(
        dataset["feed_rows"], dataset["advertiser_list"], dataset.dates
    )


def get_target_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    return Warehouse(spark, target or make_unique_path(spark, "warehouse"))
