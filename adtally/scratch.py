"""Materialize intermediate tables in the cluster's shared folder.

Results reused by several downstream steps are written as Parquet under ``spark.checkpoint.dir``. This
truncates their lineage, makes them resilient to executor loss, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.filesystem import Folder, escape_glob


class SaveFn(Protocol):
    """A callable that writes an intermediate table and returns a DataFrame that reads from it."""

    def __call__(
        self, frame: DataFrame, partition_by: str | None = None
    ) -> DataFrame: ...


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session without it gets one that lasts until exit."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="adtally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_unique_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(
    frame: DataFrame,
    path: str,
    partition_by: str | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it. Fails if ``path`` exists."""
    frame.write.parquet(path, partitionBy=partition_by, compression=codec)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Save an intermediate table that must outlive the call because a returned DataFrame reads it lazily."""
    return write_table(
        frame, make_unique_path(frame.sparkSession, "table"), partition_by
    )


@contextmanager
def scratch_space(spark: SparkSession, codec: str | None = None) -> Iterator[SaveFn]:
    """Yield a function that saves intermediate tables, all of which are removed on exit.

    Tables are compressed with ``codec``, which defaults to the session's compression codec.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder(
        "scratch"
    ) as folder:
        yield lambda frame, partition_by=None: write_table(
            frame, f"{folder}/{uuid.uuid4().hex}", partition_by, codec
        )
