"""Streaming ingestion of delivery files, with the same validation as the batch load.

The load report serves as the streaming state. It is committed atomically with the tables and records every
processed file version, so replaying a micro-batch after a crash is a no-op. Late files are never dropped for
being late: they reload their day.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number
from pyspark.sql.streaming import StreamingQuery

from adtally.model import COUNTERS, DateStyle, Feed, Tables
from adtally.operators.files import filter_dated_files
from adtally.plans.loader import REPORT_TABLE, load_files, find_unreported_files
from adtally.plans.staging import queue, collect_file_versions
from adtally.scratch import SaveFn, scratch_space
from adtally.shipping import ship_library
from adtally.sources.csv_folder import select_files, resolve_existing_file, read_feed
from adtally.sources.warehouse import Warehouse
from adtally.streaming.sink import start

RUN_ID = "stream"


def load_arrivals(
    arrivals_df: DataFrame,
    open_feed: Callable[[DataFrame, SaveFn], Feed],
    warehouse: Warehouse,
    *,
    initial: Tables | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the dated files from a stream of (``file_name``, ``arrived_at``) events, by arrival time and then name.

    ``open_feed`` receives a micro-batch's dated files and returns the feed that contains them.
    """

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(warehouse.spark) as save:
            feed = open_feed(filter_dated_files(batch_df), save)
            files = queue(filter_dated_files(feed.files), by_arrival=True)
            load_files(feed, files, warehouse, initial=initial, run_id=RUN_ID)

    return start(
        arrivals_df.writeStream.foreachBatch(load_batch),
        warehouse,
        "load_files",
        interval,
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    allow_list: str,
    target: str,
    *,
    dates: DateStyle = DateStyle(),
    skip_bom: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch a folder and load each CSV file version exactly once into the warehouse at ``target``.

    An overwritten file is a new version, identified by its modification time and size. Spark's file source skips
    overwritten files, empty files and names starting with ``_`` or ``.``, so a rate source is used only as a
    trigger and each micro-batch lists the folder itself. The allow-list is reloaded for every micro-batch.
    """
    resolve_existing_file(spark, allow_list)
    # Ship the library up front: files added within a micro-batch may be visible only to that stream's tasks.
    ship_library(spark)
    warehouse = Warehouse(spark, target)

    def load_new_versions(trigger_df: DataFrame, batch_id: int) -> None:
        snapshot = warehouse.snapshot()
        files_df = select_files(spark, folder)
        with scratch_space(spark) as save:
            if (
                REPORT_TABLE in snapshot
                and (
                    files_df := save(
                        find_unreported_files(files_df, snapshot[REPORT_TABLE])
                    )
                ).isEmpty()
            ):
                return
            feed = read_feed(folder, allow_list, files_df, save, dates, skip_bom)
            # Defer a file that was modified during the read, and all later arrivals, to the next micro-batch.
            current_versions = collect_file_versions(select_files(spark, folder))
            files = takewhile(
                lambda file: file.version in current_versions,
                queue(filter_dated_files(feed.files), by_arrival=True),
            )
            load_files(feed, list(files), warehouse, run_id=RUN_ID)

    trigger_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        trigger_stream.writeStream.foreachBatch(load_new_versions),
        warehouse,
        "watch_folder",
        interval,
    )


def build_version_history(report_df: DataFrame) -> DataFrame:
    """Return each streamed file version, numbered per file name, with the stream's cumulative counter changes."""
    load_order_window = Window.partitionBy("run_id").orderBy("load_no")
    return report_df.filter(col("run_id") == RUN_ID).select(
        "src_file",
        row_number()
        .over(Window.partitionBy("src_file").orderBy("load_no"))
        .cast("bigint")
        .alias("version_no"),
        "status",
        *(
            F.sum(counter).over(load_order_window).alias(counter)
            for counter in COUNTERS
        ),
    )
