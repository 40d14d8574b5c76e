"""Jobs that load delivery files into the six warehouse tables. See ``plans.batch`` for the load semantics."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, max_by, min_by, when

from adtally.functions.counters import counter_sums
from adtally.functions.days import day_number, local_day, log_day
from adtally.model import CAMPAIGN, COUNTERS, DateStyle, LoadStatus
from adtally.operators.files import (
    filter_dated_files,
    get_file_versions,
    get_latest_uploads,
    filter_month_files,
    filter_file_by_name,
    parse_feed,
)
from adtally.operators.levels import (
    union_dimensions,
    union_facts,
    union_facts_with_ext_ids,
)
from adtally.plans.common import (
    DEFAULT_FILE,
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    get_target_warehouse,
)
from adtally.plans.loader import OUTCOME_COLUMNS, Loader, load_files, dry_run_load
from adtally.plans.staging import queue
from adtally.scratch import materialize, scratch_space
from adtally.session import union_all
from adtally.sources.csv_folder import (
    select_files,
    resolve_existing_file,
    list_folder,
    read_feed,
)
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Warehouse


def import_folder(
    spark: SparkSession,
    folder: str,
    allow_list: str,
    year: int | None,
    month: int | None,
    target: str,
    *,
    dates: DateStyle = DateStyle(),
    skip_bom: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Run the monthly import: load a month's CSV files, in name order, into the warehouse at ``target``.

    Without a year and month, every dated file is loaded. A rejected file does not stop the run, but a
    missing ``allow_list`` does, before anything is written. Returns one row per file with its outcome.
    """
    return _import_files(
        folder,
        select_files(spark, folder, year, month),
        allow_list,
        target,
        dates,
        skip_bom,
        run_id,
    )


def import_file(
    spark: SparkSession,
    path: str,
    allow_list: str,
    target: str,
    *,
    dates: DateStyle = DateStyle(),
    skip_bom: bool = False,
) -> DataFrame:
    """Load one CSV file, regardless of its name, into the warehouse at ``target`` and return its outcome."""
    folder, file_name = resolve_existing_file(spark, path)
    selected_files = filter_file_by_name(list_folder(spark, folder.path), file_name)
    return _import_files(
        folder.path, selected_files, allow_list, target, dates, skip_bom, run_id=None
    )


def _import_files(
    folder: str,
    selected_files: DataFrame,
    allow_list: str,
    target: str,
    dates: DateStyle,
    skip_bom: bool,
    run_id: str | None,
) -> DataFrame:
    spark = selected_files.sparkSession
    resolve_existing_file(spark, allow_list)
    with scratch_space(spark) as save:
        feed = read_feed(folder, allow_list, selected_files, save, dates, skip_bom)
        files = queue(feed.files.withColumnRenamed("file_name", "src_file"))
        return load_files(feed, files, Warehouse(spark, target), run_id=run_id).select(
            *OUTCOME_COLUMNS
        )


def load_file(
    spark: SparkSession,
    data_dir: str,
    file_name: str = DEFAULT_FILE,
    target: str | None = None,
) -> DataFrame:
    """Load one file, if it exists in the feed, on top of the stored tables and return all facts after the load.

    The file's status is logged and written to the target's ``load_report`` table.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = get_target_warehouse(spark, target)
    load_files(
        dataset.feed,
        queue(filter_file_by_name(dataset["feed_files"], file_name)),
        warehouse,
        initial=dataset.stored,
    )
    return union_facts_with_ext_ids(warehouse.snapshot())


def load_month(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Load a month's files, in name order, on top of the stored tables and return each file's outcome."""
    return _load_month(
        Dataset(spark, data_dir), year, month, get_target_warehouse(spark, target)
    ).select(*OUTCOME_COLUMNS)


def load_month_in_zone(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = 3,
    zone: str = "America/New_York",
    target: str | None = None,
) -> DataFrame:
    """Load a month's latest uploads into empty tables, parsing dates in ``zone`` unless they have a UTC offset.

    Date strings for the same instant map to the same date, even across a DST transition. Returns the written facts
    with their entity name and local date in ``zone``. Each file's outcome is written to the target's ``load_report``.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = get_target_warehouse(spark, target)
    uploads = get_latest_uploads(dataset["zone_files"], dataset["zone_lines"])
    feed = parse_feed(
        uploads, dataset["advertiser_list"], DateStyle(zone, iso_times=True)
    )
    load_files(
        feed, queue(filter_month_files(feed.files, year, month)), warehouse, afresh=True
    )
    tables = warehouse.snapshot()
    facts_with_names = union_facts(tables).join(
        union_dimensions(tables), ["entity_id", "level"]
    )
    return facts_with_names.select(
        "level",
        "ext_id",
        "log_date",
        local_day(zone).alias("local_day"),
        "name",
        *COUNTERS,
    )


def load_month_entities(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Load a month as ``load_month`` does and return the union of the three resulting dimension tables."""
    warehouse = get_target_warehouse(spark, target)
    _load_month(Dataset(spark, data_dir), year, month, warehouse)
    return union_dimensions(warehouse.snapshot())


def rerun_month(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Load a month twice into the same warehouse and compare each file's outcome between the two runs.

    A file accepted in the first run can fail in the second, because only facts for its first date are deleted.
    """
    dataset = Dataset(spark, data_dir)
    files = queue(filter_month_files(dataset["feed_files"], year, month))
    with Loader(
        dataset.feed, get_target_warehouse(spark, target), initial=dataset.stored
    ) as loader:
        first_report = loader.run(files).alias("one")
        second_report = loader.run(files).alias("two")
    return first_report.join(second_report, "src_file").selectExpr(
        "src_file",
        "one.status AS first_status",
        "two.status AS second_status",
        "one.stored_impressions AS first_impressions",
        "two.stored_impressions AS second_impressions",
    )


def backfill_dated_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the tables from all dated files, overwriting existing data, and aggregate facts per level and day."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_target_warehouse(spark, target)
    load_files(
        dataset.feed,
        queue(filter_dated_files(dataset["feed_files"])),
        warehouse,
        afresh=True,
    )
    return (
        union_facts(warehouse.snapshot())
        .groupBy("level", log_day().alias("log_day"))
        .agg(
            F.count("*").alias("n_facts"),
            count_distinct("entity_id").alias("n_entities"),
            *counter_sums(),
        )
    )


def reload_corrected_days(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each file date's original file into empty tables, then apply the corrections and return their deltas."""
    dataset = Dataset(spark, data_dir)
    warehouse = get_target_warehouse(spark, target)
    versions = get_file_versions(dataset["feed_files"])
    is_original = col("previous_file").isNull()
    load_files(
        dataset.feed,
        queue(versions.filter(is_original), by_arrival=True),
        warehouse,
        afresh=True,
    )
    report = load_files(
        dataset.feed, queue(versions.filter(~is_original), by_arrival=True), warehouse
    )
    return report.join(versions, "src_file").select(
        "src_file", "original_file", "status", *COUNTERS
    )


def retry_rejected_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load every dated file, then retry the rejected ones until a pass accepts none.

    A later file can fix the mismatch that blocked an earlier one. Only files rejected with ``SUM_MISMATCH``
    are retried, since no other rejection depends on the state of the tables.
    """
    dataset = Dataset(spark, data_dir)
    pending, reports = queue(filter_dated_files(dataset["feed_files"])), []
    with Loader(
        dataset.feed, get_target_warehouse(spark, target), initial=dataset.stored
    ) as loader:
        for pass_number in count(1):
            reports.append(loader.run(pending).withColumn("pass", lit(pass_number)))
            status_by_file = dict(reports[-1].select("src_file", "status").collect())
            pending = [
                file
                for file in pending
                if status_by_file[file.name] == LoadStatus.SUM_MISMATCH
            ]
            if not pending or LoadStatus.OK not in status_by_file.values():
                break
    return (
        union_all(reports)
        .groupBy("src_file")
        .agg(
            min_by("status", "pass").alias("first_status"),
            max_by("status", "pass").alias("last_status"),
            F.max(when(col("status") == LoadStatus.OK.value, col("pass"))).alias(
                "accepted_pass"
            ),
        )
    )


def month_campaign_totals(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return delivery totals per campaign from the month's accepted files. Nothing is committed."""
    dataset = Dataset(spark, data_dir)
    with scratch_space(spark) as save:
        *_, last_batch = dry_run_load(
            dataset.feed,
            queue(filter_month_files(dataset["feed_files"], year, month)),
            save,
        )
        tables = last_batch.tables_after([CAMPAIGN])
        n_days = count_distinct(day_number()).alias("n_days")
        totals = (
            tables[CAMPAIGN.facts].groupBy(CAMPAIGN.id).agg(n_days, *counter_sums())
        )
        return materialize(
            tables[CAMPAIGN.dimension].join(totals, CAMPAIGN.id).drop(CAMPAIGN.id)
        )


def explain_sum_rejections(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
) -> DataFrame:
    """Return the mismatched campaigns for each file ``load_month`` would reject on totals. Nothing is committed."""
    dataset = Dataset(spark, data_dir)
    with scratch_space(spark) as save:
        batches = dry_run_load(
            dataset.feed,
            queue(filter_month_files(dataset["feed_files"], year, month)),
            save,
            dataset.stored,
        )
        return materialize(union_all(batch.faults() for batch in batches))


def _load_month(
    dataset: Dataset, year: int, month: int, warehouse: Warehouse
) -> DataFrame:
    return load_files(
        dataset.feed,
        queue(filter_month_files(dataset["feed_files"], year, month)),
        warehouse,
        initial=dataset.stored,
    )
