"""Fault injection and concurrent read jobs that verify loads are atomic on a given storage backend."""

from __future__ import annotations

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adtally.model import CREATIVE, STORED_SCHEMAS
from adtally.operators.balance import reconcile_level_totals
from adtally.operators.files import filter_month_files, filter_file_by_name
from adtally.operators.levels import union_facts_with_ext_ids
from adtally.plans.common import (
    DEFAULT_FILE,
    DEFAULT_MONTH,
    DEFAULT_YEAR,
    get_target_warehouse,
)
from adtally.plans.loader import load_files
from adtally.plans.staging import queue
from adtally.scratch import materialize
from adtally.session import run_concurrently, union_all
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Snapshot, TablesWithFallback, Warehouse


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a failure during a load."""


class FailingWarehouse(Warehouse):
    """A warehouse whose commits fail on the creative fact table, leaving the other tables written."""

    def write_rows(self, table: str, folder: str, rows: DataFrame) -> list[str]:
        if table == CREATIVE.facts:
            raise InjectedFailure(f"stopped before writing {table}")
        return super().write_rows(table, folder, rows)


def resume_month_load(
    spark: SparkSession,
    data_dir: str,
    year: int = DEFAULT_YEAR,
    month: int = DEFAULT_MONTH,
    target: str | None = None,
) -> DataFrame:
    """Interrupt a monthly load between table writes, restart it, and return the resulting facts.

    The restart relies only on the inputs, the run id and the contents of the target.
    """
    warehouse_path = get_target_warehouse(spark, target).root.path
    run_id = uuid.uuid4().hex

    def run_load(warehouse: Warehouse) -> None:
        dataset = Dataset(spark, data_dir)
        files = queue(filter_month_files(dataset["feed_files"], year, month))
        load_files(
            dataset.feed, files, warehouse, initial=dataset.stored, run_id=run_id
        )

    with suppress(InjectedFailure):
        run_load(FailingWarehouse(spark, warehouse_path))
    run_load(Warehouse(spark, warehouse_path))
    return union_facts_with_ext_ids(Warehouse(spark, warehouse_path).snapshot())


def load_file_with_readers(
    spark: SparkSession,
    data_dir: str,
    file_name: str = DEFAULT_FILE,
    target: str | None = None,
) -> DataFrame:
    """Load a file while the balance report concurrently reads all six tables, then rerun the report.

    Returns both reports, distinguished by the ``reader`` column. The concurrent report sees none of the load's
    changes, regardless of how far the writes have progressed, and the later report sees all of them.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = get_target_warehouse(spark, target)
    base_snapshot = warehouse.snapshot()
    if missing_tables := TablesWithFallback(dataset, base_snapshot).completed(
        {}, STORED_SCHEMAS
    ):
        base_snapshot = warehouse.commit(base_snapshot, missing_tables)

    def build_report(reader: str, snapshot: Snapshot) -> DataFrame:
        return reconcile_level_totals(snapshot).select(lit(reader).alias("reader"), "*")

    during_load_df, _ = run_concurrently(
        spark,
        lambda: materialize(build_report("during_load", base_snapshot)),
        lambda: load_files(
            dataset.feed,
            queue(filter_file_by_name(dataset["feed_files"], file_name)),
            warehouse,
        ),
    )
    return union_all([during_load_df, build_report("after_load", warehouse.snapshot())])
