"""Load queued delivery files into a warehouse."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from adtally.model import COUNTER_SCHEMA, STORED_SCHEMAS, Feed, LoadStatus, Tables
from adtally.operators.screening import ENTITY_COUNT_COLUMNS
from adtally.plans.batch import Audit, Batch, BaseTables
from adtally.plans.staging import QueuedFile, StagedData, stage
from adtally.plans.verdicts import validate_or_resume_batch
from adtally.scratch import SaveFn, scratch_space
from adtally.session import run_concurrently, create_small_df
from adtally.sources.warehouse import (
    CODEC,
    Append,
    Snapshot,
    TablesWithFallback,
    Warehouse,
)

logger = logging.getLogger(__name__)

REPORT_TABLE = "load_report"

# Columns that uniquely identify a file version.
_VERSION_COLUMNS = ("src_file", "arrived_at", "n_bytes")
_VERSION_SCHEMA = "src_file string, arrived_at timestamp_ltz, n_bytes bigint"

# The counter columns hold the file's net change to the totals over all campaign facts.
REPORT_SCHEMA = (
    f"run_id string, load_no bigint, {_VERSION_SCHEMA}, status string, rows_read bigint, rows_kept bigint, "
    f"n_campaigns bigint, n_orders bigint, n_creatives bigint, stored_impressions bigint, {COUNTER_SCHEMA}"
)
OUTCOME_COLUMNS = (
    "src_file",
    "status",
    "rows_read",
    "rows_kept",
    *ENTITY_COUNT_COLUMNS,
    "stored_impressions",
)

_AUDIT_METADATA_KEY = "audit"


def load_files(
    feed: Feed,
    files: Sequence[QueuedFile],
    warehouse: Warehouse,
    *,
    initial: Tables | None = None,
    run_id: str | None = None,
    afresh: bool = False,
) -> DataFrame:
    """Load the files in a single ``Loader`` run and return its load report rows."""
    with Loader(feed, warehouse, initial=initial) as loader:
        return loader.run(files, run_id, afresh=afresh)


def find_unreported_files(files: DataFrame, report: DataFrame) -> DataFrame:
    """Return the files with no matching version in the load report."""
    join_condition = expr(
        " AND ".join(f"file.{name} <=> report.{name}" for name in _VERSION_COLUMNS)
    )
    return files.alias("file").join(report.alias("report"), join_condition, "left_anti")


class Loader:
    """Loads files from one feed into one warehouse. Use it as a context manager.

    Any of the six tables missing from the warehouse is taken from ``initial``, or starts empty.
    Files that are retried immediately reuse their staged data instead of being parsed again.
    """

    def __init__(
        self, feed: Feed, warehouse: Warehouse, *, initial: Tables | None = None
    ):
        self._feed, self._warehouse = feed, warehouse
        self._initial = initial or _create_empty_tables(warehouse.spark)
        self._staging: StagedData | None = None
        self._staging_space = ExitStack()

    def __enter__(self) -> Loader:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._drop_staging()

    def run(
        self,
        files: Sequence[QueuedFile],
        run_id: str | None = None,
        *,
        afresh: bool = False,
    ) -> DataFrame:
        """Load the files in order, each atomically, and return this run's load report rows.

        The tables and the report are committed together, one batch of files at a time. Reusing a ``run_id``
        resumes that run: file versions it already reported are skipped, and validation results and completed
        writes are reused. Setting ``afresh`` does a full refresh, ignoring and replacing the warehouse's six tables.
        """
        snapshot = self._warehouse.snapshot()
        n_processed = 0
        if run_id and REPORT_TABLE in snapshot:
            files, n_processed = self._remaining(
                files, snapshot[REPORT_TABLE].filter(col("run_id") == run_id)
            )
        if afresh and not n_processed:
            snapshot = snapshot.without(STORED_SCHEMAS)
        resumable = bool(run_id)
        run_id = run_id or uuid.uuid4().hex
        while files or not snapshot.keys() >= {REPORT_TABLE, *STORED_SCHEMAS}:
            snapshot, batch_size = self._load_batch(
                files,
                snapshot,
                run_id,
                first_load_no=n_processed + 1,
                resumable=resumable,
            )
            files = files[batch_size:]
            n_processed = n_processed + batch_size
        return snapshot[REPORT_TABLE].filter(col("run_id") == run_id)

    def _remaining(
        self, files: Sequence[QueuedFile], report: DataFrame
    ) -> tuple[list[QueuedFile], int]:
        """Return the queued files missing from a run's report, and the report's row count, without collecting it."""
        spark = self._warehouse.spark
        queued_rows = [
            {"place": index, **dict(zip(_VERSION_COLUMNS, file.version))}
            for index, file in enumerate(files)
        ]
        unreported = find_unreported_files(
            create_small_df(spark, queued_rows, f"place int, {_VERSION_SCHEMA}"), report
        ).select("place")
        index_rows, n_reported = run_concurrently(
            spark, unreported.collect, report.count
        )
        return [files[index] for (index,) in sorted(index_rows)], n_reported

    def _load_batch(
        self,
        files: Sequence[QueuedFile],
        base_snapshot: Snapshot,
        run_id: str,
        first_load_no: int,
        resumable: bool,
    ) -> tuple[Snapshot, int]:
        """Validate and commit the next batch. Return the new snapshot and the number of files in the batch."""
        spark = self._warehouse.spark
        tables = TablesWithFallback(self._initial, base_snapshot)
        with scratch_space(spark, CODEC) as save:
            base_tables = BaseTables(tables, save, _get_last_audit(base_snapshot))
            staged, _ = run_concurrently(
                spark, lambda: self._stage(files), base_tables.prefetch
            )
            batch = (
                validate_or_resume_batch(staged, base_tables, save, base_snapshot)
                if resumable
                else Batch(staged, base_tables, save)
            )
            report_rows = [
                {
                    "run_id": run_id,
                    "load_no": load_no,
                    **dict(zip(_VERSION_COLUMNS, file.version)),
                    **outcome,
                }
                for load_no, (file, outcome) in enumerate(
                    zip(files, batch.outcomes()), first_load_no
                )
            ]

            changes = tables.completed(batch.changes(), STORED_SCHEMAS)
            changes[REPORT_TABLE] = Append(
                create_small_df(spark, report_rows, REPORT_SCHEMA).coalesce(1)
            )
            content_hash = hashlib.sha256(
                repr((batch.files, report_rows)).encode()
            ).hexdigest()[:32]
            audit = batch.audit_after()
            metadata = (
                {
                    _AUDIT_METADATA_KEY: {
                        "version": base_snapshot.version + 1,
                        "impressions": audit.impressions,
                    }
                }
                if audit
                else {}
            )
            snapshot = self._warehouse.commit(
                base_snapshot, changes, key=content_hash, notes=metadata
            )

        for row in report_rows:
            log_level = (
                logging.INFO if row["status"] == LoadStatus.OK else logging.WARNING
            )
            logger.log(log_level, "%s: %s", row["src_file"], row["status"])
        return snapshot, len(batch.files)

    def _stage(self, files: Sequence[QueuedFile]) -> StagedData:
        if reused := self._staging and self._staging.reused_for(files):
            return reused
        self._drop_staging()
        save = self._staging_space.enter_context(
            scratch_space(self._warehouse.spark, CODEC)
        )
        self._staging = stage(self._feed, files, save)
        return self._staging

    def _drop_staging(self) -> None:
        self._staging = None
        self._staging_space.close()


def dry_run_load(
    feed: Feed, files: Sequence[QueuedFile], save: SaveFn, initial: Tables | None = None
) -> Iterator[Batch]:
    """Simulate a load without committing anything and yield its batches. Always yields at least one."""
    spark = feed.rows.sparkSession
    base_tables = BaseTables(
        TablesWithFallback(initial or _create_empty_tables(spark)), save
    )
    while True:
        staged, _ = run_concurrently(
            spark, lambda: stage(feed, files, save), base_tables.prefetch
        )
        batch = Batch(staged, base_tables, save)
        yield batch
        files = files[len(batch.files) :]
        if not files:
            return
        tables = {name: save(df) for name, df in batch.tables_after().items()}
        base_tables = BaseTables(TablesWithFallback(tables), save, batch.audit_after())


def _create_empty_tables(spark: SparkSession) -> Tables:
    return {
        name: create_small_df(spark, [], schema)
        for name, schema in STORED_SCHEMAS.items()
    }


def _get_last_audit(snapshot: Snapshot) -> Audit | None:
    """Return the last load's audit, or None if there is a later commit or the snapshot lacks any stored table."""
    audit_metadata = snapshot.notes.get(_AUDIT_METADATA_KEY)
    is_valid = (
        audit_metadata
        and audit_metadata["version"] == snapshot.version
        and snapshot.keys() >= STORED_SCHEMAS.keys()
    )
    return Audit(audit_metadata["impressions"]) if is_valid else None
