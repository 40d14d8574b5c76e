"""A directory of Parquet tables with atomic multi-table commits.

Data files are immutable and always written to new folders. A commit then publishes a small marker file listing
the folders of every table. Readers use the latest marker, so they never see a partial commit, and a failed writer
leaves only unreferenced folders behind.

    <root>/_commits/00000003.json
    <root>/<table>/00000003-<commit key>/<attempt>/[day=<number>/]part-*.parquet

Tables with a ``log_date`` column are partitioned by day. A single writer is assumed; a concurrent writer fails
when its version number has already been committed.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import ChainMap
from collections.abc import Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adtally.functions.days import day_number, on_days
from adtally.model import Tables
from adtally.session import run_concurrently, create_small_df
from adtally.sources.filesystem import RAW_LOCAL_FS_OPTIONS, Folder, escape_glob

# Snappy, Spark's default codec, compresses id and counter columns poorly.
CODEC = "zstd"


@dataclass(frozen=True)
class _Write:
    """Base class for table writes. Set ``by_date`` to skip the shuffle if the rows are already partitioned by date."""

    rows: DataFrame
    by_date: bool = field(default=False, kw_only=True)

    def arranged(self) -> DataFrame:
        return self.rows if self.by_date else _rebalance_by_day(self.rows)


@dataclass(frozen=True)
class Replace(_Write):
    """Overwrite the entire table with these rows."""

    def applied_to(self, table_df: DataFrame) -> DataFrame:
        return self.rows

    def keeps(self, folder: str) -> bool:
        return False


@dataclass(frozen=True)
class Append(_Write):
    """Append these rows to the table."""

    def applied_to(self, table_df: DataFrame) -> DataFrame:
        return table_df.unionByName(self.rows)

    def keeps(self, folder: str) -> bool:
        return True


@dataclass(frozen=True)
class ReplaceDays(_Write):
    """Overwrite the given day partitions with these rows. Other partitions are not rewritten."""

    days: Collection[int]

    def applied_to(self, table_df: DataFrame) -> DataFrame:
        return table_df.filter(~on_days(self.days)).unionByName(self.rows)

    def keeps(self, folder: str) -> bool:
        return _parse_partition_day(folder) not in self.days


Change = Replace | Append | ReplaceDays


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """The tables as of one commit, keyed by name and isolated from later commits. Version 0 is empty."""

    root: Folder
    version: int = 0
    schemas: Mapping[str, dict] = field(default_factory=dict)
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def on_days(self, table: str, days: Collection[int]) -> DataFrame:
        """Read the given day partitions of a table. Other partitions are pruned before file listing."""
        return self._read(
            table,
            [
                folder
                for folder in self.folders[table]
                if _parse_partition_day(folder) in days
            ],
        )

    def without(self, tables: Collection[str]) -> Snapshot:
        return replace(
            self,
            folders={
                table: paths
                for table, paths in self.folders.items()
                if table not in tables
            },
        )

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._read(table, self.folders[table])
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in self.folders

    def __iter__(self) -> Iterator[str]:
        return iter(self.folders)

    def __len__(self) -> int:
        return len(self.folders)

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        spark = self.root.spark
        schema = StructType.fromJson(self.schemas[table])
        paths = [escape_glob(f"{self.root.path}/{folder}") for folder in folders]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], schema)
        )


class TablesWithFallback(ChainMap):
    """A job's input tables: those in the target snapshot, falling back to ``initial`` for any that are missing."""

    def __init__(self, initial: Tables, snapshot: Snapshot | None = None):
        self._own = {} if snapshot is None else snapshot
        super().__init__(self._own, initial)

    def on_days(self, table: str, days: Collection[int]) -> DataFrame:
        return (
            self._own.on_days(table, days)
            if table in self._own
            else self[table].filter(on_days(days))
        )

    def completed(
        self, changes: Mapping[str, Change], extra_tables: Iterable[str] = ()
    ) -> dict[str, Change]:
        """Return the changes to commit, with a full write for each changed or extra table missing from the target."""
        return {**changes} | {
            table: (
                _to_full_replace(self[table], changes[table])
                if table in changes
                else Replace(self[table])
            )
            for table in (*extra_tables, *changes)
            if table not in self._own
        }


class Warehouse:
    """Versioned tables stored under ``root``, which may be any path that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Versions are contiguous, so binary search avoids a directory listing."""
        upper_bound = 1
        while self.root.exists(_commit_marker_path(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda v: not self.root.exists(_commit_marker_path(v)),
        )
        return Snapshot(
            self.root,
            version,
            **(
                json.loads(self.root.read(_commit_marker_path(version)))
                if version
                else {}
            ),
        )

    def commit(
        self,
        base_snapshot: Snapshot,
        changes: Mapping[str, Change],
        key: str | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> Snapshot:
        """Write changes computed from ``base_snapshot`` and publish them as the next version.

        ``key`` is an idempotency key identifying their content: retrying an interrupted commit with the same key
        reuses the tables already written. ``notes`` are small metadata values committed with the data.
        """
        version = base_snapshot.version + 1
        commit_folder = f"{version:08d}-{key or uuid.uuid4().hex}"
        writes = [
            partial(self.write_rows, table, commit_folder, change.arranged())
            for table, change in changes.items()
        ]
        schemas = dict(base_snapshot.schemas)
        folders = dict(base_snapshot.folders)
        for (table, change), new_folders in zip(
            changes.items(), run_concurrently(self.spark, *writes)
        ):
            schemas[table] = change.rows.schema.jsonValue()
            folders[table] = [
                *filter(change.keeps, folders.get(table, [])),
                *new_folders,
            ]
        manifest = {
            "schemas": schemas,
            "folders": folders,
            "notes": {**base_snapshot.notes, **(notes or {})},
        }
        self.root.publish(_commit_marker_path(version), json.dumps(manifest).encode())
        return Snapshot(self.root, version, **manifest)

    def store(self, tables: Tables) -> Snapshot:
        """Overwrite the given tables in a new commit."""
        return self.commit(
            self.snapshot(), {name: Replace(df) for name, df in tables.items()}
        )

    def write_rows(self, table: str, commit_folder: str, df: DataFrame) -> list[str]:
        """Write one table's rows and return the output folders, reusing an earlier successful attempt if any."""
        is_partitioned = "log_date" in df.columns
        attempts = (
            f"{table}/{commit_folder}/{attempt}"
            for attempt in self.root.names(f"{table}/{commit_folder}")
        )
        path = next(
            (
                attempt
                for attempt in attempts
                if self.root.exists(f"{attempt}/_SUCCESS")
            ),
            None,
        )
        if path is None:
            path = f"{table}/{commit_folder}/{uuid.uuid4().hex}"
            writer = (
                df.withColumn("day", day_number()).write.partitionBy("day")
                if is_partitioned
                else df.write
            )
            writer.options(**RAW_LOCAL_FS_OPTIONS).parquet(
                f"{self.root.path}/{path}", compression=CODEC
            )
        return (
            [
                f"{path}/{name}"
                for name in self.root.names(path)
                if name.startswith("day=")
            ]
            if is_partitioned
            else [path]
        )


def _to_full_replace(table_df: DataFrame, change: Change) -> Replace:
    return Replace(
        change.applied_to(_rebalance_by_day(table_df) if change.by_date else table_df),
        by_date=change.by_date,
    )


def _rebalance_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by day so that large days are split across tasks and small days produce a single file."""
    if "log_date" not in df.columns:
        return df
    return df.withColumn("_day", day_number()).hint("rebalance", "_day").drop("_day")


def _commit_marker_path(version: int) -> str:
    return f"_commits/{version:08d}.json"


def _parse_partition_day(folder: str) -> int:
    return int(folder.rpartition("day=")[2])
