"""The load phase that is independent of the stored tables: type conversion, aggregation and file validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import starmap

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit, unix_micros

from adtally.functions.csv_text import has_required_headers
from adtally.model import ADDITIVE_LEVELS, CREATIVE, Feed, LoadStatus
from adtally.operators.allow_list import filter_listed
from adtally.operators.files import parse_records_by_header
from adtally.operators.ledger import MAX_TURN, to_bitmask
from adtally.operators.levels import is_level_in
from adtally.operators.normalize import cast_id_columns
from adtally.operators.positions import filter_by_positions, build_position_masks
from adtally.operators.screening import (
    ENTITY_COUNT_COLUMNS,
    stage_creative_versions,
    find_parent_conflicts,
    get_parent_references,
    compute_entity_stats,
    compute_row_stats,
    stage_entities,
    stage_facts,
    stage_rows,
)
from adtally.scratch import SaveFn
from adtally.session import run_concurrently, create_small_df

# All versions of a creative go to one task. If any creative exceeds this row count, pre-aggregate to avoid skew.
HOT_CREATIVE_ROWS = 100_000


@dataclass(frozen=True)
class QueuedFile:
    """One version of a file queued for loading. ``arrived_at`` is in microseconds."""

    name: str
    arrived_at: int
    n_bytes: int | None
    header_ok: bool

    @property
    def version(self) -> tuple[str, int, int | None]:
        return self.name, self.arrived_at, self.n_bytes


@dataclass(frozen=True)
class StagedFile:
    """Validation results for a file. If ``fault`` is unset, the balance check determines its load status."""

    name: str
    turn: int
    fault: LoadStatus | None
    counts: Mapping[str, int] = field(default_factory=dict)
    cleared_date: int | None = None
    days: Sequence[int] = ()
    fingerprint: int = 0


@dataclass(frozen=True)
class StagedData:
    """Staged files in load order, their ``facts`` at all three levels, and the ``parents`` they reference.

    Facts are keyed by ``turn``, the file's 1-based position in the load order. A file may contain several
    versions of a creative fact; the one with the highest ``src_row`` takes precedence.
    """

    feed: Feed
    files: Sequence[StagedFile]
    facts: DataFrame
    parents: DataFrame

    def facts_of(self, files: Iterable[StagedFile]) -> DataFrame:
        return self.facts.filter(
            f"getbit({to_bitmask(file.turn for file in files)}L, turn) = 1"
        )

    def parents_of(self, files: Iterable[StagedFile]) -> DataFrame:
        turns = expr(f"turns & {to_bitmask(file.turn for file in files)}L")
        return self.parents.withColumn("turns", turns).filter("turns != 0")

    def kept_rows_at(self, positions: DataFrame, save: SaveFn) -> DataFrame:
        """Re-read the allow-listed rows of valid files at each ``turn`` and ``src_row`` to get their ids and names."""
        turns = {file.name: file.turn for file in self.files if not file.fault}
        masks = save(
            build_position_masks(
                positions.join(
                    _build_turn_lookup(positions.sparkSession, turns), "turn"
                )
            )
        )
        selected_turns = {
            name: turns[name]
            for (name,) in masks.select("src_file").distinct().collect()
        }
        if raw := self.feed.raw:
            rows = parse_records_by_header(
                replace(raw, lines=filter_by_positions(raw.lines, masks))
            )
        else:
            rows = filter_by_positions(self.feed.rows, masks)
        # The explode stops Spark from pushing down the advertiser filter, which would re-parse every CSV record.
        rows = _join_turns(rows, selected_turns).withColumn(
            "ext_advertiser_id", explode(array("ext_advertiser_id"))
        )
        return cast_id_columns(filter_listed(rows, self.feed.advertisers))

    def reused_for(self, queued_files: Sequence[QueuedFile]) -> StagedData | None:
        """Return this data restricted to the queued files, or ``None`` if any is missing or out of order."""
        names = [file.name for file in queued_files[:MAX_TURN]]
        files = [file for file in self.files if file.name in names]
        return (
            replace(self, files=files)
            if [file.name for file in files] == names
            else None
        )


def queue(files: DataFrame, *, by_arrival: bool = False) -> list[QueuedFile]:
    """Sort the selected files into load order: by name, or by arrival time and then name."""
    file_rows = files.select(
        *_version_columns(files), has_required_headers(col("header_names"))
    ).collect()
    return sorted(
        starmap(QueuedFile, file_rows),
        key=lambda file: (file.arrived_at if by_arrival else 0, file.name),
    )


def collect_file_versions(files: DataFrame) -> set[tuple]:
    """Return the ``QueuedFile.version`` of each selected file."""
    return set(map(tuple, files.select(*_version_columns(files)).collect()))


def stage(feed: Feed, queued_files: Sequence[QueuedFile], save: SaveFn) -> StagedData:
    """Stage the first ``MAX_TURN`` queued files, the maximum that one ledger can track."""
    queued_files = queued_files[:MAX_TURN]
    turns = {
        file.name: turn for turn, file in enumerate(queued_files, 1) if file.header_ok
    }
    spark = feed.rows.sparkSession
    rows = save(stage_rows(_join_turns(feed.rows, turns), feed.advertisers, feed.dates))
    additive_facts, entities = run_concurrently(
        spark,
        lambda: save(stage_facts(rows, ADDITIVE_LEVELS), partition_by="level"),
        lambda: save(stage_entities(rows)),
    )
    row_stats, entity_stats, parent_conflicts, creative_facts = run_concurrently(
        spark,
        lambda: _collect_by_turn(compute_row_stats(additive_facts)),
        lambda: _collect_by_turn(
            compute_entity_stats(
                additive_facts.unionByName(stage_creative_versions(rows)), entities
            )
        ),
        lambda: save(find_parent_conflicts(entities)),
        lambda: _stage_creative_facts(rows, entities, save),
    )
    files = [
        _build_staged_file(file, turn, row_stats.get(turn), entity_stats.get(turn))
        for turn, file in enumerate(queued_files, 1)
    ]
    facts = additive_facts.unionByName(creative_facts).filter("n_kept > 0")
    return StagedData(
        feed, files, facts, get_parent_references(facts, entities, parent_conflicts)
    )


def _stage_creative_facts(
    rows: DataFrame, entities: DataFrame, save: SaveFn
) -> DataFrame:
    max_creative_rows = (
        entities.filter(is_level_in(CREATIVE)).agg(F.max("n_rows")).first()[0] or 0
    )
    if max_creative_rows > HOT_CREATIVE_ROWS:
        return save(stage_facts(rows, [CREATIVE]), partition_by="level")
    return stage_creative_versions(rows)


def _version_columns(files: DataFrame) -> list[Column]:
    n_bytes = col("n_bytes") if "n_bytes" in files.columns else lit(None)
    return [col("src_file"), unix_micros("arrived_at"), n_bytes]


def _build_staged_file(
    file: QueuedFile, turn: int, row_stats: Row | None, entity_stats: Row | None
) -> StagedFile:
    if not file.header_ok:
        return StagedFile(file.name, turn, LoadStatus.BAD_HEADER)
    counts = {
        name: row_stats[name] if row_stats else 0 for name in ("rows_read", "rows_kept")
    }
    if not entity_stats:
        return StagedFile(
            file.name,
            turn,
            LoadStatus.ENTITY_COUNT,
            counts | dict.fromkeys(ENTITY_COUNT_COLUMNS, 0),
        )
    if not entity_stats.values_ok:
        return StagedFile(file.name, turn, LoadStatus.BAD_VALUE, counts)
    counts |= {name: entity_stats[name] for name in ENTITY_COUNT_COLUMNS}
    fault = None if entity_stats.counts_ok else LoadStatus.ENTITY_COUNT
    return StagedFile(
        file.name,
        turn,
        fault,
        counts,
        row_stats.cleared_date,
        sorted(row_stats.days),
        entity_stats.fingerprint,
    )


def _join_turns(rows: DataFrame, turns: Mapping[str, int]) -> DataFrame:
    """Return the rows of up to ``MAX_TURN`` files with their ``turn``. The filter lets the scan skip other files."""
    return rows.filter(col("src_file").isin(list(turns))).join(
        _build_turn_lookup(rows.sparkSession, turns), "src_file"
    )


def _build_turn_lookup(spark: SparkSession, turns: Mapping[str, int]) -> DataFrame:
    lookup_rows = [{"src_file": name, "turn": turn} for name, turn in turns.items()]
    return broadcast(create_small_df(spark, lookup_rows, "src_file string, turn int"))


def _collect_by_turn(stats_df: DataFrame) -> dict[int, Row]:
    return {row.turn: row for row in stats_df.collect()}
