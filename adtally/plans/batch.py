"""Validate staged files against the stored tables and compute the resulting changes.

Loading a file registers its new entities, deletes all campaign and order facts for the date of its
first allow-listed row, adds its rows to the campaign and order facts, and upserts them into the
creative facts. A file is accepted atomically, and only if its header, values and entity counts are
valid and the tables balance afterwards. A batch gives exactly the same result as loading its files
sequentially, but the number of passes over the data does not depend on the number of files.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from adtally.model import (
    COUNTERS,
    LEVELS,
    STORED_SCHEMAS,
    HierarchyLevel,
    LoadStatus,
    Tables,
)
from adtally.operators.dimensions import (
    build_new_dimension_rows,
    new_entities,
    filter_new_entities,
    with_surrogate_ids,
)
from adtally.operators.facts import (
    upsert_add_facts,
    delete_facts_at_dates,
    upsert_replace_facts,
)
from adtally.operators.hierarchy import find_dangling_ids_above_max
from adtally.operators.ledger import (
    STORED_TURN,
    build_ledger,
    get_latest_per_turn,
    opening_entries,
    with_history,
)
from adtally.operators.levels import is_level_in
from adtally.operators.positions import get_first_positions
from adtally.operators.settlement import (
    BalanceResult,
    find_unbalanced_campaigns,
    check_balance,
    check_balance_incremental,
)
from adtally.plans.staging import StagedFile, StagedData
from adtally.scratch import SaveFn
from adtally.session import create_small_df
from adtally.sources.warehouse import Append, Change, ReplaceDays, TablesWithFallback

_NO_CHANGE = dict.fromkeys(COUNTERS, 0)


@dataclass(frozen=True)
class Audit:
    """Record that a load left the tables balanced, with no references to ids that are yet to be assigned.

    The next load can rely on it to skip a full table scan. ``impressions`` is the sum over all campaign facts.
    """

    impressions: int


class BaseTables:
    """The stored tables that a batch is applied to. Values that require a full scan are computed lazily."""

    def __init__(
        self, tables: TablesWithFallback, save_fn: SaveFn, audit: Audit | None = None
    ):
        self.tables = tables
        self.audit = audit
        self._save = save_fn

    @cached_property
    def dangling(self) -> dict[str, int]:
        return {} if self.audit else find_dangling_ids_above_max(self.tables)

    @cached_property
    def opening(self) -> DataFrame:
        return self._save(opening_entries(self.tables))

    def fact_counts(self) -> DataFrame:
        """Return ``opening`` with zeroed counters. For balanced tables, it only matters which levels have facts."""
        zero_counters = dict.fromkeys(COUNTERS, lit(0))
        dimensions = {level.dimension: self.tables[level.dimension] for level in LEVELS}
        facts = {
            level.facts: self.tables[level.facts].withColumns(zero_counters)
            for level in LEVELS
        }
        return opening_entries(dimensions | facts)

    def prefetch(self) -> DataFrame | None:
        """Eagerly compute the values a batch is certain to need, so that the work can overlap with staging."""
        return None if self.audit or self.dangling else self.opening

    def on_days(self, days: Collection[int]) -> Tables:
        """Return the full dimension tables and the fact tables filtered to ``days``."""
        dimensions = {level.dimension: self.tables[level.dimension] for level in LEVELS}
        return dimensions | {
            level.facts: self.tables.on_days(level.facts, days) for level in LEVELS
        }

    def changed_by(self, changes: dict[str, Change]) -> dict[str, DataFrame]:
        tables = {name: self.tables[name] for name in STORED_SCHEMAS}
        return tables | {
            name: change.applied_to(tables[name]) for name, change in changes.items()
        }


class Batch:
    """As many staged files as can be validated together, listed in ``files``. Validation runs on construction.

    Nothing is committed here, and intermediate tables are materialized with ``save_fn``. Passing the
    ``balance_result`` of an earlier batch with the same files and tables skips the balance check.
    """

    def __init__(
        self,
        staged_data: StagedData,
        base_tables: BaseTables,
        save_fn: SaveFn,
        balance_result: BalanceResult | None = None,
    ):
        self._staging = staged_data
        self._history = base_tables
        self._save = save_fn
        self.files, self._assessed_against = (
            self._up_to_inheritance()
            if base_tables.dangling
            else (staged_data.files, base_tables)
        )

        candidates = _get_candidate_files(self.files)
        self._cleared = {file.turn: file.cleared_date for file in candidates}
        self.settlement = balance_result or self._settle()
        self._changes = self.settlement.changes
        self._accepted = [
            file for file in candidates if file.turn in self.settlement.accepted
        ]

    def outcomes(self) -> list[dict[str, Any]]:
        """Return each file's status, counts, net change to the campaign facts and resulting stored impressions."""
        results = []
        for file in self.files:
            status = (
                LoadStatus.OK
                if file in self._accepted
                else file.fault or LoadStatus.SUM_MISMATCH
            )
            delta = self._changes[file.turn] if status is LoadStatus.OK else _NO_CHANGE
            stored_impressions = self._impressions_after(
                [other for other in self._accepted if other.turn <= file.turn]
            )
            results.append(
                {
                    "src_file": file.name,
                    "status": status.value,
                    **file.counts,
                    "stored_impressions": stored_impressions,
                    **delta,
                }
            )
        return results

    def faults(self) -> DataFrame:
        """Return the campaigns that each file rejected by the balance check would have left unbalanced."""
        rejected_files = {
            file.turn: file.name
            for file in _get_candidate_files(self.files)
            if file not in self._accepted
        }
        unbalanced_df = find_unbalanced_campaigns(
            self._whole_ledger(), [file.turn for file in self._accepted], rejected_files
        )
        file_records = [
            {"turn": turn, "src_file": name} for turn, name in rejected_files.items()
        ]
        return (
            create_small_df(
                unbalanced_df.sparkSession, file_records, "turn int, src_file string"
            )
            .join(unbalanced_df, "turn")
            .drop("turn")
        )

    def changes(self, levels: Sequence[HierarchyLevel] = LEVELS) -> dict[str, Change]:
        """Return the accepted files' changes to the tables of the top ``levels``. Only affected days are read."""
        if not self._accepted:
            return {}
        new_entities_df = self._new_entities(self._accepted, levels)
        days = _get_distinct_days(self._accepted)
        affected_tables = self._history.on_days(days)
        fact_changes = {
            level.facts: ReplaceDays(
                self._merged(level, affected_tables, new_entities_df),
                days,
                by_date=True,
            )
            for level in levels
        }
        return self._registrations(new_entities_df, levels) | fact_changes

    def tables_after(
        self, levels: Sequence[HierarchyLevel] = LEVELS
    ) -> dict[str, DataFrame]:
        """Return the tables of the top ``levels`` with ``changes`` applied, without writing them."""
        tables = self._history.changed_by(self.changes(levels))
        return {
            name: tables[name]
            for level in levels
            for name in (level.dimension, level.facts)
        }

    def audit_after(self) -> Audit | None:
        """Return the audit that the next batch can rely on, if any. Every accepted file leaves the tables balanced."""
        is_consistent = (
            self._history.audit or self._accepted
        ) and not self._history.dangling
        return Audit(self._impressions_after(self._accepted)) if is_consistent else None

    @cached_property
    def _ledger(self) -> DataFrame:
        candidates = _get_candidate_files(self.files)
        affected_tables = self._assessed_against.on_days(_get_distinct_days(candidates))
        facts_df = self._staging.facts_of(candidates)
        parents_df = self._staging.parents_of(candidates)
        ledger_df = build_ledger(facts_df, parents_df, affected_tables, self._cleared)
        return self._save(ledger_df) if candidates else ledger_df.limit(0)

    def _settle(self) -> BalanceResult:
        ledger_df = self._ledger
        base_tables = self._history
        if base_tables.audit:
            return check_balance_incremental(
                ledger_df,
                self._cleared,
                lambda: with_history(ledger_df, base_tables.fact_counts()),
            )
        return check_balance(self._whole_ledger(), self._cleared)

    def _whole_ledger(self) -> DataFrame:
        return with_history(self._ledger, self._assessed_against.opening)

    def _impressions_after(self, files: Sequence[StagedFile]) -> int:
        audit = self._history.audit
        initial_impressions = (
            audit.impressions
            if audit
            else self._changes.get(STORED_TURN, _NO_CHANGE)["impression_count"]
        )
        return initial_impressions + sum(
            self._changes[file.turn]["impression_count"] for file in files
        )

    def _new_entities(
        self, files: Sequence[StagedFile], levels: Sequence[HierarchyLevel] = LEVELS
    ) -> DataFrame:
        """Return the new entities in ``files``. Names are read only from the rows where a new entity first occurs."""
        tables = self._history.tables
        first_positions_df = get_first_positions(
            self._staging.facts_of(files).filter(is_level_in(*levels))
        )
        first_rows_df = self._staging.kept_rows_at(
            filter_new_entities(first_positions_df, tables, levels), self._save
        )
        return self._save(new_entities(first_rows_df, tables, levels, file="turn"))

    def _registrations(
        self, new_entities_df: DataFrame, levels: Sequence[HierarchyLevel] = LEVELS
    ) -> dict[str, Change]:
        advertisers_df = self._staging.feed.advertisers
        tables = self._history.tables
        return {
            level.dimension: Append(
                build_new_dimension_rows(level, new_entities_df, advertisers_df, tables)
            )
            for level in levels
        }

    def _merged(
        self, level: HierarchyLevel, tables: Tables, new_keys_df: DataFrame
    ) -> DataFrame:
        stored_df = tables[level.facts]
        staged_df = self._staging.facts_of(self._accepted).filter(is_level_in(level))
        incoming_df = with_surrogate_ids(
            staged_df if level.additive else get_latest_per_turn(staged_df, "ext_id"),
            tables,
            new_keys_df,
            level,
        )
        if level.additive:
            last_delete_turn_by_date = {
                file.cleared_date: file.turn for file in self._accepted
            }
            is_superseded = " OR ".join(
                f"(log_date = {date} AND turn < {turn})"
                for date, turn in last_delete_turn_by_date.items()
            )
            incoming_df = incoming_df.filter(f"NOT ({is_superseded})")
            merged_df = upsert_add_facts(
                delete_facts_at_dates(stored_df, last_delete_turn_by_date),
                incoming_df,
                level,
                by_date=True,
            )
        else:
            merged_df = upsert_replace_facts(
                stored_df, incoming_df, level, version=col("turn"), by_date=True
            )
        return merged_df.select(*stored_df.columns)

    def _up_to_inheritance(self) -> tuple[Sequence[StagedFile], BaseTables]:
        """Select the batch's files and the tables to validate them against when stored rows reference unassigned ids.

        A new entity that is assigned such an id inherits those orphaned rows, so the balance depends on the
        exact ids assigned. The batch ends before the first file that could reach a dangling id, as earlier
        files are unaffected. If that file is the first candidate, it is instead the batch's only candidate
        and is validated against tables in which its entities are already registered.
        """
        files = self._staging.files
        base_tables = self._history
        candidates = _get_candidate_files(files)
        conflict_predicates = [
            f"(level = '{level_name}' AND entity_id >= {min_id})"
            for level_name, min_id in base_tables.dangling.items()
        ]
        conflict_turn = (
            self._new_entities(candidates)
            .filter(" OR ".join(conflict_predicates))
            .agg(F.min("turn"))
            .first()[0]
        )
        if conflict_turn is None:
            return files, base_tables
        if conflict_turn > candidates[0].turn:
            return [file for file in files if file.turn < conflict_turn], base_tables
        updated_tables = base_tables.changed_by(
            self._registrations(self._new_entities(candidates[:1]))
        )
        return [file for file in files if file.turn <= conflict_turn], BaseTables(
            TablesWithFallback(updated_tables), self._save
        )


def _get_candidate_files(files: Sequence[StagedFile]) -> list[StagedFile]:
    return [file for file in files if not file.fault]


def _get_distinct_days(files: Sequence[StagedFile]) -> set[int]:
    return {day for file in files for day in file.days}
