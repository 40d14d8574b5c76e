"""Determine from a ledger which files a sequential load would accept, using fixed-point iteration.

Each iteration evaluates all turns at once against a guess of the accepted set, and its result is the next guess.
A turn's outcome depends only on earlier turns, so every iteration finalizes at least one more, and a fixed point
is exact. The initial guess is empty, which evaluates every file in isolation. A single file therefore takes one
iteration and independent files take two; each step in a chain of dependent files adds about one.
The ledger is partitioned by campaign once, after which an iteration shuffles one row per turn and task.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count_if,
    explode,
    getbit,
    lit,
    when,
)

from adtally.functions.counters import map_counters
from adtally.model import CAMPAIGN, COUNTERS, CREATIVE, LEVELS, ORDER, HierarchyLevel
from adtally.operators.ledger import (
    MAX_TURN,
    MEASURE_COLUMNS,
    STORED_TURN,
    TURN_BIT,
    filter_active_entries,
    to_bitmask,
)

# SQL templates for the delta, previous value and new value of a measure ``m`` in ``_compute_running_totals``.
_CHANGE = "{m}"
_BEFORE = "before_{m}"
_AFTER = "(before_{m} + {m})"


@dataclass(frozen=True)
class BalanceResult:
    """The accepted turns, and each turn's change to each counter's total over all campaign facts."""

    accepted: frozenset[int]
    changes: Mapping[int, Mapping[str, int]]


def check_balance(
    ledger: DataFrame, candidates: Collection[int], guess: frozenset[int] = frozenset()
) -> BalanceResult:
    """Run the balance check for the candidate turns on a full ledger (see ``with_history``)."""
    checks = {
        "keeps_balance": bool_and(~_sums_differ(_CHANGE) & ~_presence_differs(_AFTER)),
        "n_more_off": count_if(_is_unbalanced(_AFTER))
        - count_if(_is_unbalanced(_BEFORE)),
    }
    return _build_balance_result(
        *_iterate_to_fixed_point(ledger, candidates, checks, guess)
    )


def check_balance_incremental(
    ledger: DataFrame,
    candidates: Collection[int],
    get_full_ledger: Callable[[], DataFrame],
) -> BalanceResult:
    """Run the balance check without reading history if possible, assuming the stored tables balance.

    The totals then stay balanced if and only if a turn changes all three levels equally. However, such a turn may
    leave a campaign with a level that has no facts on the affected days. Only history shows whether that level is
    missing entirely, so only then is ``get_full_ledger`` called to build the full ledger (see ``with_history``).
    """
    checks = {
        "keeps_balance": bool_and(~_sums_differ(_CHANGE)),
        "n_more_off": lit(0),
        "all_present": bool_and(
            F.expr(" AND ".join(_is_present_sql(_AFTER, level) for level in LEVELS))
        ),
    }
    accepted, turn_stats = (
        _iterate_to_fixed_point(ledger, candidates, checks, frozenset())
        if candidates
        else (frozenset(), {})
    )
    if all(turn_stats[turn].all_present for turn in accepted):
        return _build_balance_result(accepted, turn_stats)
    return check_balance(
        get_full_ledger(),
        candidates,
        guess=frozenset(turn for turn in accepted if turn_stats[turn].all_present),
    )


def find_unbalanced_campaigns(
    ledger: DataFrame, accepted: Collection[int], rejected: Collection[int]
) -> DataFrame:
    """Find the campaigns that each rejected ``turn`` would leave unbalanced, with each level's impressions.

    For turns before the first accepted file, this includes stored imbalances that the turn does not affect.
    Requires a full ledger (see ``with_history``).
    """
    early_rejected = [
        turn for turn in rejected if turn < min(accepted, default=MAX_TURN + 1)
    ]
    unrelated_turns = F.filter(
        lit(early_rejected).cast("array<int>"),
        lambda turn: getbit("touched_by", turn) == 0,
    )
    impressions = (
        F.expr(
            f"if({_is_present_sql(_AFTER, level)}, {_measure_sql(_AFTER, level, 'impression_count')}, NULL)"
        )
        for level in LEVELS
    )
    return (
        _compute_running_totals(ledger.repartition(CAMPAIGN.ext_id), accepted)
        .withColumn(
            "touched_by",
            F.expr(f"bit_or({TURN_BIT})").over(Window.partitionBy(CAMPAIGN.ext_id)),
        )
        .filter(col(CAMPAIGN.ext_id).isNotNull() & _is_unbalanced(_AFTER))
        .select(
            explode(
                when(col("turn") == STORED_TURN, unrelated_turns).otherwise(
                    array("turn")
                )
            ).alias("turn"),
            CAMPAIGN.ext_id,
            *(
                expr.alias(f"{level.name}_impressions")
                for level, expr in zip(LEVELS, impressions)
            ),
        )
        .filter(col("turn").isin(sorted(rejected)))
    )


def _iterate_to_fixed_point(
    ledger: DataFrame,
    candidates: Collection[int],
    checks: Mapping[str, Column],
    guess: frozenset[int],
) -> tuple[frozenset[int], dict[int, Row]]:
    aggregates = [
        *(check.alias(name) for name, check in checks.items()),
        *map_counters(f"sum({CAMPAIGN.name}_{{c}})"),
    ]
    by_campaign = ledger.repartition(CAMPAIGN.ext_id)
    if len(candidates) > 1:
        by_campaign.persist()
    try:
        while True:
            turn_stats = {
                row.turn: row
                for row in _compute_running_totals(by_campaign, guess)
                .groupBy("turn")
                .agg(*aggregates)
                .collect()
            }
            accepted = _select_accepted_turns(turn_stats, candidates)
            # No other turn depends on whether the last one is accepted.
            if accepted ^ guess <= {max(candidates, default=STORED_TURN)}:
                return accepted, turn_stats
            guess = accepted
    finally:
        by_campaign.unpersist()


def _select_accepted_turns(
    turn_stats: Mapping[int, Row], candidates: Collection[int]
) -> frozenset[int]:
    """Select the turns to accept: the first must fix every stored imbalance, and later ones must add none.

    Evaluating later files on their own delta keeps one wrong guess from rejecting all subsequent files.
    """
    n_unbalanced = (
        turn_stats[STORED_TURN].n_more_off if STORED_TURN in turn_stats else 0
    )
    accepted = set()
    for turn in sorted(candidates):
        if (
            (n_unbalanced + turn_stats[turn].n_more_off == 0)
            if n_unbalanced
            else turn_stats[turn].keeps_balance
        ):
            accepted.add(turn)
            n_unbalanced = 0
    return frozenset(accepted)


def _build_balance_result(
    accepted: frozenset[int], turn_stats: Mapping[int, Row]
) -> BalanceResult:
    return BalanceResult(
        accepted,
        {
            turn: {name: row[name] for name in COUNTERS}
            for turn, row in turn_stats.items()
        },
    )


def _compute_running_totals(ledger: DataFrame, accepted: Collection[int]) -> DataFrame:
    """Compute each measure's delta and preceding running total (``before_``) per campaign and turn."""
    preceding_window = f"(PARTITION BY {CAMPAIGN.ext_id} ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        filter_active_entries(ledger, accepted)
        .withColumn(
            "weight", F.expr(f"getbit({to_bitmask([STORED_TURN, *accepted])}L, turn)")
        )
        .groupBy(CAMPAIGN.ext_id, "turn", "weight")
        .agg(*(F.expr(f"sum({measure}) AS {measure}") for measure in MEASURE_COLUMNS))
        .selectExpr(
            "*",
            *(
                f"coalesce(sum(weight * {m}) OVER {preceding_window}, 0) AS before_{m}"
                for m in MEASURE_COLUMNS
            ),
        )
    )


def _is_unbalanced(template: str) -> Column:
    return _sums_differ(template) | _presence_differs(template)


def _sums_differ(template: str) -> Column:
    return F.expr(
        " OR ".join(
            f"{_measure_sql(template, CAMPAIGN, counter)} != {_measure_sql(template, level, counter)}"
            for level in (ORDER, CREATIVE)
            for counter in COUNTERS
        )
    )


def _presence_differs(template: str) -> Column:
    has_campaign, has_order, has_creative = (
        _is_present_sql(template, level) for level in LEVELS
    )
    return F.expr(f"{has_campaign} != {has_order} OR {has_campaign} != {has_creative}")


def _is_present_sql(template: str, level: HierarchyLevel) -> str:
    return f"({_measure_sql(template, level, 'n_facts')} > 0)"


def _measure_sql(template: str, level: HierarchyLevel, metric: str) -> str:
    return template.format(m=f"{level.name}_{metric}")
