"""Build a ledger of the conditional changes that a batch of files could make to campaign totals.

A file is accepted only if the tables balance after loading it, so the outcome depends on which earlier
files were accepted. Validating files sequentially would aggregate all history once per file. Instead the
data is read once into a *ledger* at campaign grain, which ``operators.settlement`` uses to validate them all.

A file is identified by its *turn*, its 1-based position in the batch. Turn 0 represents the stored tables
and is always accepted. A set of turns is encoded as a ``bigint`` bitmask. A ledger entry records that
``turn`` changes one campaign's ``MEASURE_COLUMNS``, subject to three conditions:

``source``
    The turn that wrote the facts. A later turn can remove them only if the source turn was accepted.
``unless``
    The turns that would have removed them earlier, by clearing their date or overwriting them. The
    entry applies only if none of these was accepted.
``claims`` and ``rivals``, for the order and for the creative
    A new entity keeps the parent from the first accepted file that contains it. When files conflict, its
    facts get one entry per parent, and a turn referencing this parent (``claims``) must precede all turns
    referencing another (``rivals``). Both masks are empty when the parent is unambiguous.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lag, lead, lit, nullif, struct

from adtally.model import (
    CAMPAIGN,
    COUNTERS,
    CREATIVE,
    LEVELS,
    ORDER,
    HierarchyLevel,
    Tables,
)
from adtally.operators.hierarchy import get_stored_parents
from adtally.operators.levels import is_level_in
from adtally.session import union_all

STORED_TURN = 0
MAX_TURN = 62
TURN_BIT = "shiftleft(1L, turn)"

# Per level, the number of facts that resolve to a campaign and the sums of their six counters.
MEASURE_COLUMNS = [
    f"{level.name}_{metric}" for level in LEVELS for metric in ("n_facts", *COUNTERS)
]

_PARENT_MASK_COLUMNS = [
    f"{level.name}_{suffix}"
    for level in (ORDER, CREATIVE)
    for suffix in ("claims", "rivals")
]


def to_bitmask(turns: Iterable[int]) -> int:
    return sum(1 << turn for turn in set(turns))


def get_latest_per_turn(versions: DataFrame, entity_key: str) -> DataFrame:
    """Deduplicate each file's versions of a fact, keeping the highest ``src_row``. All stored facts are retained.

    The result is partitioned by ``entity_key``, so windows and joins on it need no further shuffle.
    """
    next_turn = lead("turn").over(
        Window.partitionBy(entity_key, "log_date").orderBy("turn", "src_row")
    )
    flagged = versions.repartition(entity_key).withColumn(
        "overwritten", next_turn.eqNullSafe(col("turn"))
    )
    return flagged.filter(f"turn = {STORED_TURN} OR NOT overwritten").drop(
        "overwritten"
    )


def build_ledger(
    staged: DataFrame, parents: DataFrame, tables: Tables, cleared: Mapping[int, int]
) -> DataFrame:
    """Build ledger entries for the staged facts and the stored facts they could replace.

    ``parents`` comes from ``screening.get_parent_references``, and ``cleared`` maps each turn to the date it clears.
    The fact tables in ``tables`` should be filtered to the days affected by the batch.
    """

    def build_level_entries(level: HierarchyLevel) -> DataFrame:
        removal_mask = (
            _clearing_turns_mask(cleared)
            if level.additive
            else _writing_turns_mask(level)
        )
        later_turns = F.expr("shiftleft(-2L, turn)")
        facts = _union_fact_versions(staged, tables, level).withColumn(
            "taken_by", removal_mask.bitwiseAND(later_turns)
        )
        return _to_level_measures(facts, level).withColumnRenamed("turn", "source")

    # Resolve creatives to campaigns first, so their facts need no separate join to orders.
    orders = _get_candidate_parents(parents, tables, ORDER)
    creatives = _get_candidate_parents(parents, tables, CREATIVE).join(
        orders, ORDER.ext_id
    )
    child_entries = [
        build_level_entries(CREATIVE).join(creatives, CREATIVE.ext_id),
        build_level_entries(ORDER).join(orders, ORDER.ext_id),
    ]
    grouped = _sum_measures(
        [*child_entries, build_level_entries(CAMPAIGN)],
        CAMPAIGN.ext_id,
        "source",
        "taken_by",
        *_PARENT_MASK_COLUMNS,
    )
    # Each group of facts gets one entry for the turn that adds it and a negated entry per turn that could remove it.
    affected_turns = f"filter(sequence(source, {max(cleared, default=STORED_TURN)}), t -> t = source OR getbit(taken_by, t) = 1)"
    return grouped.selectExpr(
        "*", f"explode(if(taken_by = 0, array(source), {affected_turns})) AS turn"
    ).selectExpr(
        CAMPAIGN.ext_id,
        "turn",
        "source",
        f"taken_by & ({TURN_BIT} - 1) AS unless",
        *(f"coalesce({mask}, 0) AS {mask}" for mask in _PARENT_MASK_COLUMNS),
        *(
            f"coalesce({measure}, 0) * if(turn = source, 1, -1) AS {measure}"
            for measure in MEASURE_COLUMNS
        ),
    )


def opening_entries(tables: Tables) -> DataFrame:
    """Aggregate all stored history, level by level, into one turn 0 entry per campaign.

    Campaign facts without a dimension row are recorded under a null campaign, which never balances.
    """
    totals = _sum_measures(
        [_to_level_measures(tables[CREATIVE.facts], CREATIVE)], CREATIVE.id
    )
    for level in (CREATIVE, ORDER):
        child_totals = totals.join(
            tables[level.dimension].select(level.id, level.parent_id), level.id
        )
        totals = _sum_measures(
            [
                child_totals,
                _to_level_measures(tables[level.parent.facts], level.parent),
            ],
            level.parent_id,
        )

    has_dimension_row = f"{CAMPAIGN.ext_id} IS NOT NULL"
    measure_exprs = {
        m: m if m.startswith(CAMPAIGN.name) else f"if({has_dimension_row}, {m}, 0)"
        for m in MEASURE_COLUMNS
    }
    campaigns = totals.join(tables[CAMPAIGN.dimension], CAMPAIGN.id, "left")
    return campaigns.filter(
        f"{has_dimension_row} OR {CAMPAIGN.name}_n_facts > 0"
    ).selectExpr(
        CAMPAIGN.ext_id,
        f"{STORED_TURN} AS turn",
        f"{STORED_TURN} AS source",
        *(f"0L AS {mask}" for mask in ("unless", *_PARENT_MASK_COLUMNS)),
        *(
            f"coalesce({expr}, 0) AS {measure}"
            for measure, expr in measure_exprs.items()
        ),
    )


def with_history(ledger: DataFrame, opening_balances: DataFrame) -> DataFrame:
    """Replace the turn 0 entries, which cover only the affected days, with those for all stored history."""
    return ledger.filter(col("turn") != STORED_TURN).unionByName(opening_balances)


def filter_active_entries(ledger: DataFrame, accepted: Iterable[int]) -> DataFrame:
    """Return the entries whose conditions hold if exactly these turns are accepted, including those of rejected turns."""
    accepted_mask = f"{to_bitmask([STORED_TURN, *accepted])}L"
    conditions = [
        f"(source = turn OR getbit({accepted_mask}, source) = 1)",
        f"(unless & {accepted_mask}) = 0",
    ]
    for level in (ORDER, CREATIVE):
        entity_turns = f"(({accepted_mask} | shiftleft(1L, source)) & ({level.name}_claims | {level.name}_rivals))"
        first_turn_bit = f"{entity_turns} & -{entity_turns}"
        conditions.append(f"({first_turn_bit} & {level.name}_rivals) = 0")
    return ledger.filter(" AND ".join(conditions))


def _union_fact_versions(
    staged: DataFrame, tables: Tables, level: HierarchyLevel
) -> DataFrame:
    """Union a level's incoming and stored facts, keyed by external id."""
    stored = (
        tables[level.facts]
        .join(
            tables[level.dimension].select(level.id, level.ext_id),
            level.id,
            "inner" if level.parent else "left",
        )
        .selectExpr(level.ext_id, "log_date", f"{STORED_TURN} AS turn", *COUNTERS)
    )
    incoming = staged.filter(is_level_in(level)).withColumnRenamed(
        "ext_id", level.ext_id
    )
    versions = union_all([stored, incoming.select(*stored.columns, "src_row")])
    return (
        versions
        if level.additive
        else _drop_unchanged_versions(
            get_latest_per_turn(versions, level.ext_id), level
        )
    )


def _drop_unchanged_versions(versions: DataFrame, level: HierarchyLevel) -> DataFrame:
    """Drop a fact's first incoming version if it equals the stored one: accepted or not, it changes no total."""
    window = Window.partitionBy(level.ext_id, "log_date").orderBy("turn", "src_row")
    counters = struct(*COUNTERS)
    follows_stored = (
        lag("turn").over(window).eqNullSafe(STORED_TURN)
        & lag("turn", 2).over(window).isNull()
    )
    is_unchanged = (
        (col("turn") != STORED_TURN)
        & follows_stored
        & counters.eqNullSafe(lag(counters).over(window))
    )
    return (
        versions.withColumn("resent", is_unchanged).filter("NOT resent").drop("resent")
    )


def _clearing_turns_mask(cleared: Mapping[int, int]) -> Column:
    """Return a bitmask of the turns that clear a fact's date."""
    masks = {
        date: to_bitmask(turn for turn in cleared if cleared[turn] == date)
        for date in set(cleared.values())
    }
    cases = " ".join(
        f"WHEN {date}L THEN {mask}L" for date, mask in sorted(masks.items())
    )
    return F.expr(f"CASE log_date {cases} ELSE 0L END" if cases else "0L")


def _writing_turns_mask(level: HierarchyLevel) -> Column:
    """Return a bitmask of the turns that write a fact's key. The window holds at most one row per turn."""
    return F.expr(f"bit_or({TURN_BIT})").over(
        Window.partitionBy(level.ext_id, "log_date")
    )


def _get_candidate_parents(
    parents: DataFrame, tables: Tables, level: HierarchyLevel
) -> DataFrame:
    """Return each stored entity's parent and, for a new entity, the parent in its first row of each file."""
    claims_col = f"{level.name}_claims"
    rivals_col = f"{level.name}_rivals"
    new_entity_parents = (
        parents.filter(is_level_in(level))
        .join(
            tables[level.dimension].selectExpr(f"{level.ext_id} AS ext_id"),
            "ext_id",
            "left_anti",
        )
        .withColumn("holders", bit_or("turns").over(Window.partitionBy("ext_id")))
        .withColumn(claims_col, nullif("turns", "holders"))
        .selectExpr(
            "ext_id",
            "parent_ext_id",
            claims_col,
            f"holders - {claims_col} AS {rivals_col}",
        )
    )
    candidates = union_all(
        [
            get_stored_parents(tables, level).filter("parent_ext_id IS NOT NULL"),
            new_entity_parents,
        ]
    )
    return candidates.withColumnsRenamed(
        {"ext_id": level.ext_id, "parent_ext_id": level.parent_ext_id}
    )


def _to_level_measures(facts: DataFrame, level: HierarchyLevel) -> DataFrame:
    prefixed = facts.withColumnsRenamed(
        {counter: f"{level.name}_{counter}" for counter in COUNTERS}
    )
    return prefixed.withColumn(f"{level.name}_n_facts", lit(1))


def _sum_measures(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Union the DataFrames and sum, by key, every measure column present in any of them."""
    rows = union_all(dfs)
    return rows.groupBy(*keys).agg(
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in rows.columns
            if name in MEASURE_COLUMNS
        )
    )
