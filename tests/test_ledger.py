"""Test the ledger's opening entries against hand-computed results."""

from __future__ import annotations

from adtally.model import CAMPAIGN, COUNTERS, CREATIVE, LEVELS, ORDER, STORED_SCHEMAS
from adtally.operators.ledger import opening_entries
from adtally.session import create_small_df
from tests.support import assert_same_rows


def test_child_facts_roll_up_only_to_campaigns_with_dimension_rows(spark):
    # Campaign 2 has facts but no dimension row, and campaign 3 has neither. Order 9 and creative 9 have no dimension row.
    parent_ids_by_level = {
        ORDER: {1: 1, 2: 1, 3: 2, 4: 3},
        CREATIVE: {1: 1, 2: 2, 3: 3, 4: 4, 5: 9},
    }
    fact_ids_by_level = {
        CAMPAIGN: [1, 2],
        ORDER: [1, 1, 3, 4, 9],
        CREATIVE: [1, 1, 2, 3, 4, 5, 9],
    }
    rows_by_table = {
        CAMPAIGN.dimension: [
            {CAMPAIGN.id: 1, CAMPAIGN.ext_id: 100},
            {CAMPAIGN.id: 4, CAMPAIGN.ext_id: 400},
        ]
    }
    for level, parent_ids in parent_ids_by_level.items():
        rows_by_table[level.dimension] = [
            {level.id: entity_id, level.parent_id: parent_id}
            for entity_id, parent_id in parent_ids.items()
        ]
    for level, entity_ids in fact_ids_by_level.items():
        counters = dict.fromkeys(COUNTERS, 10)
        rows_by_table[level.facts] = [
            {level.id: entity_id, "log_date": log_date, **counters}
            for log_date, entity_id in enumerate(entity_ids)
        ]

    opening_df = opening_entries(
        {
            name: create_small_df(spark, rows_by_table[name], schema)
            for name, schema in STORED_SCHEMAS.items()
        }
    )

    measure_columns = [
        f"{level.name}_{measure}"
        for measure in ("n_facts", "impression_count")
        for level in LEVELS
    ]
    expected = [(100, 1, 2, 3, 10, 20, 30), (None, 1, 0, 0, 10, 0, 0)]
    assert_same_rows(opening_df.select(CAMPAIGN.ext_id, *measure_columns), expected)
