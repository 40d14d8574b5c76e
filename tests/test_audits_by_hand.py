"""Test the file audits against hand-computed results for a small feed with synthetic data quality issues."""

from __future__ import annotations

from datetime import date

import pytest

from adtally.model import COUNTERS
from adtally.plans import audits
from tests.builders import (
    SECONDS_PER_DAY,
    MAY_1,
    make_fact,
    make_feed_tables,
    row,
    write_dataset,
)
from tests.support import assert_same_rows

# The correction arrives later but sorts first by name.
ORIGINAL = "b_2016-05-01.csv"
CORRECTION = "a_2016-05-01_v2.csv"
EMPTY = "c_2016-05-02.csv"
MAY_3_NOON = MAY_1 + 2 * SECONDS_PER_DAY + SECONDS_PER_DAY // 2


def make_delivery_row(
    campaign_id: int,
    order_id: int,
    creative_id: int | str,
    impressions: int,
    date_text: str = "2016-05-01",
    **overrides,
):
    """Build a delivery row in which all counters except impressions default to 0."""
    return row(
        campaign_id,
        order_id,
        creative_id,
        impressions,
        date_text,
        **dict.fromkeys(COUNTERS[1:], "0") | overrides,
    )


def make_counters(impressions: int, clicks: int = 0) -> tuple:
    return impressions, clicks, 0, 0, 0, 0


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write the test dataset. Feed rows are numbered 1 to 11 in the order listed."""
    files = {
        ORIGINAL: [
            make_delivery_row(9, 9, 9, 999, "2016-05-09", ext_advertiser_id="01"),
            make_delivery_row(1, 1, 1, 0),
            make_delivery_row(1, 1, 1, 30, "5/1/2016"),
            make_delivery_row(1, 1, "001", 20),
            make_delivery_row(1, 1, 1, 30),
            make_delivery_row(1, 1, 2, 5),
            make_delivery_row(1, 2, 3, 0, click_count="1"),
        ],
        CORRECTION: [
            make_delivery_row(1, 1, 7, 1, "soon"),
            make_delivery_row(2, 1, 1, 35),
            make_delivery_row(1, 1, 2, 5),
            make_delivery_row(1, 1, 4, -2, "2016-05-03 12:00:00"),
        ],
        EMPTY: [],
    }
    stored_facts = [
        (11, MAY_1, 30),
        (12, MAY_1, 4),
        (15, MAY_1, 0),
        (15, MAY_1 + SECONDS_PER_DAY, 8),
        (99, MAY_1, 1),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("feed"),
        **make_feed_tables(files),
        dim_creative=[
            {"creative_id": 10 + ext_id, "ext_creative_id": ext_id, "order_id": 1}
            for ext_id in (1, 2, 5)
        ],
        creative_daily=[make_fact("creative", *values) for values in stored_facts],
    )


EXPECTED = {
    "rollup_three_levels": [
        (ORIGINAL, "campaign", 1, MAY_1, 6, *make_counters(85, 1)),
        (ORIGINAL, "order", 1, MAY_1, 5, *make_counters(85)),
        (ORIGINAL, "order", 2, MAY_1, 1, *make_counters(0, 1)),
        (ORIGINAL, "creative", 1, MAY_1, 4, *make_counters(30)),
        (ORIGINAL, "creative", 2, MAY_1, 1, *make_counters(5)),
        (ORIGINAL, "creative", 3, MAY_1, 1, *make_counters(0, 1)),
        (CORRECTION, "campaign", 1, MAY_1, 1, *make_counters(5)),
        (CORRECTION, "campaign", 1, MAY_3_NOON, 1, *make_counters(-2)),
        (CORRECTION, "campaign", 2, MAY_1, 1, *make_counters(35)),
        (CORRECTION, "order", 1, MAY_1, 2, *make_counters(40)),
        (CORRECTION, "order", 1, MAY_3_NOON, 1, *make_counters(-2)),
        (CORRECTION, "creative", 1, MAY_1, 1, *make_counters(35)),
        (CORRECTION, "creative", 2, MAY_1, 1, *make_counters(5)),
        (CORRECTION, "creative", 4, MAY_3_NOON, 1, *make_counters(-2)),
    ],
    "file_control_totals": [
        (ORIGINAL, "campaign", 1, 6, 1, *make_counters(85, 1)),
        (ORIGINAL, "order", 1, 5, 1, *make_counters(85)),
        (ORIGINAL, "order", 2, 1, 1, *make_counters(0, 1)),
        (ORIGINAL, "creative", 1, 4, 1, *make_counters(80)),
        (ORIGINAL, "creative", 2, 1, 1, *make_counters(5)),
        (ORIGINAL, "creative", 3, 1, 1, *make_counters(0, 1)),
        (CORRECTION, "campaign", 1, 2, 2, *make_counters(3)),
        (CORRECTION, "campaign", 2, 1, 1, *make_counters(35)),
        (CORRECTION, "order", 1, 3, 2, *make_counters(38)),
        (CORRECTION, "creative", 1, 1, 1, *make_counters(35)),
        (CORRECTION, "creative", 2, 1, 1, *make_counters(5)),
        (CORRECTION, "creative", 4, 1, 1, *make_counters(-2)),
    ],
    "check_entity_counts": [
        (ORIGINAL, 6, 1, 2, 3, True),
        (CORRECTION, 4, 2, 1, 4, False),
        (EMPTY, 0, 0, 0, 0, False),
    ],
    "audit_counters": [
        (7, ORIGINAL, 1, 3, MAY_1, False, True, False),
        (11, CORRECTION, 1, 4, MAY_3_NOON, True, True, True),
    ],
    "audit_file_dates": [
        (ORIGINAL, "2016-05-01", MAY_1, 0, 1, date(2016, 5, 1), date(2016, 5, 1), 0),
        (CORRECTION, "2016-05-01", None, 1, 2, date(2016, 5, 1), date(2016, 5, 3), 1),
        (EMPTY, "2016-05-02", None, 0, 0, None, None, 0),
    ],
    "month_coverage": [
        (date(2016, 5, 1), 2, 8, 2, 2, 1, 1),
        (date(2016, 5, 2), 1, 0, 0, 0, None, None),
        (date(2016, 5, 3), 0, 1, 1, 1, -1, -1),
        *((date(2016, 5, day), 0, 0, 0, 0, None, None) for day in range(4, 32)),
    ],
    "overwritten_creative_rows": [
        (2, ORIGINAL, 1, 1, MAY_1, 5, "ZERO", *make_counters(0)),
        (3, ORIGINAL, 1, 1, MAY_1, 5, "COPY", *make_counters(30)),
        (4, ORIGINAL, 1, 1, MAY_1, 5, "CONFLICT", *make_counters(20)),
    ],
    "stale_creative_facts": [(ORIGINAL, 15, 5, MAY_1, *make_counters(0))],
    "diff_corrected_files": [
        (CORRECTION, 1, MAY_1, ORIGINAL, "CHANGED", *make_counters(5)),
        (CORRECTION, 3, MAY_1, ORIGINAL, "REMOVED", *make_counters(0, -1)),
        (CORRECTION, 4, MAY_3_NOON, ORIGINAL, "ADDED", *make_counters(-2)),
    ],
    "deduplicated_campaign_days": [
        (1, date(2016, 5, 1), 2, 1, *make_counters(5, 1)),
        (1, date(2016, 5, 3), 1, 0, *make_counters(-2)),
        (2, date(2016, 5, 1), 1, 4, *make_counters(35)),
    ],
    "reconcile_feed_with_store": [
        (2, MAY_1, "DIFFERENT", ORIGINAL, *make_counters(1)),
        (3, MAY_1, "FEED_ONLY", ORIGINAL, *make_counters(0, 1)),
        (5, MAY_1, "STORE_ONLY", None, *make_counters(0)),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_audit_returns_expected_rows(spark, data_dir, job):
    assert_same_rows(getattr(audits, job)(spark, data_dir), EXPECTED[job])
