"""Tests of report and reconciliation jobs on small datasets with hand-computed expected results."""

from __future__ import annotations

from datetime import date

import pytest

from adtally.plans import reconciliation, reporting
from tests.builders import SECONDS_PER_DAY, MAY_1, make_fact, write_dataset
from tests.support import assert_same_rows

NOON_OFFSET = SECONDS_PER_DAY // 2


def make_campaign(
    campaign_id: int, advertiser_id: int = 7, advertiser_name: str = "Acme"
) -> dict:
    ids = {
        "campaign_id": campaign_id,
        "ext_campaign_id": -campaign_id,
        "ext_advertiser_id": advertiser_id,
    }
    return {**ids, "name": "", "advertiser_name": advertiser_name}


def order(order_id: int, campaign_id: int) -> dict:
    return {
        "order_id": order_id,
        "ext_order_id": -order_id,
        "name": "",
        "campaign_id": campaign_id,
    }


def make_creative(creative_id: int, order_id: int) -> dict:
    ids = {
        "creative_id": creative_id,
        "ext_creative_id": -creative_id,
        "order_id": order_id,
    }
    return {**ids, "name": f"Spot {creative_id}", "preview_url": ""}


def may(day: int) -> int:
    return MAY_1 + (day - 1) * SECONDS_PER_DAY


def test_advertiser_month_report(spark, tmp_path):
    campaigns = [
        make_campaign(1, 7, "Old"),
        make_campaign(2, 7, "New"),
        make_campaign(3, 8, "Birch"),
    ]
    facts = [
        make_fact("campaign", 1, may(1), 100, 5, 0, 0, 0, 20),
        make_fact("campaign", 1, may(31) + NOON_OFFSET, 100, 5),
        make_fact("campaign", 1, 0, 0, 1),
        make_fact("campaign", 3, may(2), -100),
        make_fact("campaign", 99, may(2), 1000),
    ]

    result_df = reporting.advertiser_month_report(
        spark, write_dataset(tmp_path, dim_campaign=campaigns, campaign_daily=facts)
    )

    expected = [
        ("7", "2016-05", "New", 1, 200, 10, 0, 0, 0, 20, 0.05, 0.1),
        ("7", "1970-01", "New", 1, 0, 1, 0, 0, 0, 0, None, None),
        ("7", "ALL", "New", 1, 200, 11, 0, 0, 0, 20, 0.055, 0.1),
        ("8", "2016-05", "Birch", 1, -100, 0, 0, 0, 0, 0, None, None),
        ("8", "ALL", "Birch", 1, -100, 0, 0, 0, 0, 0, None, None),
        ("ALL", "2016-05", None, 2, 100, 10, 0, 0, 0, 20, 0.1, 0.2),
        ("ALL", "1970-01", None, 1, 0, 1, 0, 0, 0, 0, None, None),
        ("ALL", "ALL", None, 2, 100, 11, 0, 0, 0, 20, 0.11, 0.2),
    ]
    assert_same_rows(result_df, expected)


def test_funnel_flags_earliest_step_when_largest_drop_offs_tie(spark, tmp_path):
    facts = [
        make_fact("campaign", 1, 0, 60, 0, 50, 30, 10),
        make_fact("campaign", 1, may(1), 40, 0, 40, 20, 0, 20),
    ]
    facts.append(make_fact("campaign", 2, may(1), 0, 0, 4, 1))

    expected = [
        (1, 25, 90, 10, 0.9, 0.9, False),
        (1, 50, 50, 40, 0.5, 50 / 90, True),
        (1, 75, 10, 40, 0.1, 0.2, False),
        (1, 100, 20, -10, 0.2, 2.0, False),
        (2, 25, 4, -4, None, None, False),
        (2, 50, 1, 3, None, 0.25, True),
        (2, 75, 0, 1, None, 0.0, False),
        (2, 100, 0, 0, None, None, False),
    ]
    assert_same_rows(
        reporting.campaign_view_funnel(
            spark, write_dataset(tmp_path, campaign_daily=facts)
        ),
        expected,
    )


def test_top_creatives_break_ties_by_id_and_compute_share_of_campaign_total(
    spark, tmp_path
):
    views_by_creative = {1: 10, 2: 40, 3: 40, 4: 10, 6: 0, 7: 500}
    data_dir = write_dataset(
        tmp_path,
        dim_campaign=[make_campaign(1), make_campaign(2)],
        dim_order=[order(1, 1), order(2, 2), order(3, 99)],
        dim_creative=[
            *(make_creative(creative_id, 1) for creative_id in range(1, 6)),
            make_creative(6, 2),
            make_creative(7, 3),
        ],
        creative_daily=[
            make_fact("creative", creative_id, 0, 100, 0, 0, 0, 0, views)
            for creative_id, views in views_by_creative.items()
        ],
    )

    expected = [
        (1, 1, 2, "Spot 2", 100, 40, 0.4),
        (1, 2, 3, "Spot 3", 100, 40, 0.4),
        (1, 3, 1, "Spot 1", 100, 10, 0.1),
    ]
    expected.append((2, 1, 6, "Spot 6", 100, 0, None))
    assert_same_rows(reporting.top_creatives_per_campaign(spark, data_dir), expected)


def test_running_totals_use_calendar_day_windows(spark, tmp_path):
    impressions_by_date = {
        0: 5000,
        may(0): 1,
        may(6): 4,
        may(6) + NOON_OFFSET: 6,
        may(7): 100,
        may(14): -1000,
    }
    facts = [
        make_fact("campaign", 1, log_date, impressions)
        for log_date, impressions in impressions_by_date.items()
    ]

    expected = [
        (1, date(2016, 4, 30), 1, 1, 0, 1, 1),
        (1, date(2016, 5, 6), 10, 11, 0, 10, 11),
        (1, date(2016, 5, 7), 100, 110, 1, 110, 111),
        (1, date(2016, 5, 14), -1000, -1000, 110, -890, -889),
    ]
    assert_same_rows(
        reporting.campaign_running_totals(
            spark, write_dataset(tmp_path, campaign_daily=facts)
        ),
        expected,
    )


def test_exactly_three_times_or_a_third_of_baseline_is_not_an_anomaly(spark, tmp_path):
    impressions_by_campaign = {
        1: [30] * 7 + [90],
        2: [30] * 7 + [91],
        3: [30] * 7 + [10],
        4: [30] * 7 + [9],
        5: [30] * 6 + [1000],
        6: [30, 31] * 4 + [92],
        7: [0] * 7 + [1000],
        8: [30] * 7 + [None] * 7 + [1000, 1000, None, 1000],
    }
    facts = [
        make_fact("campaign", campaign_id, may(day), impressions)
        for campaign_id, daily_impressions in impressions_by_campaign.items()
        for day, impressions in enumerate(daily_impressions, 1)
        if impressions is not None
    ]

    result_df = reporting.campaign_delivery_anomalies(
        spark, write_dataset(tmp_path, campaign_daily=facts)
    )

    expected = [
        (2, date(2016, 5, 8), 91, 7, 30.0, "SPIKE"),
        (4, date(2016, 5, 8), 9, 7, 30.0, "DROP"),
        (6, date(2016, 5, 9), 92, 8, 30.5, "SPIKE"),
        (8, date(2016, 5, 15), 1000, 7, 30.0, "SPIKE"),
        (8, date(2016, 5, 16), 1000, 7, 30.0, "SPIKE"),
    ]
    assert_same_rows(result_df, expected)


def test_delivery_gaps_include_days_with_zero_net_impressions(spark, tmp_path):
    impressions_by_order = {
        1: {
            0: 9,
            may(1): 5,
            may(2): 5,
            may(2) + NOON_OFFSET: -5,
            may(5): 5,
            may(6): 5,
            may(8): 0,
        },
        2: {may(3): 1, may(4): 1},
        3: {may(3): 1},
        4: {may(2): 1},
        99: {may(1): 1, may(9): 1},
    }
    facts = [
        make_fact("order", order_id, *entry)
        for order_id, by_date in impressions_by_order.items()
        for entry in by_date.items()
    ]
    orders = [order(1, 1), order(2, 1), order(3, 1), order(4, 2)]

    result_df = reporting.order_delivery_gaps(
        spark, write_dataset(tmp_path, dim_order=orders, order_daily=facts)
    )

    assert_same_rows(result_df, [(1, date(2016, 5, 2), date(2016, 5, 4), 3, 1, 2)])


def test_wear_out_averages_rates_by_week_since_creative_launch(spark, tmp_path):
    excluded_rows = [(1, 0, 100, 1), (1, may(0), 0, 0), (2, may(0), 10, 11)]
    included_rows = [
        (1, may(1), 100, 10),
        (1, may(7), 300, 10),
        (1, may(8), 100, 1),
        (2, may(20), 10, 10),
    ]
    facts = [make_fact("creative", *values) for values in excluded_rows + included_rows]

    expected = [
        ("2016-05", 0, 2, 1.0, 410, 30, 0.525),
        ("2016-05", 1, 1, 0.5, 100, 1, 0.01),
    ]
    assert_same_rows(
        reporting.creative_wear_out(
            spark, write_dataset(tmp_path, creative_daily=facts)
        ),
        expected,
    )


@pytest.fixture(scope="module")
def books(tmp_path_factory) -> str:
    """Write the reconciliation dataset and return its directory.

    Campaign 1 reconciles only when summed over all dates, 2 has zero counters and no creative facts,
    3 differs across levels, and 9 has no dimension row.
    """
    campaigns = [
        (1, may(1), 2**33),
        (1, 0, -3),
        (2, may(1), 0),
        (3, may(1), 5, 1),
        (9, may(1), 7),
        (9, may(3), 1),
    ]
    orders = [
        (1, may(1), 2**33),
        (1, 0, -3),
        (2, may(1), 0),
        (3, may(1), 5, 2),
        (4, may(1), 7),
        (8, may(2), 4),
    ]
    creatives = [
        (1, may(1), 2**33),
        (2, may(2), -3),
        (3, may(1), 5, 1, 1),
        (4, may(1), 7),
        (5, may(1), 6),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("books"),
        dim_campaign=[
            make_campaign(1),
            make_campaign(2),
            make_campaign(3),
            make_campaign(4),
        ],
        dim_order=[order(1, 1), order(2, 2), order(3, 3), order(4, 9)],
        dim_creative=[
            make_creative(1, 1),
            make_creative(2, 1),
            make_creative(3, 3),
            make_creative(4, 4),
            make_creative(5, 8),
        ],
        campaign_daily=[make_fact("campaign", *values) for values in campaigns],
        order_daily=[make_fact("order", *values) for values in orders],
        creative_daily=[make_fact("creative", *values) for values in creatives],
    )


NET_IMPRESSIONS = 2**33 - 3
EXPECTED_RECONCILIATIONS = {
    "totals_from_campaigns": [
        (1, 2, NET_IMPRESSIONS, 0, 0, 0, 0, 0),
        (2, 1, 0, 0, 0, 0, 0, 0),
        (3, 1, 5, 1, 0, 0, 0, 0),
        (9, 2, 8, 0, 0, 0, 0, 0),
    ],
    "totals_from_orders": [
        (1, 1, 2, NET_IMPRESSIONS, 0, 0, 0, 0, 0),
        (2, 1, 1, 0, 0, 0, 0, 0, 0),
        (3, 1, 1, 5, 2, 0, 0, 0, 0),
    ],
    "totals_from_creatives": [
        (1, 1, 2, 2, NET_IMPRESSIONS, 0, 0, 0, 0, 0),
        (3, 1, 1, 1, 5, 1, 1, 0, 0, 0),
    ],
    "check_cross_level_sums": [
        (1, NET_IMPRESSIONS, NET_IMPRESSIONS, NET_IMPRESSIONS, "OK", 0),
        (2, 0, 0, None, "MISSING_LEVEL", 0),
        (3, 5, 5, 5, "DIFFERENT", 2),
        (9, 8, None, None, "MISSING_LEVEL", 0),
    ],
    "reconcile_campaign_days": [
        (1, 0, "MISSING_LEVEL", -3, -3, None, True),
        (1, may(2), "MISSING_LEVEL", None, None, -3, True),
        (2, may(1), "MISSING_LEVEL", 0, 0, None, False),
        (3, may(1), "DIFFERENT", 5, 5, 5, False),
        (9, may(1), "MISSING_LEVEL", 7, None, None, False),
        (9, may(3), "MISSING_LEVEL", 1, None, None, False),
    ],
    "reconcile_orders": [
        (1, 0, 1, "ORDER_ONLY", -3, 0, 0, 0, 0, 0),
        (1, may(2), 1, "CREATIVES_ONLY", 3, 0, 0, 0, 0, 0),
        (2, may(1), 2, "ORDER_ONLY", 0, 0, 0, 0, 0, 0),
        (3, may(1), 3, "DIFFERENT", 0, 1, -1, 0, 0, 0),
    ],
    "audit_orphans": [
        ("campaign_daily", 9, 2, 8, may(1), may(3)),
        ("order_daily", 8, 1, 4, may(2), may(2)),
        ("dim_order", 9, 1, None, None, None),
        ("dim_creative", 8, 1, None, None, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED_RECONCILIATIONS)
def test_reconciliation(spark, books, job):
    assert_same_rows(
        getattr(reconciliation, job)(spark, books), EXPECTED_RECONCILIATIONS[job]
    )
