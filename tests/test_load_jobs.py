"""Test the load jobs against the brute-force reference implementation on the smallest sample dataset."""

from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from adtally.model import STORED_SCHEMAS
from adtally.operators.files import filter_file_by_name
from adtally.operators.levels import union_facts_with_ext_ids
from adtally.plans import drills, loads, reconciliation
from adtally.plans.loader import REPORT_TABLE, load_files
from adtally.plans.staging import queue
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Warehouse
from tests.brute_force import (
    NEW_YORK,
    ReferenceWarehouse,
    ReferenceFeed,
    parse_zoned_date,
    read_table,
    read_sorted_uploads,
)
from tests.builders import SECONDS_PER_DAY
from tests.support import assert_same_rows, sample_dir

SAMPLE_DIR = sample_dir("sf0.001")


@pytest.fixture(scope="module")
def folder() -> ReferenceFeed:
    return ReferenceFeed.read(SAMPLE_DIR)


@pytest.fixture
def after_may(folder) -> tuple[ReferenceWarehouse, list[tuple]]:
    reference = ReferenceWarehouse(SAMPLE_DIR)
    return reference, [reference.load(folder, name) for name in folder.may()]


@pytest.fixture
def used_target(spark, odd_dir, tmp_path) -> str:
    Warehouse(spark, tmp_path).store(Dataset(spark, odd_dir).stored)
    return str(tmp_path)


def sum_counters(facts: list[tuple]) -> list[int]:
    return [sum(column) for column in zip(*(fact[4:] for fact in facts))]


def test_load_month(spark, after_may):
    assert_same_rows(loads.load_month(spark, SAMPLE_DIR), after_may[1])


def test_load_month_in_zone(spark, any_dir):
    reference = ReferenceWarehouse()
    latest_uploads = {
        upload["file_name"]: upload for upload in read_sorted_uploads(any_dir)
    }.values()
    lines = [line for upload in latest_uploads for line in upload["lines"]]
    feed = ReferenceFeed.parse(
        latest_uploads, lines, read_table(any_dir, "advertiser_list")
    )
    for name in feed.dated(r"2016-03-\d\d"):
        reference.load(feed, name, parse_zoned_date)

    entity_names = {
        (level, ext_id): name for level, ext_id, _, name, *_ in reference.entity_rows()
    }
    expected = [
        (
            level,
            ext_id,
            log_date,
            datetime.fromtimestamp(log_date, NEW_YORK).date(),
            entity_names[level, ext_id],
            *counters,
        )
        for level, _, log_date, ext_id, *counters in reference.fact_rows()
    ]
    assert_same_rows(loads.load_month_in_zone(spark, any_dir), expected)


def test_load_month_entities(spark, after_may):
    assert_same_rows(
        loads.load_month_entities(spark, SAMPLE_DIR), after_may[0].entity_rows()
    )


def test_explain_sum_rejections(spark, any_dir):
    reference = ReferenceWarehouse(any_dir)
    feed = ReferenceFeed.read(any_dir)
    for name in feed.may():
        reference.load(feed, name)

    assert_same_rows(loads.explain_sum_rejections(spark, any_dir), reference.faults)


def test_load_file_reports_status(spark, folder, tmp_path):
    reference = ReferenceWarehouse(SAMPLE_DIR)
    name, status, *_ = reference.load(folder, "delivery_2016-05-02.csv")

    assert_same_rows(
        loads.load_file(spark, SAMPLE_DIR, name, str(tmp_path)), reference.fact_rows()
    )
    assert_same_rows(
        Warehouse(spark, tmp_path)
        .snapshot()[REPORT_TABLE]
        .select("src_file", "status"),
        [(name, status)],
    )


def test_loading_missing_file_is_noop(spark):
    assert_same_rows(
        loads.load_file(spark, SAMPLE_DIR, "absent_2016-05-02.csv"),
        ReferenceWarehouse(SAMPLE_DIR).fact_rows(),
    )


def test_rerun_month(spark, folder, after_may):
    reference, first_outcomes = after_may
    rerun_outcomes = [reference.load(folder, name) for name in folder.may()]

    expected = [
        (first[0], first[1], rerun[1], first[-1], rerun[-1])
        for first, rerun in zip(first_outcomes, rerun_outcomes)
    ]
    assert_same_rows(loads.rerun_month(spark, SAMPLE_DIR), expected)


def test_month_campaign_totals(spark, any_dir):
    reference = ReferenceWarehouse()
    feed = ReferenceFeed.read(any_dir)
    facts_by_entity = defaultdict(list)
    for name in feed.may():
        reference.load(feed, name)
    for fact in reference.fact_rows():
        facts_by_entity[fact[0], fact[3]].append(fact)

    expected = [
        (
            ext_id,
            name,
            advertiser_id,
            advertiser_name,
            len({fact[2] // SECONDS_PER_DAY for fact in campaign_facts}),
            *sum_counters(campaign_facts),
        )
        for level, ext_id, _, name, _, advertiser_id, advertiser_name in reference.entity_rows()
        if level == "campaign" and (campaign_facts := facts_by_entity[level, ext_id])
    ]
    assert_same_rows(loads.month_campaign_totals(spark, any_dir), expected)


def test_backfill_overwrites_existing_target_data(spark, folder, used_target):
    reference = ReferenceWarehouse()
    facts_by_level_and_day = defaultdict(list)
    for name in folder.dated():
        reference.load(folder, name)
    for fact in reference.fact_rows():
        facts_by_level_and_day[
            fact[0], date(1970, 1, 1) + timedelta(fact[2] // SECONDS_PER_DAY)
        ].append(fact)

    expected = [
        (*key, len(facts), len({fact[1] for fact in facts}), *sum_counters(facts))
        for key, facts in facts_by_level_and_day.items()
    ]
    assert_same_rows(
        loads.backfill_dated_files(spark, SAMPLE_DIR, used_target), expected
    )


def test_reload_corrected_days(spark, folder, used_target):
    reference = ReferenceWarehouse()
    original_by_date = {}
    expected = []
    original_by_file = {
        name: original_by_date.setdefault(re.search(r"\d{4}-\d\d-\d\d", name)[0], name)
        for name in folder.by_arrival()
    }
    for name in original_by_date.values():
        reference.load(folder, name)
    for name, original in original_by_file.items():
        if name != original:
            totals_before, status = reference.totals(), reference.load(folder, name)[1]
            expected.append(
                (
                    name,
                    original,
                    status,
                    *(new - old for new, old in zip(reference.totals(), totals_before)),
                )
            )

    assert_same_rows(
        loads.reload_corrected_days(spark, SAMPLE_DIR, used_target), expected
    )


def test_retry_rejected_files(spark, folder):
    reference, pending, statuses_by_file = (
        ReferenceWarehouse(SAMPLE_DIR),
        folder.dated(),
        defaultdict(list),
    )
    while True:
        for name in pending:
            statuses_by_file[name].append(reference.load(folder, name)[1])
        attempted, pending = pending, [
            name for name in pending if statuses_by_file[name][-1] != "OK"
        ]
        if pending == attempted:
            break

    expected = [
        (
            name,
            statuses[0],
            statuses[-1],
            len(statuses) if statuses[-1] == "OK" else None,
        )
        for name, statuses in statuses_by_file.items()
    ]
    assert_same_rows(loads.retry_rejected_files(spark, SAMPLE_DIR), expected)


def test_resumed_load_matches_uninterrupted_load_and_writes_each_table_once(
    spark, after_may, tmp_path
):
    assert_same_rows(
        drills.resume_month_load(spark, SAMPLE_DIR, target=str(tmp_path)),
        after_may[0].fact_rows(),
    )

    assert Warehouse(spark, tmp_path).snapshot().version == 1
    assert [
        len(list(tmp_path.glob(f"{table}/*/*/_SUCCESS"))) for table in STORED_SCHEMAS
    ] == [1] * 6


def test_load_is_atomic_for_readers(spark):
    reads_df = drills.load_file_with_readers(spark, SAMPLE_DIR)

    during_df, after_df = (
        reads_df.filter(reads_df.reader == reader).drop("reader")
        for reader in ("during_load", "after_load")
    )
    assert_same_rows(
        during_df, reconciliation.check_cross_level_sums(spark, SAMPLE_DIR)
    )
    assert (
        {row.status for row in after_df.collect()}
        == {"OK"}
        != {row.status for row in during_df.collect()}
    )


def test_partial_writes_from_failed_load_are_not_visible_to_readers(spark, tmp_path):
    dataset = Dataset(spark, SAMPLE_DIR)
    warehouse = Warehouse(spark, tmp_path)
    initial_snapshot = warehouse.store(dataset.stored)
    files = queue(filter_file_by_name(dataset["feed_files"], "delivery_2016-05-02.csv"))

    with pytest.raises(drills.InjectedFailure):
        load_files(dataset.feed, files, drills.FailingWarehouse(spark, tmp_path))

    assert list(tmp_path.glob("campaign_daily/00000002-*/*/_SUCCESS"))
    for snapshot in (initial_snapshot, warehouse.snapshot()):
        assert_same_rows(
            union_facts_with_ext_ids(snapshot),
            ReferenceWarehouse(SAMPLE_DIR).fact_rows(),
        )
