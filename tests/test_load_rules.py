"""Test which files a load accepts and what it stores, using handwritten cases and random interdependent files."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest

from adtally.model import DateStyle
from adtally.operators.files import filter_dated_files
from adtally.operators.ledger import MAX_TURN
from adtally.operators.levels import union_dimensions, union_facts_with_ext_ids
from adtally.plans import batch
from adtally.plans.loader import OUTCOME_COLUMNS, load_files, dry_run_load
from adtally.plans.staging import queue
from adtally.scratch import materialize
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Warehouse
from tests.brute_force import ReferenceWarehouse, ReferenceFeed
from tests.builders import (
    SECONDS_PER_DAY,
    MAY_1,
    make_fact,
    make_feed_tables,
    make_loaded_tables,
    row,
    make_interdependent_files,
    write_dataset,
)
from tests.support import assert_same_rows

BASE_ROWS = [
    row(10, 100, 1000, 100, campaign_name="Spring", creative_name='Spot "A"'),
    row(10, 100, 1001, 200, campaign_name="Spring renamed"),
    row(10, 101, 1002, 300, campaign_name="Spring renamed"),
    row(20, 200, 2000, 50, ext_advertiser_id="2"),
    row(90, 900, 9000, 0, ext_advertiser_id="9", impression_count="oops"),
]
DAY_2_ROWS = [{**record, "date_text": "2016-05-02"} for record in BASE_ROWS]


def override_row(rows: list[dict], index: int, **overrides: str) -> list[dict]:
    return [
        {**record, **overrides} if i == index else record
        for i, record in enumerate(rows)
    ]


def name_files_in_order(*files: list[dict]) -> dict[str, list[dict]]:
    return {f"{i}_2016-05-01.csv": rows for i, rows in enumerate(files)}


def get_dry_run_outcomes(spark, data_dir: str) -> list[dict]:
    dataset = Dataset(spark, data_dir)
    return [
        outcome
        for validated_batch in dry_run_load(
            dataset.feed, queue(filter_dated_files(dataset["feed_files"])), materialize
        )
        for outcome in validated_batch.outcomes()
    ]


def load_and_compare(
    spark, data_dir: str, target_dir, cuts: tuple[int, ...] = ()
) -> list[str]:
    """Load all dated files, assert that the results match the reference implementation, and return the file statuses.

    Each file index in `cuts` starts a separate load run.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target_dir)
    reference = ReferenceWarehouse(data_dir)
    feed = ReferenceFeed.read(data_dir)
    files = queue(filter_dated_files(dataset["feed_files"]))
    statuses = []
    for start, end in zip((0, *cuts), (*cuts, len(files))):
        expected = [reference.load(feed, file.name) for file in files[start:end]]
        report_df = load_files(
            dataset.feed, files[start:end], warehouse, initial=dataset.stored
        )
        assert_same_rows(report_df.select(*OUTCOME_COLUMNS), expected)
        statuses += [outcome[1] for outcome in expected]
    assert_same_rows(union_dimensions(warehouse.snapshot()), reference.entity_rows())
    assert_same_rows(
        union_facts_with_ext_ids(warehouse.snapshot()), reference.fact_rows()
    )
    return statuses


def test_initial_load_populates_all_six_tables(spark, tmp_path):
    dataset = Dataset(
        spark,
        write_dataset(tmp_path, **make_feed_tables(name_files_in_order(BASE_ROWS))),
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    report_df = load_files(
        dataset.feed, queue(filter_dated_files(dataset["feed_files"])), warehouse
    )

    tables = warehouse.snapshot()
    assert_same_rows(
        report_df.select(*OUTCOME_COLUMNS[1:]), [("OK", 5, 4, 2, 3, 4, 650)]
    )
    assert_same_rows(
        tables["dim_campaign"],
        [(1, 10, "Spring", 1, "Acme"), (2, 20, "Campaign 20", 2, "Birch, Inc.")],
    )
    assert_same_rows(
        tables["dim_order"],
        [(1, 100, "Order 100", 1), (2, 101, "Order 101", 1), (3, 200, "Order 200", 2)],
    )
    assert_same_rows(
        tables["dim_creative"].filter("creative_id = 1"),
        [(1, 1000, 'Spot "A"', "https://example.com/1000", 1)],
    )
    assert_same_rows(
        tables["campaign_daily"],
        [(1, MAY_1, 600, 60, 480, 360, 240, 120), (2, MAY_1, 50, 5, 40, 30, 20, 10)],
    )
    assert_same_rows(
        tables["order_daily"].select("order_id", "impression_count"),
        [(1, 300), (2, 300), (3, 50)],
    )
    assert_same_rows(
        tables["creative_daily"].select("impression_count"),
        [(100,), (200,), (300,), (50,)],
    )


CASES = {
    "a reload counts once": ([BASE_ROWS, BASE_ROWS], "OK OK", 650),
    "a correction replaces its day": (
        [BASE_ROWS, override_row(BASE_ROWS, 0, impression_count="150")],
        "OK OK",
        700,
    ),
    "a repeated row adds above but replaces below": (
        [[*BASE_ROWS, BASE_ROWS[0]], DAY_2_ROWS],
        "SUM_MISMATCH OK",
        650,
    ),
    "an overwritten row of zeros is harmless": (
        [[row(10, 100, 1000, 0), *BASE_ROWS]],
        "OK",
        650,
    ),
    "a correction may not omit a creative": (
        [BASE_ROWS, BASE_ROWS[:3]],
        "OK SUM_MISMATCH",
        650,
    ),
    "only the first date of a file is cleared": (
        [BASE_ROWS + DAY_2_ROWS, BASE_ROWS + DAY_2_ROWS],
        "OK SUM_MISMATCH",
        1300,
    ),
    "entity counts must rise strictly": (
        [[*BASE_ROWS[:2], BASE_ROWS[3]], BASE_ROWS[4:], []],
        "ENTITY_COUNT " * 3,
        0,
    ),
    "an order may not change campaign": (
        [BASE_ROWS, override_row(DAY_2_ROWS, 2, ext_campaign_id="20")],
        "OK SUM_MISMATCH",
        650,
    ),
    "a move within a campaign goes unseen": (
        [BASE_ROWS, override_row(DAY_2_ROWS, 1, ext_order_id="101")],
        "OK OK",
        1300,
    ),
    "a day cannot be split over files": (
        [BASE_ROWS, [row(1, 1, 1), row(1, 1, 2), row(1, 2, 3)]],
        "OK SUM_MISMATCH",
        650,
    ),
    "a bad value rejects only its file": (
        [
            override_row(BASE_ROWS, 0, click_count=""),
            override_row(BASE_ROWS, 1, date_text="not-a-date"),
            DAY_2_ROWS,
        ],
        "BAD_VALUE BAD_VALUE OK",
        650,
    ),
    "a sum beyond 64 bits is a bad value": (
        [override_row(BASE_ROWS, 0, click_count=str(2**63 - 1)), BASE_ROWS],
        "BAD_VALUE OK",
        650,
    ),
    "every column is required": (
        [
            [
                {
                    column: text
                    for column, text in record.items()
                    if column != "click_count"
                }
                for record in BASE_ROWS
            ]
        ],
        "BAD_HEADER",
        0,
    ),
    "a rejected file registers no parent": (
        [[*override_row(BASE_ROWS, 2, ext_campaign_id="20"), BASE_ROWS[0]], DAY_2_ROWS],
        "SUM_MISMATCH OK",
        650,
    ),
    "absent is not the same as zero": (
        [[*BASE_ROWS, row(30, 300, 3000, 0)], BASE_ROWS],
        "OK SUM_MISMATCH",
        650,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_file_statuses_and_stored_impressions(spark, tmp_path, case):
    files, expected_statuses, expected_impressions = CASES[case]

    outcomes = get_dry_run_outcomes(
        spark, write_dataset(tmp_path, **make_feed_tables(name_files_in_order(*files)))
    )

    assert [outcome["status"] for outcome in outcomes] == expected_statuses.split()
    assert outcomes[-1]["stored_impressions"] == expected_impressions


@pytest.mark.parametrize(
    ("seed", "n_files", "cuts"),
    [(1, 40, ()), (2, MAX_TURN + 10, ()), (3, 45, (10, 11, 30))],
)
def test_batch_load_matches_sequential_load(spark, tmp_path, seed, n_files, cuts):
    rng = random.Random(seed)
    history = make_loaded_tables(make_interdependent_files(rng, 4))
    data_dir = write_dataset(
        tmp_path, **history, **make_feed_tables(make_interdependent_files(rng, n_files))
    )

    statuses = load_and_compare(spark, data_dir, tmp_path / "warehouse", cuts)

    assert statuses.count("OK") >= 5 and statuses.count("SUM_MISMATCH") >= 5


def test_stored_sum_mismatch_rejects_files_until_corrected(spark, tmp_path):
    history = make_loaded_tables(name_files_in_order(BASE_ROWS))
    history["order_daily"][0]["click_count"] += 1
    history["campaign_daily"].append(make_fact("campaign", -7, MAY_1, 5))
    unrelated_rows = [
        row(1, 1, 1, date="2016-05-03"),
        row(1, 1, 2, date="2016-05-03"),
        row(1, 2, 3, date="2016-05-03"),
    ]
    data_dir = write_dataset(
        tmp_path,
        **history,
        **make_feed_tables(
            name_files_in_order(unrelated_rows, DAY_2_ROWS, BASE_ROWS, DAY_2_ROWS)
        ),
    )

    assert load_and_compare(spark, data_dir, tmp_path / "warehouse") == [
        "SUM_MISMATCH",
        "SUM_MISMATCH",
        "OK",
        "OK",
    ]


def test_new_entity_inherits_orphan_facts_with_its_surrogate_key(spark, tmp_path):
    history = make_loaded_tables(name_files_in_order(BASE_ROWS))
    history["creative_daily"].append(
        make_fact("creative", 6, MAY_1 + SECONDS_PER_DAY, 70)
    )
    fifth_creative = row(10, 100, 1005)
    sixth_creative = row(10, 100, 1006)
    files = name_files_in_order(
        [*BASE_ROWS, fifth_creative],
        [*BASE_ROWS, fifth_creative, sixth_creative],
        [*DAY_2_ROWS, {**sixth_creative, "date_text": "2016-05-02"}],
        [*BASE_ROWS, fifth_creative, sixth_creative],
    )
    data_dir = write_dataset(tmp_path, **history, **make_feed_tables(files))

    assert load_and_compare(spark, data_dir, tmp_path / "warehouse") == [
        "OK",
        "SUM_MISMATCH",
        "OK",
        "OK",
    ]


@pytest.fixture
def history_reads(monkeypatch) -> list:
    calls = []
    original_opening_entries = batch.opening_entries
    monkeypatch.setattr(
        batch,
        "opening_entries",
        lambda tables: calls.append(tables) or original_opening_entries(tables),
    )
    return calls


def test_skips_history_scan_once_totals_are_reconciled(spark, tmp_path, history_reads):
    data_dir = write_dataset(
        tmp_path,
        **make_feed_tables(name_files_in_order(BASE_ROWS, BASE_ROWS[:3], DAY_2_ROWS)),
    )

    assert load_and_compare(spark, data_dir, tmp_path / "warehouse", cuts=(1, 2)) == [
        "OK",
        "SUM_MISMATCH",
        "OK",
    ]
    assert len(history_reads) == 1


def test_scans_history_to_check_if_omitted_all_zero_campaign_still_has_facts(
    spark, tmp_path, history_reads
):
    two_day_campaign = row(30, 300, 3000, 0)
    one_day_campaign = row(40, 400, 4000, 0)
    files = name_files_in_order(
        [*BASE_ROWS, two_day_campaign, one_day_campaign],
        [*DAY_2_ROWS, {**two_day_campaign, "date_text": "2016-05-02"}],
        [*BASE_ROWS, two_day_campaign],
        [*BASE_ROWS, one_day_campaign],
    )
    data_dir = write_dataset(tmp_path, **make_feed_tables(files))

    assert load_and_compare(spark, data_dir, tmp_path / "warehouse", cuts=(2,)) == [
        "OK",
        "OK",
        "SUM_MISMATCH",
        "OK",
    ]
    assert len(history_reads) == 2


def test_external_write_invalidates_reconciled_state(spark, tmp_path):
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, **make_feed_tables(name_files_in_order(BASE_ROWS, DAY_2_ROWS))
        ),
    )
    warehouse, (first_file, second_file) = Warehouse(
        spark, tmp_path / "warehouse"
    ), queue(filter_dated_files(dataset["feed_files"]))
    load_files(dataset.feed, [first_file], warehouse)
    warehouse.store(
        {"order_daily": warehouse.snapshot()["order_daily"].filter("order_id > 1")}
    )

    assert (
        load_files(dataset.feed, [second_file], warehouse).first().status
        == "SUM_MISMATCH"
    )


def test_incremental_load_writes_only_affected_days_and_new_entities(spark, tmp_path):
    dataset = Dataset(
        spark,
        write_dataset(
            tmp_path, **make_feed_tables(name_files_in_order(BASE_ROWS, DAY_2_ROWS))
        ),
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for file in queue(filter_dated_files(dataset["feed_files"])):
        load_files(
            replace(dataset.feed, dates=DateStyle("America/New_York")),
            [file],
            warehouse,
        )

    latest_paths = {
        table: f"{warehouse.root.path}/{table_dirs[-1]}"
        for table, table_dirs in warehouse.snapshot().folders.items()
    }
    assert_same_rows(
        spark.read.parquet(latest_paths["creative_daily"]).select("log_date"),
        [(MAY_1 + SECONDS_PER_DAY + 4 * 3600,)] * 4,
    )
    assert spark.read.parquet(latest_paths["dim_creative"]).isEmpty()
