"""Tests of when a resumed load can reuse the failed attempt's validation results. All data is synthetic."""

from __future__ import annotations

import pytest

from adtally.operators.files import filter_dated_files
from adtally.operators.levels import union_facts_with_ext_ids
from adtally.plans import batch
from adtally.plans.drills import FailingWarehouse, InjectedFailure
from adtally.plans.loader import OUTCOME_COLUMNS, load_files
from adtally.plans.staging import queue
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Warehouse
from tests.brute_force import ReferenceWarehouse, ReferenceFeed
from tests.builders import make_feed_tables, make_loaded_tables, row, write_dataset
from tests.support import assert_same_rows

FILE = "delivery_2016-05-01.csv"
ROWS = [row(1, 10, 100), row(1, 10, 101), row(1, 11, 102)]


@pytest.mark.parametrize(
    ("changed", "status", "n_ledgers"),
    [
        ({}, "OK", 1),
        (make_feed_tables({FILE: [*ROWS, ROWS[0]]}), "SUM_MISMATCH", 2),
        (make_loaded_tables({FILE: [*ROWS, row(1, 11, 103)]}), "SUM_MISMATCH", 2),
    ],
    ids=["nothing", "file", "initial_tables"],
)
def test_files_are_reconciled_again_only_if_an_input_changed(
    spark, tmp_path, monkeypatch, changed, status, n_ledgers
):
    ledger_calls = []
    original_build_ledger = batch.build_ledger
    monkeypatch.setattr(
        batch,
        "build_ledger",
        lambda *args: ledger_calls.append(args) or original_build_ledger(*args),
    )
    before_dir = write_dataset(tmp_path / "before", **make_feed_tables({FILE: ROWS}))
    after_dir = write_dataset(
        tmp_path / "after", **make_feed_tables({FILE: ROWS}) | changed
    )

    def run_load(data_dir: str, warehouse: Warehouse):
        data = Dataset(spark, data_dir)
        return load_files(
            data.feed,
            queue(filter_dated_files(data.feed.files)),
            warehouse,
            initial=data.stored,
            run_id="may",
        )

    with pytest.raises(InjectedFailure):
        run_load(before_dir, FailingWarehouse(spark, tmp_path / "target"))
    report_df = run_load(after_dir, Warehouse(spark, tmp_path / "target"))
    reference = ReferenceWarehouse(after_dir)

    assert (report_df.first().status, len(ledger_calls)) == (status, n_ledgers)
    assert_same_rows(
        report_df.select(*OUTCOME_COLUMNS),
        [reference.load(ReferenceFeed.read(after_dir), FILE)],
    )
    assert_same_rows(
        union_facts_with_ext_ids(Warehouse(spark, tmp_path / "target").snapshot()),
        reference.fact_rows(),
    )
