"""Tests of how often load and registration jobs shuffle or sort their rows. All data is synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from adtally.operators.levels import union_facts_with_ext_ids
from adtally.plans import entities, loads, staging
from adtally.sources.warehouse import Warehouse
from tests.brute_force import ReferenceWarehouse, ReferenceFeed
from tests.builders import make_feed_tables, make_loaded_tables, row, write_dataset
from tests.support import assert_same_rows

STORED_ROWS = [row(1, 10, 100), row(1, 10, 101), row(1, 11, 102)]
FILES = {
    "a_2016-05-01.csv": [row(1, 10, 100, 0), *STORED_ROWS, row(1, 11, 103)],
    "b_2016-05-01.csv": [*STORED_ROWS, STORED_ROWS[0], row(1, 11, 103)],
    "c_2016-05-01.csv": [row(1, 10, 100, 70), *STORED_ROWS[1:], row(1, 11, 103)],
    "d_2016-05-01.csv": [*STORED_ROWS, row(1, 11, 103)],
}


def get_executed_plan(df: DataFrame) -> str:
    return re.sub(r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString())


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_dataset(
        tmp_path / "data",
        **make_loaded_tables({"first_2016-05-01.csv": STORED_ROWS}),
        **make_feed_tables(FILES),
    )


@pytest.fixture
def written_plans(configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, with auto-broadcast disabled to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_rerun_stages_rows_without_aggregating_and_reads_names_once(
    spark, data_dir, written_plans
):
    loads.rerun_month(spark, data_dir)

    scans = [plan for plan in written_plans if "feed_rows.parquet" in plan]
    assert ["preview_url" in plan for plan in scans] == [False, True]
    assert "hashpartitioning(turn" not in scans[0]


@pytest.mark.parametrize(("hot_rows", "n_roll_ups"), [(2, 2), (100, 1)])
def test_creatives_are_pre_aggregated_only_when_there_is_a_hot_key(
    spark, data_dir, tmp_path, written_plans, monkeypatch, hot_rows, n_roll_ups
):
    monkeypatch.setattr(staging, "HOT_CREATIVE_ROWS", hot_rows)
    reference = ReferenceWarehouse(data_dir)
    feed = ReferenceFeed.read(data_dir)
    target = str(tmp_path / "target")

    assert_same_rows(
        loads.load_month(spark, data_dir, target=target),
        [reference.load(feed, name) for name in FILES],
    )
    assert_same_rows(
        union_facts_with_ext_ids(Warehouse(spark, target).snapshot()),
        reference.fact_rows(),
    )
    assert (
        sum(
            "hashpartitioning(turn, level, ext_id, log_date" in plan
            for plan in written_plans
        )
        == n_roll_ups
    )


def test_ledger_aggregates_facts_directly_by_campaign(spark, data_dir, written_plans):
    loads.retry_rejected_files(spark, data_dir)

    shuffle_keys = {
        key
        for plan in written_plans
        for key in re.findall(r"hashpartitioning\((\w+), source", plan)
    }
    assert shuffle_keys == {"ext_campaign_id"}


def test_merge_and_partitioned_write_share_one_shuffle(spark, data_dir, written_plans):
    loads.backfill_dated_files(spark, data_dir)

    last_shuffles = [
        re.search(r"Exchange (\w+\(\w+)", plan)[1]
        for plan in written_plans
        if " day]" in plan
    ]
    assert last_shuffles == ["rangepartitioning(log_date"] * 3


def test_loaded_tables_are_compressed_with_zstd(spark, data_dir, tmp_path):
    loads.load_month_entities(spark, data_dir, target=str(tmp_path / "target"))

    footers = map(pq.read_metadata, (tmp_path / "target").rglob("part-*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}
