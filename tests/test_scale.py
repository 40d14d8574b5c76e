"""Tests that jobs stay parallel on large, skewed data: bounded window blocks, skew joins and predicate pushdown."""

from __future__ import annotations

import random
import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adtally import scratch
from adtally.functions.days import on_days
from adtally.model import LEVELS
from adtally.operators import skew
from adtally.operators.allow_list import (
    filter_listed,
    flag_listed,
    with_advertiser_name,
)
from adtally.operators.dimensions import resolve_keys
from adtally.operators.links import connected_components
from adtally.plans import audits, entities, intake, loads, reconciliation, reporting
from adtally.scratch import materialize
from adtally.session import create_small_df
from adtally.sources.csv_records import read_records
from adtally.sources.dataset import Dataset
from adtally.sources.filesystem import Folder
from adtally.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_same_rows, sample_dir

SAMPLE_DIR = sample_dir("sf0.001")


@pytest.fixture
def final_plan(capsys, configure):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    configure({"spark.sql.maxMetadataStringLength": 10_000})

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(skew, "BLOCK_BITS", 2)


def test_running_totals_carry_across_blocks(spark, tiny_blocks):
    rng = random.Random(1)
    keys = sorted(
        (file, position) for file in "ab" for position in rng.sample(range(-40, 40), 50)
    )
    values = [rng.randint(-5, 50) for _ in keys]
    rows = [
        {"all": 1, "file": file, "position": position, "value": value}
        for (file, position), value in zip(keys, values)
    ]
    df = create_small_df(
        spark, rows, "all int, file string, position bigint, value int"
    )
    order_by = ["file", "position"]

    df = skew.add_row_number(df, "number", ["all"], order_by)
    df = skew.add_running_sum(df, "sum", col("value"), ["all"], order_by)
    df = skew.add_running_max(df, "max", col("value"), ["all"], order_by)

    assert_same_rows(
        df.select("number", "sum", "max"),
        zip(range(1, 101), accumulate(values), accumulate(values, max)),
    )


@pytest.mark.parametrize("name", ["entity_name_history", "resolve_surrogate_keys"])
def test_results_do_not_depend_on_block_size_or_join_strategy(
    spark, odd_dir, tiny_blocks, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )

    assert_matches_sql(
        getattr(entities, name)(spark, odd_dir),
        getattr(entities, f"{name.upper()}_SQL"),
        odd_dir,
    )


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins and lower the skew thresholds so that small test data behaves like a large table."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.shuffle.partitions": 50,
        }
    )


@pytest.mark.parametrize("join", [filter_listed, flag_listed, with_advertiser_name])
def test_hot_advertiser_uses_skew_join_when_allow_list_is_not_broadcast(
    spark, without_broadcasts, final_plan, join
):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS src_row",
        "string(if(id % 3 = 0, 0, id % 1000)) AS ext_advertiser_id",
    )
    advertisers_df = spark.range(1000).selectExpr(
        "id AS src_row", "string(id) AS ext_advertiser_id", "'' AS advertiser_name"
    )

    assert "skew=true" in final_plan(join(skewed_df, advertisers_df))


def test_hot_campaign_uses_skew_join_when_resolving_surrogate_keys(
    spark, without_broadcasts, final_plan
):
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "'f' AS src_file",
        "xxhash64(id) AS src_row",
        "0L AS log_date",
        "if(id % 3 = 0, 0, id % 1000) AS ext_campaign_id",
        "id % 1000 AS ext_order_id",
        "id % 1000 AS ext_creative_id",
    )
    ids_df = spark.range(1000)
    dimensions = {
        level.dimension: ids_df.selectExpr(f"id AS {level.id}", f"id AS {level.ext_id}")
        for level in LEVELS
    }
    keys_df = create_small_df(
        spark,
        [],
        "level string, ext_id bigint, entity_id bigint, src_file string, src_row bigint",
    )

    assert re.search(
        r"skew=true\) \[ext_campaign_id",
        final_plan(resolve_keys(skewed_df, dimensions, keys_df)),
    )


@pytest.mark.parametrize(
    ("job", "n_scans"), [(entities.register_creatives, 1), (loads.load_month, 2)]
)
def test_feed_names_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, configure, monkeypatch, job, n_scans
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 10_000,
        }
    )
    plans = []
    original_write_table = scratch.write_table

    def spy_write_table(df: DataFrame, *args) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, *args)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    job(spark, SAMPLE_DIR)

    scans = [plan for plan in plans if "feed_rows.parquet" in plan]
    (names_plan,) = (plan for plan in scans if "preview_url" in plan)
    assert len(scans) == n_scans and not re.search(r"Join \[src_row", names_plan)
    assert re.search(
        r"hashpartitioning\(ext_id.*\n.*partial_min\(struct\(.*preview_url", names_plan
    )


def test_only_multiline_records_are_shuffled(spark, tmp_path, final_plan):
    (tmp_path / "f.csv").write_text('a,b\n"two\nlines",c\n')

    plan = final_plan(read_records(Folder(spark, tmp_path), ["f.csv"], materialize))

    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["opening"]
    assert re.findall(r"Join \[(\w+)#\d+, (\w+)", plan) == [("file", "split")] * 2


def test_connected_components_converges_quickly_on_long_chain_and_large_hub(spark):
    chain = random.Random(1).sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *((9999, spoke) for spoke in range(1000, 3000))]
    edges_df = create_small_df(
        spark,
        [{"high": max(edge), "low": min(edge)} for edge in edges],
        "high bigint, low bigint",
    )
    materialized_dfs = []

    roots_df = connected_components(
        edges_df, lambda df: materialized_dfs.append(df) or materialize(df)
    )

    assert_same_rows(
        roots_df,
        [
            *((node, 0) for node in range(1, 500)),
            *((node, 1000) for node in [*range(1001, 3000), 9999]),
        ],
    )
    assert len(materialized_dfs) <= 15


def test_each_field_is_parsed_once(spark, final_plan):
    plan = final_plan(audits.audit_counters(spark, SAMPLE_DIR))

    assert len(re.findall(r"RLIKE\(click_count", plan)) == 1
    assert "preview_url" not in plan


def test_distinct_date_strings_are_parsed_from_single_column_scan(spark, final_plan):
    assert "ReadSchema: struct<date_text:string>" in final_plan(
        intake.parse_log_dates(spark, SAMPLE_DIR)
    )


def test_facts_are_aggregated_before_join(spark, final_plan):
    plan = final_plan(reconciliation.totals_from_creatives(spark, SAMPLE_DIR))

    assert re.search(
        r"HashAggregate\(keys=\[creative_id#\d+L\], functions=\[partial_", plan
    )


def test_top_n_limit_is_applied_before_shuffle(spark, final_plan):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        final_plan(reporting.top_creatives_per_campaign(spark, SAMPLE_DIR)),
    )


def test_day_filter_is_pushed_down_to_parquet_scan(spark, tmp_path, final_plan):
    facts_df = Warehouse(spark, tmp_path).store(
        {"facts": Dataset(spark, SAMPLE_DIR)["order_daily"]}
    )["facts"]

    assert (
        "GreaterThanOrEqual(log_date,86400), LessThan(log_date,259200)"
        in final_plan(facts_df.filter(on_days([1, 2])))
    )
