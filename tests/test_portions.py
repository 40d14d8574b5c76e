"""Test that each task sorts a bounded number of rows, regardless of split size or key skew. All rows are synthetic."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from adtally.operators import facts
from adtally.operators.dimensions import get_first_rows
from tests.support import assert_same_rows

N_ROWS = 60_000


@pytest.fixture
def skewed_rows(spark, configure) -> DataFrame:
    """Assign all but the last ten rows to creative 0. The small advisory partition size simulates a large table."""
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"})
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "concat('f', id % 2) AS src_file",
        "id AS src_row",
        *(
            f"if(id < {N_ROWS - 10}, 0, 1) AS ext_{name}_id"
            for name in ("advertiser", "campaign", "order", "creative")
        ),
    )


def get_first_sort_input(df: DataFrame) -> str:
    final_plan = (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    return final_plan.rpartition(" Sort [")[2]


def test_get_first_rows_splits_skewed_partitions_before_sorting(skewed_rows):
    first_rows_df = get_first_rows(skewed_rows).select(
        "ext_creative_id", "src_file", "src_row"
    )

    assert_same_rows(first_rows_df, [(0, "f0", 0), (1, "f0", N_ROWS - 10)])
    assert "skewed" in get_first_sort_input(first_rows_df)


def test_get_latest_per_key_splits_skewed_partitions_before_sorting(skewed_rows):
    latest_rows_df = facts.get_latest_per_key(
        skewed_rows, ["ext_creative_id"], ["src_file", "src_row"], []
    )

    assert_same_rows(
        latest_rows_df, [(0, "f1", N_ROWS - 11, N_ROWS - 10), (1, "f1", N_ROWS - 1, 10)]
    )
    assert "skewed" in get_first_sort_input(latest_rows_df)
