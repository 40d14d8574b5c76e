"""Tests of atomic warehouse commits and the shared scratch directory for intermediate tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from adtally.scratch import materialize, scratch_space, get_shared_folder
from adtally.session import create_small_df
from adtally.sources.filesystem import Folder
from adtally.sources.warehouse import Append, Replace, ReplaceDays, Warehouse
from tests.builders import SECONDS_PER_DAY
from tests.support import assert_same_rows


@pytest.fixture
def facts(spark):
    return lambda *rows: create_small_df(
        spark,
        [
            {"log_date": day * SECONDS_PER_DAY + 5, "value": value}
            for day, value in rows
        ],
        "log_date bigint, value string",
    )


def values(df) -> list[str]:
    return sorted(row.value for row in df.collect())


def test_replace_days_preserves_other_partitions_and_earlier_snapshots(
    spark, tmp_path, facts
):
    warehouse = Warehouse(spark, tmp_path / "ware [house]")
    first = warehouse.store({"t": facts((1, "a"), (2, "b"), (3, "c"))})
    second = warehouse.commit(
        first, {"t": ReplaceDays(facts((2, "d"), (4, "e")), [2, 4])}
    )
    third = warehouse.commit(second, {"t": ReplaceDays(facts((4, "f")), [3, 4])})
    warehouse.commit(third, {"t": ReplaceDays(facts(), [2])})

    snapshot_values = [
        "".join(values(snapshot["t"]))
        for snapshot in (first, second, third, warehouse.snapshot())
    ]
    assert snapshot_values == ["abc", "acde", "adf", "af"]


def test_latest_commit_is_found_without_directory_listing(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path)
    monkeypatch.delattr(Folder, "names")

    for version in range(20):
        assert warehouse.snapshot().version == version
        warehouse.commit(warehouse.snapshot(), {})


def test_reading_selected_days_prunes_other_partitions(spark, tmp_path, facts):
    warehouse = Warehouse(spark, tmp_path)
    first = warehouse.store({"t": facts((-1, "a"), (0, "b"), (6, "c"), (7, "d"))})
    second = warehouse.commit(first, {"t": ReplaceDays(facts((6, "e")), [6])})

    for day, value in {-1: "a", 0: "b", 6: "e", 7: "d"}.items():
        assert values(second.on_days("t", [day])) == [value]
        assert len(second.on_days("t", [day]).inputFiles()) == 1
    assert not second.on_days("t", [100]).inputFiles()


def test_commit_publishes_nothing_if_one_table_fails(spark, tmp_path, facts):
    warehouse = Warehouse(spark, tmp_path)
    base = warehouse.store({"one": facts((1, "a")), "two": facts((1, "b"))})
    failing_df = facts((2, "d")).withColumn("value", raise_error("lost").cast("string"))

    with pytest.raises(PySparkException, match="lost"):
        warehouse.commit(
            base,
            {"one": Append(facts((2, "c"))), "two": Append(failing_df)},
            key="same",
        )
    assert values(warehouse.snapshot()["one"]) == ["a"]

    warehouse.commit(
        base, {"one": Append(failing_df), "two": Append(facts((2, "d")))}, key="same"
    )
    assert [values(df) for df in warehouse.snapshot().values()] == [
        ["a", "c"],
        ["b", "d"],
    ]


def test_commit_from_stale_snapshot_fails(spark, tmp_path, facts):
    warehouse = Warehouse(spark, tmp_path)
    base = warehouse.snapshot()
    warehouse.commit(base, {"t": Replace(facts((1, "first")))})

    with pytest.raises(FileExistsError):
        warehouse.commit(base, {"t": Replace(facts((1, "second")))})
    assert values(warehouse.snapshot()["t"]) == ["first"]


def test_scratch_space_removes_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())

    with scratch_space(spark) as save:
        assert all(
            str(checkpoint_dir) in path for path in save(spark.range(3)).inputFiles()
        )

    assert set(checkpoint_dir.iterdir()) == paths_before
    assert_same_rows(existing_df, [(0,), (1,), (2,)])


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
