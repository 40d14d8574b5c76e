"""Tests that streaming results match a single batch run, even after restarts and micro-batch replays."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from adtally.model import COUNTERS
from adtally.plans import sql
from adtally.plans.loader import REPORT_TABLE
from adtally.sources.dataset import Dataset
from adtally.sources.warehouse import Warehouse
from adtally.streaming import files, rows
from adtally.streaming.files import build_version_history, watch_folder
from tests.builders import row, write_allow_list, write_delivery_file
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture
def crash_after_commit(monkeypatch):
    """Return a function that makes the next commit raise after publishing, so Spark replays a committed batch."""

    def inject_failure() -> None:
        original_commit = Warehouse.commit

        def commit_and_crash(*args, **kwargs):
            monkeypatch.setattr(Warehouse, "commit", original_commit)
            original_commit(*args, **kwargs)
            raise RuntimeError("crashed after the commit")

        monkeypatch.setattr(Warehouse, "commit", commit_and_crash)

    return inject_failure


@pytest.fixture
def data(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture
def expect(odd_dir):
    with connect_duckdb(odd_dir) as connection:
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture
def replay(spark, odd_dir, tmp_path, crash_after_commit):
    """Return a function that streams the unordered edge-case rows through a job.

    The rows arrive in three micro-batches, and the second one crashes after its commit.
    """

    def run_stream(job):
        table = pq.read_table(f"{odd_dir}/feed_rows.parquet")
        input_dir = tmp_path / "inbox"
        warehouse = Warehouse(spark, tmp_path / "warehouse")
        input_dir.mkdir()
        for batch_id in range(3):
            pq.write_table(
                table.take(list(range(batch_id, len(table), 3))),
                input_dir / f"{batch_id}.parquet",
            )
            stream_df = rows.read_row_stream(spark, str(input_dir), files_per_batch=1)
            if batch_id == 1:
                crash_after_commit()
                with pytest.raises(
                    StreamingQueryException, match="crashed after the commit"
                ):
                    job(stream_df, warehouse).awaitTermination()
            else:
                job(stream_df, warehouse).awaitTermination()
        assert warehouse.snapshot().version == 3
        return warehouse.snapshot()

    return run_stream


def test_daily_counters(replay, data, expect):
    tables = replay(
        lambda stream_df, warehouse: rows.upsert_daily_counters(
            stream_df, data["advertiser_list"], warehouse
        )
    )

    totals_sql = f"""WITH {sql.OCCURRENCES_CTE}
        SELECT level, ext_id, log_date, count(*), {sql.COUNTER_SUMS} FROM sightings WHERE level <> 'creative' GROUP BY ALL"""
    assert_same_rows(tables[rows.DAILY_COUNTERS_TABLE], expect(totals_sql))


def test_creative_latest(replay, data, expect):
    tables = replay(
        lambda stream_df, warehouse: rows.upsert_creative_latest(
            stream_df, data["feed_files"], data["advertiser_list"], warehouse
        )
    )

    latest_sql = f"""WITH {sql.VALID_ROWS_CTE}, {sql.DATED_FILES_CTE}
        SELECT ext_creative_id, log_date, count(*) OVER versions, src_row, {sql.COUNTER_COLUMNS}
        FROM good JOIN dated USING (src_file)
        WINDOW versions AS (PARTITION BY ext_creative_id, log_date)
        QUALIFY row_number() OVER (versions ORDER BY arrived_at DESC, src_file DESC, src_row DESC) = 1"""
    result_df = tables[rows.CREATIVE_LATEST_TABLE].select(
        "ext_creative_id", "log_date", "n_versions", "src_row", *COUNTERS
    )
    assert_same_rows(result_df, expect(latest_sql))


def test_new_entities_are_appended_exactly_once(replay, data, expect):
    tables = replay(
        lambda stream_df, warehouse: rows.append_new_entities(
            stream_df, data["advertiser_list"], data, warehouse
        )
    )

    new_entities = tables[rows.NEW_ENTITIES_TABLE].collect()
    assert_same_rows(
        [entity[:2] for entity in new_entities],
        expect(f"WITH {sql.SURROGATE_KEYS_CTE} SELECT level, ext_id FROM newcomers"),
    )
    assert set(new_entities) <= set(
        expect(
            f"WITH {sql.OCCURRENCES_CTE} SELECT level, ext_id, src_row, src_file, name FROM sightings"
        )
    )


def test_file_checks_and_quarantine(spark, replay, data, expect, tmp_path):
    quarantine_dir = str(tmp_path / "quarantine")

    def job(stream_df, warehouse):
        rows.quarantine_invalid_rows(
            stream_df, data["advertiser_list"], warehouse, quarantine_dir
        ).awaitTermination()
        return rows.upsert_file_checks(stream_df, data["advertiser_list"], warehouse)

    checks_df = replay(job)[rows.FILE_CHECKS_TABLE]

    invalid_rows = expect(
        f"WITH {sql.VALID_ROWS_CTE} FROM feed_rows SEMI JOIN kept USING (src_row) ANTI JOIN good USING (src_row)"
    )
    valid_totals = expect(
        f"WITH {sql.VALID_ROWS_CTE} SELECT src_file, count(*), sum(impression_count) FROM good GROUP BY ALL"
    )
    first_invalid_row = {
        file: position for position, file, *_ in sorted(invalid_rows, reverse=True)
    }
    invalid_counts = Counter(file for _, file, *_ in invalid_rows)
    assert_same_rows(spark.read.parquet(quarantine_dir), invalid_rows)
    assert_same_rows(
        checks_df.filter("rows_good > 0").select(
            "src_file", "rows_good", "impression_count"
        ),
        valid_totals,
    )
    assert_same_rows(
        checks_df.filter("rows_bad > 0").select(
            "src_file", "rows_bad", "first_bad_row"
        ),
        [
            (file, invalid_counts[file], first_invalid_row[file])
            for file in invalid_counts
        ],
    )
    assert_same_rows(
        checks_df.selectExpr(
            "src_file", "rows_read", "rows_dropped + rows_bad + rows_good"
        ),
        expect("SELECT src_file, count(*), count(*) FROM feed_rows GROUP BY ALL"),
    )


@pytest.fixture
def land(tmp_path):
    def write_file(name: str, date: str, impressions: int, mtime: int) -> None:
        path = tmp_path / "inbox" / name
        write_delivery_file(
            path,
            [
                row(1, 1 + creative_id // 2, creative_id, impressions, date)
                for creative_id in range(3)
            ],
        )
        os.utime(path, (mtime, mtime))

    return write_file


def test_files_load_in_arrival_order_including_late_files(
    spark, tmp_path, land, crash_after_commit
):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    allow_list = write_allow_list(tmp_path / "list.csv")

    land("b (1)_2016-05-02.csv", "2016-05-02", 100, mtime=1_700_000_000)
    land("a_2016-05-01.csv", "2016-05-01", 100, mtime=1_700_000_001)
    land("undated.csv", "2016-05-03", 100, mtime=1_700_000_002)
    crash_after_commit()
    with pytest.raises(StreamingQueryException, match="crashed after the commit"):
        watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()
    land("a_2016-05-01_v2.csv", "2016-05-01", 200, mtime=1_600_000_000)
    watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()
    (input_dir / "zero_2016-05-04.csv").touch()
    watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()

    tables = Warehouse(spark, target).snapshot()
    expected = [
        (1, "b (1)_2016-05-02.csv", "OK", 300),
        (2, "a_2016-05-01.csv", "OK", 600),
        (3, "a_2016-05-01_v2.csv", "OK", 900),
        (4, "zero_2016-05-04.csv", "BAD_HEADER", 900),
    ]
    assert_same_rows(
        tables[REPORT_TABLE].select(
            "load_no", "src_file", "status", "stored_impressions"
        ),
        expected,
    )
    assert tables["creative_daily"].agg(F.sum("impression_count")).first()[0] == 900


def test_each_version_of_replaced_file_is_loaded_exactly_once_despite_crash(
    spark, tmp_path, land, crash_after_commit
):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    allow_list = write_allow_list(tmp_path / "list.csv")
    resent_file = "_resend_2016-05-01T06:00.csv"
    hidden_file = ".sync_2016-05-02.csv"

    land(resent_file, "2016-05-01", 200, mtime=1_700_000_000)
    watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()
    land(hidden_file, "2016-05-02", 100, mtime=1_700_000_001)
    land(resent_file, "2016-05-01", 210, mtime=1_700_000_002)
    crash_after_commit()
    with pytest.raises(StreamingQueryException, match="crashed after the commit"):
        watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()
    watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()

    tables = Warehouse(spark, target).snapshot()
    expected = [
        (resent_file, 1, "OK", 600),
        (hidden_file, 1, "OK", 900),
        (resent_file, 2, "OK", 930),
    ]
    assert_same_rows(
        [
            version[:4]
            for version in build_version_history(tables[REPORT_TABLE]).collect()
        ],
        expected,
    )
    assert tables.version == 2


def test_file_replaced_during_read_is_deferred_to_next_batch(
    spark, tmp_path, land, monkeypatch
):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "warehouse")
    allow_list = write_allow_list(tmp_path / "list.csv")
    original_read_feed = files.read_feed

    def replace_and_read(*args):
        land("d_2016-05-01.csv", "2016-05-01", 200, mtime=1_700_000_001)
        return original_read_feed(*args)

    land("d_2016-05-01.csv", "2016-05-01", 100, mtime=1_700_000_000)
    monkeypatch.setattr(files, "read_feed", replace_and_read)
    for _ in range(2):
        watch_folder(spark, str(input_dir), allow_list, target).awaitTermination()

    assert_same_rows(
        Warehouse(spark, target)
        .snapshot()[REPORT_TABLE]
        .select("load_no", "stored_impressions"),
        [(1, 600)],
    )
