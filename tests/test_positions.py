"""Tests that a load reads names only from the rows that introduce new entities. All data is synthetic."""

from __future__ import annotations

from adtally.model import RawFiles
from adtally.operators.files import filter_dated_files, parse_feed
from adtally.operators.positions import (
    filter_by_positions,
    get_first_positions,
    build_position_masks,
)
from adtally.plans import batch, loads
from adtally.plans.staging import queue, stage
from adtally.scratch import materialize
from adtally.sources.dataset import Dataset
from tests.builders import (
    HEADER,
    make_feed_tables,
    make_loaded_tables,
    row,
    write_dataset,
)
from tests.support import assert_same_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1
STORED_ROWS = [row(1, 10, 100), row(1, 10, 101), row(1, 11, 102)]


def test_first_position_is_ordered_by_turn_then_src_row(spark):
    occurrences = [
        (1, 2, LOWEST),
        (1, 1, HIGHEST),
        (2, 62, 5),
        (2, 62, -7),
        (3, 62, LOWEST),
    ]
    staged_df = spark.createDataFrame(
        occurrences, "ext_id bigint, turn int, src_row bigint"
    )

    result_df = get_first_positions(
        staged_df.selectExpr("*", "'order' AS level")
    ).select("ext_id", "turn", "src_row")

    assert_same_rows(result_df, [(1, 1, HIGHEST), (2, 62, -7), (3, 62, LOWEST)])


def test_position_masks_select_only_requested_rows(spark):
    positions = [
        (file, src_row)
        for file in "ab"
        for src_row in (LOWEST, *range(-70, 130), HIGHEST)
    ]
    df, requested_df = (
        spark.createDataFrame(positions[::step], "src_file string, src_row bigint")
        for step in (1, 3)
    )

    assert_same_rows(
        filter_by_positions(df, build_position_masks(requested_df)), positions[::3]
    )


def test_names_are_read_only_from_first_accepted_rows_of_new_entities(
    spark, tmp_path, monkeypatch
):
    files = {
        "a_2016-05-01.csv": [*STORED_ROWS, row(1, 11, 103), row(1, 11, 103)],
        "b_2016-05-01.csv": [*STORED_ROWS, row(1, 11, 103)],
        "c_2016-05-01.csv": [*STORED_ROWS, row(1, 11, 103), row(1, 11, 104)],
    }
    data_dir = write_dataset(
        tmp_path,
        **make_loaded_tables({"first_2016-05-01.csv": STORED_ROWS}),
        **make_feed_tables(files),
    )
    captured_rows = []
    original_new_entities = batch.new_entities

    def spy_new_entities(df, *args, **kwargs):
        captured_rows.extend(df.select("src_file", "ext_creative_id").collect())
        return original_new_entities(df, *args, **kwargs)

    monkeypatch.setattr(batch, "new_entities", spy_new_entities)
    status_df = loads.load_month(spark, data_dir).select("src_file", "status")

    assert_same_rows(status_df, zip(files, ["SUM_MISMATCH", "OK", "OK"]))
    assert_same_rows(
        captured_rows, [("b_2016-05-01.csv", 103), ("c_2016-05-01.csv", 104)]
    )


def test_only_requested_csv_records_are_reparsed(spark, tmp_path):
    name = "a_2016-05-01.csv"
    lines = [
        {"src_file": name, "src_row": i, "line_text": ",".join(record.values())}
        for i, record in enumerate(STORED_ROWS)
    ]
    headers = [{"file_name": name, "header_line": ",".join(HEADER)}]
    data = Dataset(
        spark,
        write_dataset(
            tmp_path, raw_files=headers, raw_lines=lines, **make_feed_tables({name: []})
        ),
    )
    feed = parse_feed(
        RawFiles(data["raw_files"], data["raw_lines"]), data["advertiser_list"]
    )
    staging = stage(feed, queue(filter_dated_files(data["feed_files"])), materialize)

    result_df = staging.kept_rows_at(
        spark.sql("SELECT 1 AS turn, 2L AS src_row"), materialize
    )

    assert_same_rows(result_df.select("creative_name"), [("Spot 102",)])
    above_filter, _, below_filter = (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .partition("getbit(mask")
    )
    assert (
        "split(line_text" in above_filter
        and below_filter
        and "split(line_text" not in below_filter
    )
