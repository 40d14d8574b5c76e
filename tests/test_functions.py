"""Test type conversions, file name parsing and CSV field splitting. The malformed inputs are synthetic."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from adtally.functions.conversion import to_integer, to_log_date
from adtally.functions.csv_text import split_record
from adtally.functions.days import day_number, on_days
from adtally.functions.file_names import (
    file_extension,
    is_in_month,
    is_dated_csv,
    extract_file_date,
)
from adtally.model import DateStyle
from adtally.session import create_small_df
from tests.brute_force import parse_date, parse_integer, parse_zoned_date
from tests.builders import SECONDS_PER_DAY, MAY_1, to_csv_text

HYPOTHESIS_SETTINGS = settings(
    max_examples=20, deadline=None, database=None, derandomize=True
)


def evaluate(spark, column_fn, texts) -> list:
    df = create_small_df(spark, [{"text": text} for text in texts], "text string")
    return [value for (value,) in df.select(column_fn(col("text"))).collect()]


def integers(spark, texts) -> list:
    return evaluate(spark, lambda _: to_integer("text"), texts)


@pytest.mark.parametrize("ansi", [True, False])
def test_integer_parsing(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "12": 12,
        " 12 ": 12,
        "007": 7,
        "-3": -3,
        "+3": 3,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "-",
        "12.0",
        "12.",
        "1e3",
        "12abc",
        "1,234",
        "1 2",
        "１２",
        "\t1",
        "1\n",
        "1\x7f",
        str(2**63),
    ]

    assert integers(spark, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_date_parsing(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = {
        "2016-05-01": MAY_1,
        " 5/1/2016 ": MAY_1,
        "05/01/2016": MAY_1,
        "2016-05-01 00:00:01": MAY_1 + 1,
        "12/31/1969": -SECONDS_PER_DAY,
    }
    invalid = [
        None,
        "",
        "2016",
        "2016-5-1",
        "2016-02-30",
        "13/1/2016",
        "5/1/16",
        "0000-01-01",
        "2016-05-01\n",
    ]
    invalid += [
        "2016-05-01T00:00:00",
        "2016-05-01 24:00:00",
        "2016-05-01 00:00:60",
        "2016-05-01 00:00:00Z",
    ]

    assert evaluate(spark, to_log_date, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_dst_gap_and_overlap_use_offset_before_transition(spark):
    texts = ["2016-05-01", "2016-03-13 02:30:00", "2016-11-06 01:30:00"]

    timestamps = evaluate(
        spark, lambda text: to_log_date(text, DateStyle("America/New_York")), texts
    )

    assert [
        (timestamp - parse_date(text)) / 3600
        for timestamp, text in zip(timestamps, texts)
    ] == [4, 5, 4]


def test_iso_timestamps_use_explicit_offset_or_configured_time_zone(spark):
    style = DateStyle("America/New_York", iso_times=True)
    equivalent_times = [
        " 02:00:00",
        " 03:00:00",
        "T02:00:00",
        "T07:00:00Z ",
        "T12:30:00+05:30",
        "T07:00:00-00:00",
    ]
    invalid_times = [
        " 07:00:00Z",
        "t07:00:00",
        "T07:00:00z",
        "T07:00",
        "T24:00:00Z",
        "T07:00:60Z",
        "T07:00:00+18:01",
    ]
    edge_cases = [
        "2016-02-30T00:00:00Z",
        "0000-01-01T00:00:00Z",
        "2016-03-13T00:00:00-18:00",
        "2015-11-01T01:30:00",
    ]
    texts = [
        f"2016-03-13{time}" for time in equivalent_times + invalid_times
    ] + edge_cases

    expected = [
        *[1457852400] * len(equivalent_times),
        *[None] * len(invalid_times),
        *map(parse_zoned_date, edge_cases),
    ]
    assert evaluate(spark, lambda text: to_log_date(text, style), texts) == expected
    assert evaluate(spark, to_log_date, edge_cases) == [None] * len(edge_cases)


def test_custom_date_formats_use_configured_time_zone(spark):
    style = DateStyle("Asia/Tokyo", ["MMM d, yyyy", "yyyy-MM-dd'T'HH:mm"])
    texts = ["2016-05-01", " May 1, 2016 ", "2016-05-01T00:00", "May 32, 2016"]

    assert evaluate(spark, lambda text: to_log_date(text, style), texts) == [
        *[MAY_1 - 9 * 3600] * 3,
        None,
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.text("0123456789+- .\t\n", max_size=4) | st.integers().map(str),
        min_size=50,
        max_size=50,
    )
)
def test_integer_parsing_matches_python_reference(spark, texts):
    assert integers(spark, texts) == [parse_integer(text) for text in texts]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32)),
        min_size=30,
        max_size=30,
    )
)
def test_date_parsing_matches_python_reference(spark, dates):
    templates = [
        "{0:04d}-{1:02d}-{2:02d}",
        "{0:04d}-{1:02d}-{2:02d} {2:02d}:{1:02d}:59",
        "{1}/{2}/{0}",
        "{0}-{1}-{2}",
    ]
    texts = [
        template.format(*date_parts) for date_parts in dates for template in templates
    ]

    assert evaluate(spark, to_log_date, texts) == [parse_date(text) for text in texts]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.text('a ,"\n\r\\é🎬', max_size=5), min_size=1, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_split_record_round_trips_python_csv_output(spark, records):
    lines = [to_csv_text([record], lineterminator="\r\n")[:-2] for record in records]

    assert evaluate(spark, split_record, lines) == records


def test_split_record_handles_very_large_field(spark):
    field = 'x",' * 200_000

    assert evaluate(spark, split_record, [to_csv_text([[field, "end"]])[:-1]]) == [
        [field, "end"]
    ]


def test_file_name_parsing(spark):
    expected = {
        "delivery_2016-05-01.csv": ("csv", "2016-05-01", True, True),
        "delivery_2016-05-99_v2.csv": ("csv", "2016-05-99", True, True),
        "2016-04-30_to_2016-05-01.csv": ("csv", "2016-04-30", True, True),
        "delivery_2016-06-01.csv": ("csv", "2016-06-01", True, False),
        "delivery_2016-5-1.csv": ("csv", None, False, False),
        "delivery_2016-05-03.CSV": ("CSV", "2016-05-03", False, False),
        "delivery_2016-05-04.csv.gz": ("gz", "2016-05-04", False, False),
        "csv": ("", None, False, False),
    }

    def parse_file_name(name):
        return struct(
            file_extension(name),
            extract_file_date(name),
            is_dated_csv(name),
            is_in_month(name, 2016, 5),
        )

    assert evaluate(spark, parse_file_name, expected) == list(expected.values())
    with pytest.raises(ValueError, match="no such month"):
        is_in_month(col("name"), 2016, 13)


def test_day_boundaries_before_and_after_epoch(spark):
    timestamps = [
        -SECONDS_PER_DAY - 1,
        -SECONDS_PER_DAY,
        -1,
        0,
        SECONDS_PER_DAY - 1,
        SECONDS_PER_DAY,
        2 * SECONDS_PER_DAY,
        3 * SECONDS_PER_DAY,
    ]
    facts_df = create_small_df(
        spark, [{"log_date": timestamp} for timestamp in timestamps], "log_date bigint"
    )

    filtered_rows = (
        facts_df.filter(on_days([2, -1, 0])).select("log_date", day_number()).collect()
    )

    assert filtered_rows == [
        (-SECONDS_PER_DAY, -1),
        (-1, -1),
        (0, 0),
        (SECONDS_PER_DAY - 1, 0),
        (2 * SECONDS_PER_DAY, 2),
    ]
    assert facts_df.filter(on_days([])).isEmpty()
