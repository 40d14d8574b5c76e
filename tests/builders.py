"""Builders for small test datasets. All advertisers, names, URLs and corrupted fields are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from adtally.model import COUNTERS, HEADER_NAMES, LEVELS
from adtally.sources.dataset import SCHEMAS
from tests.brute_force import ReferenceWarehouse, ReferenceFeed

HEADER = list(HEADER_NAMES.values())
MAY_1 = 1462060800
SECONDS_PER_DAY = 86400

ADVERTISERS = [("1", "Old Acme"), ("2", "Birch, Inc."), ("1", "Acme")]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
}


def row(
    campaign: int,
    order: int,
    creative: int,
    impressions: int = 100,
    date: str = "2016-05-01",
    **fields,
) -> dict:
    """Build a delivery row of string values. The other counters are fixed fractions of ``impressions``."""
    shares = (10, 1, 8, 6, 4, 2)
    return {
        "date_text": date,
        "ext_advertiser_id": "1",
        "ext_campaign_id": str(campaign),
        "campaign_name": f"Campaign {campaign}",
        "ext_order_id": str(order),
        "order_name": f"Order {order}",
        "ext_creative_id": str(creative),
        "creative_name": f"Spot {creative}",
        "preview_url": f"https://example.com/{creative}",
        **{
            counter: str(impressions * share // 10)
            for counter, share in zip(COUNTERS, shares)
        },
        **fields,
    }


def make_fact(level: str, entity_id: int, log_date: int, *counters: int) -> dict:
    return {
        f"{level}_id": entity_id,
        "log_date": log_date,
        **dict(zip(COUNTERS, [*counters, 0, 0, 0, 0, 0, 0])),
    }


def make_feed_tables(
    files: Mapping[str, Sequence[dict]], advertisers: Sequence[tuple] = ADVERTISERS
) -> dict[str, list]:
    """Build the three feed tables. Files arrive an hour apart, and each header is derived from the file's first row."""
    row_numbers = count(1)
    start_time = datetime(2016, 5, 2, tzinfo=UTC)
    return {
        "feed_files": [
            {
                "file_name": name,
                "header_names": (
                    [HEADER_NAMES[column] for column in rows[0]] if rows else HEADER
                ),
                "arrived_at": start_time + timedelta(hours=index),
            }
            for index, (name, rows) in enumerate(files.items())
        ],
        "feed_rows": [
            {**row, "src_file": name, "src_row": next(row_numbers)}
            for name in files
            for row in files[name]
        ],
        "advertiser_list": [
            {"src_row": index, "ext_advertiser_id": ext_id, "advertiser_name": name}
            for index, (ext_id, name) in enumerate(advertisers)
        ],
    }


def make_stored_tables(reference: ReferenceWarehouse) -> dict[str, list]:
    tables = {table: [] for level in LEVELS for table in (level.dimension, level.facts)}
    for (level, ext_id), (
        entity_id,
        name,
        url,
        parent_id,
        advertiser,
    ) in reference.entities.items():
        keys = {level.id: entity_id, level.ext_id: ext_id, level.parent_id: parent_id}
        tables[level.dimension].append(
            {**keys, "name": name, "preview_url": url, "advertiser_name": advertiser}
        )
    for (level, entity_id, log_date), counters in reference.facts.items():
        tables[level.facts].append(
            make_fact(level.name, entity_id, log_date, *counters)
        )
    return tables


def make_loaded_tables(files: Mapping[str, Sequence[dict]]) -> dict[str, list]:
    """Return the six tables produced by loading the files into an empty warehouse."""
    reference = ReferenceWarehouse()
    feed = ReferenceFeed(*make_feed_tables(files).values())
    for name in files:
        reference.load(feed, name)
    return make_stored_tables(reference)


def write_dataset(folder: Path, **tables: Sequence[dict]) -> str:
    """Write a dataset folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        columns = [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in map(str.split, schema.split(","))
        ]
        pq.write_table(
            pa.Table.from_pylist(list(tables.get(name, ())), pa.schema(columns)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def to_csv_text(records: Sequence[Sequence], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(records)
    return buffer.getvalue()


def write_delivery_file(path: Path, rows: Sequence[dict]) -> None:
    columns = list(rows[0])
    records = [
        [HEADER_NAMES[column] for column in columns],
        *([row[column] for column in columns] for row in rows),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(to_csv_text(records).encode())


def write_allow_list(path: Path) -> str:
    path.write_text(to_csv_text([("id", "name"), *ADVERTISERS]))
    return str(path)


def make_interdependent_files(
    rng: random.Random, n_files: int, prefix: str = "delivery"
) -> dict[str, list[dict]]:
    """Generate files with interdependent load statuses: they share days and new entities, and often contain zeros."""
    files = {}
    for file_index in range(n_files):
        day = 1 + file_index // 3 % 28 if rng.random() < 0.8 else rng.randint(1, 5)
        date = f"2016-05-{day:02d}"
        rows = [
            row(
                1 + creative // 4,
                1 + creative // 2,
                creative,
                rng.choice([0, 10, 30, -10]),
                date,
            )
            for creative in range(5)
        ]
        for _ in range(rng.randint(0, 2)):
            campaign, order, creative = (
                10 * (1 + file_index // 5) + rng.randint(0, 1) for _ in range(3)
            )
            rows.append(
                row(
                    rng.choice([1, campaign]),
                    order,
                    creative,
                    rng.choice([0, 0, 20]),
                    date,
                )
            )
        target_row = rng.choice(rows)
        match rng.randint(0, 19):
            case 0 | 1:
                rows.remove(target_row)
            case 2:
                rows.append(dict(target_row))
            case 3:
                target_row["ext_campaign_id"] = str(rng.randint(1, 3))
            case 4:
                target_row["ext_order_id"] = str(rng.randint(1, 3))
            case 5 | 6:
                rows.append(
                    {
                        **target_row,
                        "date_text": rng.choice(
                            [f"{date} 12:00:00", f"5/{day + 1}/2016"]
                        ),
                    }
                )
            case 7:
                target_row["click_count"] = "n/a"
            case 8:
                rows = rows[:2]
        rng.shuffle(rows)
        for row_index, feed_row in enumerate(rows):
            feed_row["creative_name"] += f" in file {file_index} row {row_index}"
        files[f"{prefix}_{file_index:03d}_{date}.csv"] = rows
    return files


_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "Plain",
    "plain",
    " padded ",
    'Say "hi"',
    "a,b",
    "two\nlines",
    "back\\",
]
_EDGE_CASE_NAMES += ["Zo\u00eb", "Zoe\u0308", "🎬"]
_EDGE_CASE_INTEGERS = [
    None,
    "",
    "  ",
    "007",
    " 12 ",
    "+5",
    "-3",
    "12.0",
    "1e3",
    "1,234",
    "１２",
    "\t4",
    "4\n",
    str(2**63),
]
_EDGE_CASE_DATES = [
    None,
    "",
    "junk",
    "2016",
    "2016-02-30",
    "2016-5-1",
    " 2016-05-02 ",
    "05/02/2016",
    "2016-05-02 23:59:59",
]


def make_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate a full, shuffled dataset with nulls, duplicates, malformed values, orphaned records and ties."""
    rng = random.Random(seed)
    files = make_interdependent_files(rng, 30)
    files |= {
        name: [row(7, 70, 700), row(7, 70, 700)]
        for name in ("a_2016-05-01.CSV", "b_2016-06-01.csv", "README")
    }
    files |= {
        "empty_2016-05-02.csv": [],
        "unlisted_2016-05-03.csv": [row(8, 80, 800, ext_advertiser_id="9")],
    }
    for feed_row in (feed_row for rows in files.values() for feed_row in rows):
        for column in feed_row:
            if column.endswith(("name", "url")) and rng.random() < 0.4:
                feed_row[column] = rng.choice(_EDGE_CASE_NAMES)
            elif column == "ext_advertiser_id" and rng.random() < 0.3:
                feed_row[column] = rng.choice(
                    [None, "", "2", "2", "01", "1 ", "007", "7", "house"]
                )
            elif rng.random() < (0.1 if column == "date_text" else 0.02):
                feed_row[column] = rng.choice(
                    _EDGE_CASE_DATES if column == "date_text" else _EDGE_CASE_INTEGERS
                )
    advertisers = [
        *ADVERTISERS,
        (None, "Nobody"),
        ("", None),
        ("007", "Bond\n& Co"),
        ("house", "House"),
        ("2", None),
    ]
    tables = make_feed_tables(files, advertisers)
    tables["feed_rows"].append(
        {**row(1, 1, 0), "src_file": "never_listed_2016-05-01.csv", "src_row": -(2**40)}
    )
    for file, header in zip(
        tables["feed_files"],
        [None, [], [None, "", *HEADER], ["date", *HEADER, "Clicks"]],
    ):
        file.update(
            header_names=header, arrived_at=tables["feed_files"][5]["arrived_at"]
        )
    tables |= (
        _make_edge_case_stored_tables(rng)
        | _make_edge_case_raw_tables(rng)
        | _make_edge_case_uploads(random.Random(seed))
    )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_edge_case_stored_tables(rng: random.Random) -> dict[str, list]:
    tables = make_loaded_tables(make_interdependent_files(rng, 12))
    for level in LEVELS:
        entities = tables[level.dimension]
        for entity in entities:
            entity.update(
                name=rng.choice(_EDGE_CASE_NAMES[1:]),
                ext_advertiser_id=rng.choice([1, 2, 7, 99]),
            )
            past_dates = [
                MAY_1 - day * SECONDS_PER_DAY + offset
                for day in range(1, 40)
                for offset in (0, 43200)
            ]
            for log_date in (0, -1, *rng.sample(past_dates, 35)):
                counters = [
                    rng.choice([0, 0, -4, 100, 110, 120, 130, 2**33]),
                    *(rng.randint(-1, 9) for _ in range(5)),
                ]
                tables[level.facts].append(
                    make_fact(level.name, entity[level.id], log_date, *counters)
                )
        tables[level.facts].append(make_fact(level.name, 5000, MAY_1, 1))
        entities.append(
            {**entities[0], level.id: 900, level.ext_id: 900, level.parent_id: 4000}
        )
    return tables


def _make_edge_case_raw_tables(rng: random.Random) -> dict[str, list]:
    headers = {
        "plain_2016-05-01.csv": HEADER,
        "reversed +%20 (1)_2016-05-02.csv": HEADER[::-1],
        "wider_2016-05-03.csv": ["Clicks", 'Spend, "net"', *HEADER, "clicks"],
        "narrow_2016-05-04.csv": HEADER[1:],
        "june_2016-06-05.csv": HEADER,
        "undated.csv": HEADER,
    }
    files = [
        {"file_name": name, "header_line": to_csv_text([header])[:-1]}
        for name, header in headers.items()
    ]
    files += [
        {"file_name": "zero_2016-05-07.csv"},
        {"file_name": "blank_2016-05-08.csv", "header_line": ""},
    ]
    lines, row_numbers = [], count(1, 3)
    for day, file in enumerate(files, 1):
        header = headers.get(file["file_name"], HEADER)
        rows = [
            row(
                1,
                1 + n % 2,
                n,
                date=f"5/{day}/2016",
                creative_name=rng.choice(_EDGE_CASE_NAMES),
            )
            for n in range(8)
        ]
        records = [
            [dict(zip(HEADER, feed_row.values())).get(name, "x") for name in header]
            for feed_row in rows
        ]
        records[0] += ["surplus", ""]
        records += [header, ["cut", "short"], [], [" "], ["End of report"]]
        csv_lines = [to_csv_text([record])[:-1] for record in records]
        rng.shuffle(csv_lines)
        lines += [
            {
                "src_row": next(row_numbers),
                "src_file": file["file_name"],
                "line_text": text,
            }
            for text in csv_lines
        ]
    return {"raw_files": files, "raw_lines": lines}


_ZONED_DATES = [
    "2016-03-13 02:00:00",
    "2016-03-13T07:00:00Z",
    " 2016-03-13T12:30:00+05:30 ",
    "2016-03-13T03:00:00",
]
_ZONED_DATES += [
    "2015-11-01 01:30:00",
    "3/13/2016",
    "2016-03-14T03:59:59Z",
    "2016-03-13T07:00:00+18:01",
]


def _make_edge_case_uploads(rng: random.Random) -> dict[str, list]:
    """Generate uploads that overwrite each other, including tied arrival times and names that Spark's reader skips."""
    names = [
        "_resend_2016-03-13.csv",
        ".sync_2016-03-12T06:00:00.csv",
        "d_2016-03-14.csv",
        "d_2016-02-29.csv",
        "a.csv",
    ]
    files, lines, row_numbers = [], [], count(1, 2)
    for index, date in enumerate(_ZONED_DATES * 2):
        name = names[index % 5] if index < 8 else f"{index}_2016-03-01.csv"
        upload = {"upload_id": 100 - index, "file_name": name}
        header = None if index == 6 else to_csv_text([HEADER])[:-1]
        arrived_at = datetime(2016, 3, 15, index // 7, tzinfo=UTC)
        files.append(
            {
                **upload,
                "arrived_at": arrived_at,
                "header_line": header,
                "crlf": index % 2 == 0,
            }
        )
        rows = [
            row(
                1,
                n // 2,
                n,
                10 * index,
                date,
                creative_name=rng.choice(["a\r", "b\r\nc"]),
            )
            for n in range(4)
        ]
        records = [
            to_csv_text([fields.values()], lineterminator="\r\n")[:-2]
            for fields in rows[index == 9 :]
        ] + [""]
        lines += [
            {**upload, "src_row": next(row_numbers), "line_text": text}
            for text in records
            if header
        ]
    return {"zone_files": files, "zone_lines": lines}
