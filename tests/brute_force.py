"""Pure-Python reference loader: for each file, copy the tables, apply it, reconcile totals, then commit or discard."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import UTC, datetime, tzinfo
from operator import itemgetter
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from adtally.model import (
    CAMPAIGN,
    COUNTERS,
    HEADER_NAMES,
    INTEGER_FIELDS,
    LEVELS,
    TEXT_FIELDS,
)

_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}
_ISO_TIME_PATTERN = (
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?"
)
_ZERO_COUNTERS = (0,) * len(COUNTERS)

NEW_YORK = ZoneInfo("America/New_York")


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_integer(text: str | None) -> int | None:
    is_valid = (
        re.fullmatch(r" *[+-]?[0-9]+ *", text or "") and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def parse_date(text: str | None, zone: tzinfo = UTC) -> int | None:
    text = (text or "").strip(" ")
    date_format = next(
        (
            fmt
            for pattern, fmt in _DATE_FORMATS.items()
            if re.fullmatch(pattern, text, re.ASCII)
        ),
        None,
    )
    try:
        return (
            int(datetime.strptime(text, date_format).replace(tzinfo=zone).timestamp())
            if date_format
            else None
        )
    except ValueError:
        return None


def parse_zoned_date(text: str | None) -> int | None:
    if not re.fullmatch(_ISO_TIME_PATTERN, (text or "").strip(" "), re.ASCII):
        return parse_date(text, NEW_YORK)
    try:
        parsed = datetime.fromisoformat(text.strip(" "))
    except ValueError:
        return None
    return int(parsed.replace(tzinfo=parsed.tzinfo or NEW_YORK).timestamp())


def parse_csv_record(record: str | None) -> list[str]:
    return next(csv.reader(io.StringIO(record or "", newline="")), [])


def read_sorted_uploads(data_dir: str) -> list[dict]:
    """Return the uploads in arrival order, each with its ``lines``."""
    lines = read_table(data_dir, "zone_lines")
    uploads = sorted(
        read_table(data_dir, "zone_files"),
        key=itemgetter("arrived_at", "file_name", "upload_id"),
    )
    return [
        {
            **u,
            "lines": [
                {**line, "src_file": u["file_name"]}
                for line in lines
                if line["upload_id"] == u["upload_id"]
            ],
        }
        for u in uploads
    ]


def _sum_counters(*vectors: tuple) -> tuple:
    return tuple(map(sum, zip(_ZERO_COUNTERS, *vectors)))


class ReferenceFeed:
    """An in-memory feed: files keyed by name, each with its rows in source order."""

    def __init__(self, files: list[dict], rows: list[dict], advertisers: list[dict]):
        self.files = {file["file_name"]: {**file, "rows": []} for file in files}
        for row in sorted(rows, key=lambda row: row["src_row"]):
            if row["src_file"] in self.files:
                self.files[row["src_file"]]["rows"].append(row)
        entries = sorted(advertisers, key=lambda entry: entry["src_row"])
        self.listed = {
            e["ext_advertiser_id"]: e["advertiser_name"] or ""
            for e in entries
            if e["ext_advertiser_id"]
        }

    @classmethod
    def read(cls, data_dir: str) -> ReferenceFeed:
        return cls(
            *(
                read_table(data_dir, name)
                for name in ("feed_files", "feed_rows", "advertiser_list")
            )
        )

    @classmethod
    def parse(
        cls, files: list[dict], lines: list[dict], advertisers: list[dict]
    ) -> ReferenceFeed:
        """Build a feed from raw CSV headers and records."""
        headers = {
            file["file_name"]: parse_csv_record(file["header_line"]) for file in files
        }
        rows = []
        for line in lines:
            if values := parse_csv_record(line["line_text"]):
                positions = {
                    name: index
                    for index, name in enumerate(headers.get(line["src_file"], []))
                }
                record = {
                    name: values[index]
                    for name, index in positions.items()
                    if index < len(values)
                }
                rows.append(
                    {
                        **line,
                        **{
                            column: record.get(name)
                            for column, name in HEADER_NAMES.items()
                        },
                    }
                )
        return cls(
            [
                {"file_name": name, "header_names": names}
                for name, names in headers.items()
            ],
            rows,
            advertisers,
        )

    def dated(self, pattern: str = r"\d{4}-\d\d-\d\d") -> list[str]:
        return sorted(
            name
            for name in self.files
            if name.endswith(".csv") and re.search(pattern, name)
        )

    def may(self) -> list[str]:
        return self.dated(r"2016-05-\d\d")

    def by_arrival(self) -> list[str]:
        return sorted(
            self.dated(), key=lambda name: (self.files[name]["arrived_at"], name)
        )


class ReferenceWarehouse:
    """The six tables in memory. Entities are keyed by (level, external id), facts by (level, surrogate id, date)."""

    def __init__(self, data_dir: str | None = None):
        self.entities = {}
        self.facts = {}
        self.faults = []
        for level in LEVELS if data_dir else ():
            for row in read_table(data_dir, level.dimension):
                attrs = (
                    row["name"],
                    row.get("preview_url"),
                    row[level.parent_id],
                    row.get("advertiser_name"),
                )
                self.entities[level, row[level.ext_id]] = (row[level.id], *attrs)
            for row in read_table(data_dir, level.facts):
                self.facts[level, row[level.id], row["log_date"]] = tuple(
                    row[counter] for counter in COUNTERS
                )

    def load(
        self, feed: ReferenceFeed, file_name: str, date_parser=parse_date
    ) -> tuple:
        """Load one file and return its load report row."""
        file = feed.files[file_name]
        allow_list = feed.listed
        allowed_rows = [
            _parse_row(row, allow_list, date_parser)
            for row in file["rows"]
            if row["ext_advertiser_id"] in allow_list
        ]
        row_counts = [len(file["rows"]), len(allowed_rows)]
        entity_counts = [
            len({row[level.ext_id] for row in allowed_rows}) for level in LEVELS
        ]
        if not set(HEADER_NAMES.values()) <= set(file["header_names"] or ()):
            status = "BAD_HEADER"
            row_counts = [None] * 2
            entity_counts = [None] * 3
        elif any(None in row.values() for row in allowed_rows):
            status, entity_counts = "BAD_VALUE", [None] * 3
        elif not entity_counts[0] < entity_counts[1] < entity_counts[2]:
            status = "ENTITY_COUNT"
        else:
            entities = self._registered(allowed_rows)
            facts = self._merged(allowed_rows, entities)
            unbalanced = _find_unbalanced_campaigns(entities, facts)
            status = "SUM_MISMATCH" if unbalanced else "OK"
            for (level, ext_id), (entity_id, *_) in entities.items():
                if level is CAMPAIGN and entity_id in unbalanced:
                    self.faults.append((file_name, ext_id, *unbalanced[entity_id]))
            if not unbalanced:
                self.entities, self.facts = entities, facts
        return file_name, status, *row_counts, *entity_counts, self.totals()[0]

    def totals(self) -> tuple:
        return _sum_counters(
            *(
                counters
                for (level, _, _), counters in self.facts.items()
                if level is CAMPAIGN
            )
        )

    def entity_rows(self) -> list[tuple]:
        return [
            (level.name, ext_id, *attrs)
            for (level, ext_id), attrs in self.entities.items()
        ]

    def fact_rows(self) -> list[tuple]:
        ext_ids = {
            (level, attrs[0]): ext_id
            for (level, ext_id), attrs in self.entities.items()
        }
        return [
            (
                level.name,
                entity_id,
                log_date,
                ext_ids.get((level, entity_id)),
                *counters,
            )
            for (level, entity_id, log_date), counters in self.facts.items()
        ]

    def _registered(self, rows: list[dict]) -> dict:
        entities = dict(self.entities)
        for level in LEVELS:
            max_id = max(
                (
                    attrs[0]
                    for (entity_level, _), attrs in entities.items()
                    if entity_level is level
                ),
                default=0,
            )
            for row in rows:
                if (level, row[level.ext_id]) not in entities:
                    max_id += 1
                    parent_ext_id = row[level.parent_ext_id]
                    entities[level, row[level.ext_id]] = (
                        max_id,
                        row[level.name_field],
                        None if level.additive else row["preview_url"],
                        (
                            entities[level.parent, parent_ext_id][0]
                            if level.parent
                            else parent_ext_id
                        ),
                        None if level.parent else row["advertiser_name"],
                    )
        return entities

    def _merged(self, rows: list[dict], entities: dict) -> dict:
        facts = {
            key: value
            for key, value in self.facts.items()
            if not (key[0].additive and key[2] == rows[0]["log_date"])
        }
        for level in LEVELS:
            for row in rows:
                key = level, entities[level, row[level.ext_id]][0], row["log_date"]
                counters = tuple(row[counter] for counter in COUNTERS)
                facts[key] = (
                    _sum_counters(facts.get(key, _ZERO_COUNTERS), counters)
                    if level.additive
                    else counters
                )
        return facts


def _parse_row(row: dict, allow_list: dict, date_parser) -> dict:
    return {
        "log_date": date_parser(row["date_text"]),
        "advertiser_name": allow_list[row["ext_advertiser_id"]],
        **{name: parse_integer(row[name]) for name in INTEGER_FIELDS},
        **{name: row[name] or "" for name in TEXT_FIELDS},
    }


def _find_unbalanced_campaigns(entities: dict, facts: dict) -> dict[int, list]:
    """Return the campaigns whose totals differ across the three levels, with the impressions at each level."""
    parent_ids = {(level, attrs[0]): attrs[3] for (level, _), attrs in entities.items()}
    counters_by_campaign = defaultdict(lambda: defaultdict(list))
    for (level, entity_id, _), counters in facts.items():
        current_level = level
        while current_level.parent:
            current_level, entity_id = current_level.parent, parent_ids.get(
                (current_level, entity_id)
            )
        if level is CAMPAIGN or (CAMPAIGN, entity_id) in parent_ids:
            counters_by_campaign[entity_id][level].append(counters)
    level_totals = {
        campaign: [
            _sum_counters(*by_level[level]) if level in by_level else None
            for level in LEVELS
        ]
        for campaign, by_level in counters_by_campaign.items()
    }
    return {
        campaign: [total and total[0] for total in totals]
        for campaign, totals in level_totals.items()
        if len(set(totals)) > 1
    }
