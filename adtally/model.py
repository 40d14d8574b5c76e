"""Data model for the delivery hierarchy, its counters and their table schemas.

An advertiser has campaigns, a campaign has orders and an order has creatives. Each of the three
lower levels has a dimension table, which maps external ids to surrogate keys, and a daily fact
table keyed by surrogate key and ``log_date`` (epoch seconds).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

COUNTERS = (
    "impression_count",
    "click_count",
    "viewed25_count",
    "viewed50_count",
    "viewed75_count",
    "viewed100_count",
)

# Maps each delivery column to its required name in the file header.
HEADER_NAMES = {
    "date_text": "Date",
    "ext_advertiser_id": "Advertiser ID",
    "ext_campaign_id": "Campaign ID",
    "campaign_name": "Campaign Name",
    "ext_order_id": "Order ID",
    "order_name": "Order Name",
    "ext_creative_id": "Creative ID",
    "creative_name": "Creative Name",
    "preview_url": "Creative Preview URL",
    "impression_count": "Impressions",
    "click_count": "Clicks",
    "viewed25_count": "25% Viewed",
    "viewed50_count": "50% Viewed",
    "viewed75_count": "75% Viewed",
    "viewed100_count": "100% Viewed",
}

ID_FIELDS = ("ext_advertiser_id", "ext_campaign_id", "ext_order_id", "ext_creative_id")
INTEGER_FIELDS = (*ID_FIELDS, *COUNTERS)
TEXT_FIELDS = ("campaign_name", "order_name", "creative_name", "preview_url")

# Rows are ordered by file name, then by their position in the file.
FEED_ORDER = ("src_file", "src_row")


@dataclass(frozen=True)
class HierarchyLevel:
    """One level of the hierarchy, with the names of its tables and columns.

    Rows for the same entity and date are summed at an ``additive`` level; otherwise the last row wins.
    """

    name: str
    parent: HierarchyLevel | None
    additive: bool

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def ext_id(self) -> str:
        return f"ext_{self.name}_id"

    @property
    def name_field(self) -> str:
        return f"{self.name}_name"

    @property
    def parent_id(self) -> str:
        """The dimension's foreign key to its parent. Advertisers have no surrogate key."""
        return self.parent.id if self.parent else "ext_advertiser_id"

    @property
    def parent_ext_id(self) -> str:
        return self.parent.ext_id if self.parent else "ext_advertiser_id"

    @property
    def lineage(self) -> tuple[HierarchyLevel, ...]:
        """The levels from the root down to and including this one."""
        return (*self.parent.lineage, self) if self.parent else (self,)

    @property
    def dimension(self) -> str:
        return f"dim_{self.name}"

    @property
    def facts(self) -> str:
        return f"{self.name}_daily"


CAMPAIGN = HierarchyLevel("campaign", parent=None, additive=True)
ORDER = HierarchyLevel("order", parent=CAMPAIGN, additive=True)
CREATIVE = HierarchyLevel("creative", parent=ORDER, additive=False)
LEVELS = (CAMPAIGN, ORDER, CREATIVE)
ADDITIVE_LEVELS = tuple(level for level in LEVELS if level.additive)

COUNTER_SCHEMA = ", ".join(f"{counter} bigint" for counter in COUNTERS)

STORED_SCHEMAS = {
    "dim_campaign": (
        "campaign_id bigint, ext_campaign_id bigint, name string, ext_advertiser_id bigint, advertiser_name string"
    ),
    "dim_order": "order_id bigint, ext_order_id bigint, name string, campaign_id bigint",
    "dim_creative": "creative_id bigint, ext_creative_id bigint, name string, preview_url string, order_id bigint",
    **{
        level.facts: f"{level.id} bigint, log_date bigint, {COUNTER_SCHEMA}"
        for level in LEVELS
    },
}

# DataFrames keyed by table name. Operators access only the tables they need.
Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DateStyle:
    """Date parsing options for a feed.

    Local times are interpreted in ``zone``. ``iso_times`` enables ``yyyy-MM-ddTHH:mm:ss``, with an optional ``Z`` or
    an offset such as ``-05:00``. ``extra_formats`` lists additional Spark datetime patterns to accept.
    """

    zone: str = "UTC"
    extra_formats: Sequence[str] = ()
    iso_times: bool = False


@dataclass(frozen=True)
class RawFiles:
    """Delivery files as unparsed CSV text.

    files: ``file_name`` and ``header_line``, which is null for an empty file; other columns are passed through.
    lines: ``src_file``, ``src_row`` and ``line_text``, one record without its line terminator.
    """

    files: DataFrame
    lines: DataFrame


@dataclass(frozen=True)
class Feed:
    """A directory of delivery files and its advertiser allow-list.

    files: ``file_name``, ``header_names``, ``arrived_at`` and, if known, ``n_bytes``.
    rows: ``src_file``, ``src_row`` (unique and increasing within a file) and the delivery columns as strings.
    advertisers: ``src_row``, ``ext_advertiser_id``, ``advertiser_name``, as entered in the allow-list.
    raw: the source CSV text of ``rows``, if any, so that a subset of rows can be read without parsing them all.
    """

    files: DataFrame
    rows: DataFrame
    advertisers: DataFrame
    dates: DateStyle = DateStyle()
    raw: RawFiles | None = None


class LoadStatus(StrEnum):
    """The outcome of loading a file. The first applicable status is reported, and only OK files modify any data."""

    BAD_HEADER = "BAD_HEADER"
    BAD_VALUE = "BAD_VALUE"
    ENTITY_COUNT = "ENTITY_COUNT"
    SUM_MISMATCH = "SUM_MISMATCH"
    OK = "OK"
