"""Export stored creative facts as daily CSV files in the feed's format, for replay or handoff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from adtally.functions.days import log_day
from adtally.model import CAMPAIGN, CREATIVE, HEADER_NAMES, ORDER, Tables
from adtally.sources.named_files import write_named_files

_RFC_4180_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_delivery_rows(tables: Tables) -> DataFrame:
    """Return the creative facts that join to a campaign, with their full hierarchy and daily file name."""
    campaigns, orders, creatives = (
        tables[level.dimension].withColumnRenamed("name", level.name_field)
        for level in (CAMPAIGN, ORDER, CREATIVE)
    )
    hierarchy = creatives.join(orders.join(campaigns, CAMPAIGN.id), ORDER.id)
    return (
        tables[CREATIVE.facts]
        .join(hierarchy, CREATIVE.id)
        .withColumn(
            "date_text",
            expr(
                "string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + log_date * INTERVAL 1 SECOND)"
            ),
        )
        .select(
            concat(lit("delivery_"), log_day().cast("string"), lit(".csv")).alias(
                "src_file"
            ),
            *HEADER_NAMES,
        )
    )


def write_delivery_files(
    rows: DataFrame, folder: str, in_parts: bool = False
) -> list[str]:
    """Write delivery rows to one CSV file per ``src_file``, sorted by creative and date, and return the file names.

    Each file is written by a single task. For days too large for one task, ``in_parts`` instead writes each name
    in parallel as a folder of evenly sized CSV part files, each with a header.
    """
    renamed_df = rows.select(
        col("src_file").alias("file_name"),
        *(col(c).alias(n) for c, n in HEADER_NAMES.items()),
    )
    partitioned_df = (
        renamed_df.hint("rebalance", "file_name")
        if in_parts
        else renamed_df.repartition("file_name")
    )
    writer = (
        partitioned_df.sortWithinPartitions("file_name", "Creative ID", "Date")
        .write.format("csv")
        .options(**_RFC_4180_OPTIONS)
    )
    return write_named_files(rows.sparkSession, writer, folder, in_parts)
