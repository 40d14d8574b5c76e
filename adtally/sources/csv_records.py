"""Read CSV records in parallel, including those with line breaks in quoted fields.

Spark's CSV source only supports such fields with ``multiLine``, which reads each file in a single task. This module
reads files once, as splittable text. A task cannot know whether its split starts inside a quoted field, so it
computes the start of each line's record for both cases. Per-split summaries then determine which case applies.
Only the lines of multiline records are shuffled for reassembly.
"""

from __future__ import annotations

import codecs
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnull,
    left,
    length,
    lit,
    nullif,
    sort_array,
    struct,
    when,
)

from adtally.functions.csv_text import has_odd_quotes, has_unclosed_quote
from adtally.functions.file_names import source_file_name
from adtally.scratch import SaveFn
from adtally.session import create_small_df
from adtally.shipping import ship_library
from adtally.sources.filesystem import RAW_LOCAL_FS_OPTIONS, Folder, escape_glob

# Only a line with an odd number of quotes can open or close a multiline record. If such a line cannot open a
# record, it always ends outside quotes, so a stray quote does not corrupt the quote state for the rest of the file.
_EVEN, _CLOSES, _MAY_OPEN = 0, 1, 2

# Sentinel values for a record's start line: the record starts in an earlier split, or it is a single-line record.
_EARLIER, _ALONE = -1, -2

_LABELLED_LINES_SCHEMA = "file string, split bigint, quotes int, line_text string, line bigint, if_outside bigint, if_inside bigint"
_SPLITS_SCHEMA = "file string, split bigint, src_file string, first_row bigint, open_since bigint, unclosed bigint"


def read_records(
    folder: Folder,
    names: Sequence[str],
    save: SaveFn,
    *,
    skip_first_line: bool = False,
    skip_bom: bool = False,
) -> DataFrame:
    """Read the non-empty records of a folder's UTF-8 files as ``src_row``, ``src_file`` and ``line_text``.

    ``src_row`` is the line number on which the record starts. Lines may end in LF or CRLF. An unclosed quote is
    treated as literal text. A byte order mark is part of the first record unless ``skip_bom`` is set.
    """
    spark = folder.spark
    if not names:
        return create_small_df(
            spark, [], "src_row bigint, src_file string, line_text string"
        )
    ship_library(spark)
    raw_lines, names_by_alias = _scan_lines(folder, names)
    lines = save(
        raw_lines.mapInArrow(
            partial(_label_lines, skip_first_line), _LABELLED_LINES_SCHEMA
        )
    )
    splits = create_small_df(
        spark, _compute_split_offsets(lines, names_by_alias), _SPLITS_SCHEMA
    )

    text = col("line_text")
    src_row = col("first_row") + col("line")
    local_start = when(isnull("open_since"), col("if_outside")).otherwise(
        col("if_inside")
    )
    record_start = when(local_start == _EARLIER, col("open_since")).when(
        local_start != _ALONE, col("first_row") + local_start
    )
    # Spark's reader strips the byte order mark, so restore it.
    bom_files = (
        []
        if skip_bom
        else [name for name in names if folder.read(name, 3) == codecs.BOM_UTF8]
    )
    has_bom = (src_row == 1) & col("src_file").isin(bom_files)
    numbered_lines = lines.join(splits, ["file", "split"]).select(
        src_row.alias("src_row"),
        "src_file",
        when(has_bom, concat(lit("\ufeff"), text)).otherwise(text).alias("line_text"),
        nullif(record_start, col("unclosed")).alias("opening"),
    )
    multiline_records = (
        numbered_lines.filter("opening IS NOT NULL")
        .groupBy("opening", "src_file")
        .agg(
            array_join(
                sort_array(collect_list(struct("src_row", "line_text")))["line_text"],
                "\n",
            )
        )
    )
    without_carriage_return = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    return (
        numbered_lines.filter("opening IS NULL")
        .drop("opening")
        .union(multiline_records)
        .filter(~text.isin("", "\r") & (col("src_row") > int(skip_first_line)))
        .withColumn("line_text", without_carriage_return)
    )


def _scan_lines(
    folder: Folder, names: Sequence[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the files' lines and a mapping from each aliased ``file`` to its original name.

    Spark ignores names that start with ``_`` or ``.``, and fails on names that contain a colon. Such files are
    mounted under safe aliases in a ViewFs mount table private to this scan, so they can still be read in place.
    """
    mount_table = uuid.uuid4().hex
    aliases = {
        name: f"{mount_table}-{index}-{re.sub('[^a-z0-9.]', '-', name)}"
        for index, name in enumerate(names)
        if name.startswith(("_", ".")) or ":" in name
    }
    options = {
        f"fs.viewfs.mounttable.{mount_table}.link./{alias}": folder.uri(name)
        for name, alias in aliases.items()
    }
    if aliases:
        options |= {
            "fs.viewfs.impl.disable.cache": "true",
            "fs.viewfs.enable.inner.cache": "false",
        } | RAW_LOCAL_FS_OPTIONS
    paths = [
        (
            f"viewfs://{mount_table}/{aliases[name]}"
            if name in aliases
            else f"{folder.path}/{name}"
        )
        for name in names
    ]

    line = col("value")
    quote_state = (
        when(~has_odd_quotes(line), _EVEN)
        .when(has_unclosed_quote(line), _MAY_OPEN)
        .otherwise(_CLOSES)
    )
    text_df = folder.spark.read.options(**options).text(
        [escape_glob(path) for path in paths], lineSep="\n"
    )
    lines = text_df.select(
        source_file_name(), "_metadata.file_block_start", quote_state, line
    )
    return lines.toDF("file", "split", "quotes", "line_text"), {
        alias: name for name, alias in aliases.items()
    }


def _label_lines(
    skip_first_line: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Number each split's lines and add their record's start line for a split starting outside or inside quotes."""
    for (_, split), chunks in groupby(
        _slice_batches_by_split(batches),
        key=lambda chunk: (chunk["file"][0], chunk["split"][0]),
    ):
        n_lines = 0
        open_since = {"if_outside": _ALONE, "if_inside": _EARLIER}
        for chunk in chunks:
            quote_states = chunk["quotes"].to_numpy().copy()
            if skip_first_line and split.as_py() == n_lines == 0:
                quote_states[0] = _EVEN
            labelled = chunk.append_column(
                "line", pa.array(np.arange(n_lines, n_lines + len(chunk)))
            )
            for start_col in open_since:
                starts, open_since[start_col] = _find_record_starts(
                    quote_states, n_lines, open_since[start_col]
                )
                labelled = labelled.append_column(start_col, pa.array(starts))
            n_lines += len(chunk)
            yield labelled


def _slice_batches_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.union1d(
            *(pc.run_end_encode(batch[name]).run_ends for name in ("file", "split"))
        ).tolist()
        yield from (batch[start:end] for start, end in zip([0, *ends], ends))


def _find_record_starts(
    quote_states: np.ndarray, first_line: int, open_since: int
) -> tuple[np.ndarray, int]:
    """Return the start line of each line's record, and of the record still open after the last line."""
    starts = np.empty(len(quote_states), np.int64)
    n_filled = 0
    for index in np.flatnonzero(quote_states).tolist():
        starts[n_filled : index + 1], n_filled = open_since, index + 1
        if open_since == _ALONE and quote_states[index] == _MAY_OPEN:
            starts[index] = open_since = first_line + index
        else:
            open_since = _ALONE
    starts[n_filled:] = open_since
    return starts, open_since


def _compute_split_offsets(
    lines: DataFrame, names_by_alias: dict[str, str]
) -> list[dict]:
    """Return each split's first line number in its file, and the start of the record open at that line, if any."""

    def get_open_record_start(start_col: str):
        return expr(
            f"max_by(if(quotes = {_EVEN} OR {start_col} = line, {start_col}, {_ALONE}), line) AS {start_col}"
        )

    summaries = lines.groupBy("file", "split").agg(
        count("*"),
        get_open_record_start("if_outside"),
        get_open_record_start("if_inside"),
    )
    return [
        {"file": file, "src_file": names_by_alias.get(file, file), **split}
        for file, file_summaries in groupby(
            sorted(summaries.collect()), key=lambda summary: summary.file
        )
        for split in _chain_file_splits(file_summaries)
    ]


def _chain_file_splits(summaries: Iterator[Row]) -> list[dict]:
    splits, first_row, open_since = [], 1, None
    for _, split, n_lines, if_outside, if_inside in summaries:
        splits.append(
            {"split": split, "first_row": first_row, "open_since": open_since}
        )
        open_record_start = if_outside if open_since is None else if_inside
        open_since = {_ALONE: None, _EARLIER: open_since}.get(
            open_record_start, first_row + open_record_start
        )
        first_row += n_lines
    return [{**split, "unclosed": open_since} for split in splits]
