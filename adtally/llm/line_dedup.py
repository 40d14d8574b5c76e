"""Deduplicate runs of lines within and across documents, keeping the first occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    length,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adtally.llm.suffix_array import build_suffix_array, find_longest_previous_matches
from adtally.llm.tasks import document_key, unique_column_name
from adtally.llm.text import WHITE_SPACE
from adtally.scratch import materialize, scratch_space


def remove_repeated_lines(
    docs_df: DataFrame, min_chars: int = 50, min_lines: int = 1
) -> DataFrame:
    """Add ``clean_text`` and ``removed_runs``, the removed line ranges (zero-based, end-exclusive).

    A run of consecutive lines is removed if it has at least ``min_lines`` lines and ``min_chars`` characters and
    an identical run starts earlier, in the same document or in one with a smaller ``doc_id``. A short duplicate
    line is therefore removed only as part of a longer duplicate run, and the first occurrence of a line is always
    kept. Text is split on line feeds and lines are compared exactly, using 128-bit hashes. Leading and trailing
    whitespace does not count towards ``min_chars``.

    Null and empty texts are unchanged, and a text with all its lines removed becomes empty. Null ids sort first.
    Rows with the same id are ordered by text hash; rows with the same id and text are treated as one document
    and get the same result. Other columns pass through unless their names collide with an output column.
    Empty input produces empty output.
    """
    with scratch_space(docs_df.sparkSession) as save:
        suffix_array = build_suffix_array(save(_explode_hashed_lines(docs_df)), save)
        runs_df = materialize(
            _find_duplicate_runs(
                find_longest_previous_matches(suffix_array, save), min_chars, min_lines
            )
        )

    join_key = unique_column_name(docs_df, "key")
    keyed_df = docs_df.drop("removed_runs", "clean_text").withColumn(
        join_key, document_key()
    )
    # Wrap the lines in an array so the text is split once per document instead of once per run.
    deduped_text = expr(r"""
        transform(array(split(text, '\n')), lines -> array_join(flatten(zip_with(
            array_prepend(removed_runs.end, 0), array_append(removed_runs.start, size(lines)),
            (after, before) -> slice(lines, after + 1, before - after))), '\n'))[0]
    """)
    output_columns = {
        "removed_runs": coalesce("removed_runs", array()),
        "clean_text": when(isnull("removed_runs"), col("text")).otherwise(deduped_text),
    }
    return (
        keyed_df.join(runs_df.withColumnRenamed("key", join_key), join_key, "left")
        .withColumns(output_columns)
        .drop(join_key)
    )


def _explode_hashed_lines(docs_df: DataFrame) -> DataFrame:
    """Explode each distinct document into one row per line, with ``key``, ``place``, ``symbol`` and ``chars``."""

    def build_line_struct(line):
        line_hash = struct(
            xxhash64(line).alias("high"), xxhash64(lit("low"), line).alias("low")
        )
        return struct(
            line_hash.alias("symbol"),
            length(btrim(line, lit(WHITE_SPACE))).alias("chars"),
        )

    hashed_df = docs_df.select(
        document_key().alias("key"),
        transform(split("text", "\n"), build_line_struct).alias("lines"),
    )
    lines_df = hashed_df.dropDuplicates(["key"]).select(
        "key", posexplode("lines").alias("place", "line")
    )
    return lines_df.select("key", "place", "line.*")


def _find_duplicate_runs(
    matches_df: DataFrame, min_chars: int, min_lines: int
) -> DataFrame:
    """Merge each document's matches that meet the length thresholds into disjoint line ranges.

    Every line within a match has its own match that extends at least as far. A match's last line can therefore
    be looked up by array index, and match end positions are non-decreasing.
    """
    cumulative_chars = expr("sum(chars) OVER (PARTITION BY key ORDER BY place)")
    sorted_lines = sort_array(
        collect_list(struct("place", "matched", "chars", "so_far"))
    )
    doc_lines_df = (
        matches_df.withColumn("so_far", cumulative_chars)
        .groupBy("key")
        .agg(sorted_lines.alias("lines"))
    )
    match_chars_sql = "lines[i + line.matched - 1].so_far - line.so_far + line.chars"
    long_matches_sql = f"filter(lines, (line, i) -> line.matched >= {min_lines:d} AND {match_chars_sql} >= {min_chars:d})"
    to_run_sql = "line -> struct(line.place AS start, line.place + line.matched AS end)"
    runs_df = doc_lines_df.selectExpr(
        "key", f"transform({long_matches_sql}, {to_run_sql}) AS runs"
    )
    starts_sql = (
        "filter(runs, (run, i) -> i = 0 OR get(runs, i - 1).end < run.start).start"
    )
    ends_sql = "filter(runs, (run, i) -> i = size(runs) - 1 OR get(runs, i + 1).start > run.end).end"
    merged_runs_sql = f"zip_with({starts_sql}, {ends_sql}, (a, b) -> struct(a AS start, b AS end)) AS removed_runs"
    return runs_df.filter("size(runs) > 0").selectExpr("key", merged_runs_sql)
