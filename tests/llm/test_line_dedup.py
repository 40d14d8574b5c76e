"""Tests for the suffix array and line deduplication against brute-force Python implementations."""

from __future__ import annotations

import random
from collections import Counter
from itertools import takewhile

import pytest
from pyspark.sql.functions import lit

from adtally.llm import jobs
from adtally.llm.line_dedup import remove_repeated_lines
from adtally.llm.suffix_array import build_suffix_array, find_longest_previous_matches
from adtally.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    collect_sorted_by_id,
    make_documents,
    read_sample_rows,
    table,
)
from tests.support import assert_matches_sql, assert_same_rows


def find_longest_earlier_matches(sequences: list[list]) -> dict[tuple[int, int], int]:
    suffixes_by_symbol, matches = {}, {}
    for seq_idx, sequence in enumerate(sequences):
        for pos, symbol in enumerate(sequence):
            alignments = (
                zip(sequence[pos:], earlier)
                for earlier in suffixes_by_symbol.setdefault(symbol, [])
            )
            if lengths := [
                len(list(takewhile(lambda pair: pair[0] == pair[1], pairs)))
                for pairs in alignments
            ]:
                matches[seq_idx, pos] = max(lengths)
            suffixes_by_symbol[symbol].append(sequence[pos:])
    return matches


def reference_line_dedup(
    texts: list[str | None], min_chars: int = 50, min_lines: int = 1
) -> list[str | None]:
    lines = [[] if text is None else text.split("\n") for text in texts]
    removed = {
        (doc_idx, line_idx)
        for (doc_idx, start), length in find_longest_earlier_matches(lines).items()
        if length >= min_lines
        and sum(
            len(line.strip(" \t\v\f\r"))
            for line in lines[doc_idx][start : start + length]
        )
        >= min_chars
        for line_idx in range(start, start + length)
    }
    return [
        text
        and "\n".join(
            line
            for line_idx, line in enumerate(lines[doc_idx])
            if (doc_idx, line_idx) not in removed
        )
        for doc_idx, text in enumerate(texts)
    ]


def make_overlapping_sequences(
    rng: random.Random, alphabet: list, count: int
) -> list[list]:
    """Generate sequences over a small alphabet, partly copied from earlier ones so that repeats nest and overlap."""
    sequences = [rng.choices(alphabet, k=25)]
    for _ in range(count - 1):
        copied = rng.choice(sequences)[rng.randrange(4) :][: rng.randrange(30)]
        sequences.append(
            rng.choices(alphabet, k=rng.randrange(3))
            + copied
            + rng.choices(alphabet, k=rng.randrange(5))
        )
    return sequences


def test_suffixes_are_sorted_and_matched_across_many_blocks(spark):
    sequences = [
        *make_overlapping_sequences(random.Random(1), [-5, 0, 2**60], 40),
        [0] * 20,
        [0, 7, 0, 0, 8, -5],
    ]
    rows = [
        (key, pos, symbol)
        for key, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    symbols_df = table(spark, rows, "key long, place int, high long").selectExpr(
        "key", "place", "struct(high, 0L AS low) AS symbol"
    )
    symbol_counts = Counter(symbol for _, _, symbol in rows)
    suffixes = {
        (key, pos): list(
            takewhile(lambda symbol: symbol_counts[symbol] > 1, sequences[key][pos:])
        )
        for key, pos, symbol in rows
        if symbol_counts[symbol] > 1
    }
    sorted_suffixes = sorted(suffixes.values())

    suffix_array = build_suffix_array(symbols_df, materialize)
    matches_df = find_longest_previous_matches(suffix_array, materialize, block_bits=3)

    expected_ranks = [
        (*position, sorted_suffixes.index(suffix))
        for position, suffix in suffixes.items()
    ]
    assert_same_rows(
        suffix_array.suffixes.select("key", "place", "rank"), expected_ranks
    )
    assert_same_rows(
        matches_df,
        [
            (*position, n)
            for position, n in find_longest_earlier_matches(sequences).items()
        ],
    )


@pytest.mark.parametrize(("min_chars", "min_lines"), [(30, 1), (0, 3)])
def test_line_dedup_matches_brute_force(spark, min_chars, min_lines):
    lines = ["", "  ok  ", "a line of some length", "é" * 29]
    texts = [
        "\n".join(sequence[:14])
        for sequence in make_overlapping_sequences(random.Random(2), lines, 40)
    ] + EDGE_CASE_TEXTS * 2

    result = remove_repeated_lines(make_documents(spark, texts), min_chars, min_lines)

    assert collect_sorted_by_id(result, "clean_text") == reference_line_dedup(
        texts, min_chars, min_lines
    )


def test_sample_dedup_matches_brute_force_and_sql(spark):
    texts = [
        row["text"]
        for row in sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    ]

    result = jobs.dedupe_lines(spark, SAMPLE_DIR)

    assert collect_sorted_by_id(result, "text") == reference_line_dedup(texts)
    assert_matches_sql(result, jobs.DEDUPE_LINES_SQL, SAMPLE_DIR)


def test_line_repeated_thousands_of_times_is_kept_once(spark):
    line = "the very same line, which is long enough to count on its own"

    result = remove_repeated_lines(
        make_documents(spark, ["\n".join([line] * 5_000)])
    ).first()

    assert (result.clean_text, result.removed_runs) == (line, [(1, 5_000)])


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    line_x, line_y = "x" * 60, "y" * 60
    rows = [
        (None, line_x),
        (1, line_x),
        (2, line_y),
        (2, line_y),
        (2, f"{line_x}\nown"),
        (3, line_y),
    ]
    docs_df = table(spark, rows, "doc_id long, text string").withColumns(
        {"KEY": lit(7), "clean_text": lit(0)}
    )

    result = remove_repeated_lines(docs_df).select("doc_id", "clean_text", "KEY")

    assert_same_rows(
        result,
        [
            (None, line_x, 7),
            (1, "", 7),
            (2, line_y, 7),
            (2, line_y, 7),
            (2, "own", 7),
            (3, "", 7),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents(spark, [])).isEmpty()
