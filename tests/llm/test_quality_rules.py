"""Tests for line-level cleaning followed by document quality filtering. The low-quality lines are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import lit

from adtally.llm import jobs
from adtally.llm.quality_rules import QualityRules, clean_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    read_sample_rows,
    table,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows

BODY = random_prose(random.Random(1), 60)


def counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_counts_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    texts = [row["text"] for row in read_sample_rows("documents")] + EDGE_CASE_TEXTS * 2
    texts += [
        "".join(rng.choices(["a ", "a ", "é<\n", "\n", "\t"], k=rng.randrange(90)))
        for _ in range(200)
    ]

    result = jobs.apply_quality_rules(
        spark, write_corpus(spark, tmp_path, documents=enumerate(texts))
    ).collect()

    assert_same_rows(
        [row[:7] for row in result],
        [(doc_id, *counts(text)) for doc_id, text in enumerate(texts)],
    )
    assert not any(row.kept and row.base_failed for row in result)


def test_each_rule_removes_only_matching_lines(spark):
    navigation = ["Home | News | About us", "Shop » Shoes » Red ones.", " Read more… "]
    boilerplate = ["© 2020 Example. All Rights Reserved.", "Thank you."]
    punctuation = [
        "a heading without an end",
        "BUY!! NOW!! CHEAP.!!",
        "what### a$$$ mess.",
    ]
    valid_lines = [
        BODY,
        "",
        "Thank you.",
        "Wow!",
        "It rose 5% to $3 | more or less.",
        "日本語です。",
        'She said "no."',
        "",
    ]
    lines = [
        navigation[0],
        *valid_lines[:3],
        *boilerplate,
        *punctuation,
        *valid_lines[3:],
        *navigation[1:],
    ]

    row = clean_lines(make_documents(spark, ["\n".join(lines)])).first()

    assert row.clean_text == "\n".join(valid_lines) and row.kept
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == (3, 2, 3)
    assert row.lost_chars == len(
        "".join(navigation + boilerplate + punctuation).replace(" ", "")
    )


def test_rejects_document_when_more_than_half_its_text_is_removed(spark):
    n_body_chars = len(BODY.replace(" ", ""))
    docs_df = make_documents(
        spark,
        [
            f"{BODY}\n{'x' * n_body_chars}",
            f"{BODY}\n{'x' * (n_body_chars + 1)}",
            BODY.replace(".", ""),
        ],
    )

    assert collect_sorted_by_id(clean_lines(docs_df), "kept") == [True, False, False]
    assert collect_sorted_by_id(
        clean_lines(docs_df, QualityRules(boilerplate_phrases=())), "clean_text"
    ) == [BODY, BODY, ""]


def test_keeps_high_quality_and_rejects_low_quality_sample_documents(spark):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}

    labelled_rows = [
        row
        for row in jobs.apply_quality_rules(spark, SAMPLE_DIR).collect()
        if row.doc_id in labels
    ]

    assert all(
        row.kept or row.base_failed for row in labelled_rows if labels[row.doc_id]
    )
    low_quality_kept_flags = [
        row.kept for row in labelled_rows if not labels[row.doc_id]
    ]
    assert sum(low_quality_kept_flags) <= 0.05 * len(low_quality_kept_flags)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(None, BODY), (1, None), (1, None), (2, "")]
    docs_df = table(spark, rows, "doc_id long, text string").withColumns(
        {"KEPT": lit("x"), "computed": lit(3)}
    )

    result = clean_lines(docs_df).select("doc_id", "clean_text", "kept", "computed")

    assert_same_rows(result, [(doc_id, text, text == BODY, 3) for doc_id, text in rows])
    assert clean_lines(make_documents(spark, [])).isEmpty()
