"""Tests for PII detection and redaction. All addresses and numbers in this module are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from adtally.llm import jobs
from adtally.llm.boosting import fit_trees
from adtally.llm.pii import find_personal_data, train_pii_model
from adtally.llm.pii_candidates import PII_PREFILTER_PATTERN, find_candidate_spans
from adtally.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    collect_sorted_by_id,
    make_documents,
    read_sample_rows,
    table,
    write_corpus,
)
from tests.support import assert_same_rows


def luhn_sum(digits: list[str]) -> int:
    return sum(
        sum(map(int, str(int(digit) * (1 + i % 2))))
        for i, digit in enumerate(reversed(digits))
    )


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0,
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 8 <= len(digits) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1.",
    "0255.",
    "256",
    "4111",
    "1111 1111 1111",
    "+",
    "-",
    " ",
    "(0)",
    "é🎬",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(
        generate_synthetic_examples(jobs.read_table(spark, SAMPLE_DIR, "documents"))
    )


def find_pattern_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def test_strict_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    texts = [row["text"] for row in read_sample_rows("documents")]
    n_sample_docs = len(texts)
    texts += [text and text[:2_000] for text in EDGE_CASE_TEXTS] + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=25)) for _ in range(2_000)
    ]

    result = jobs.scan_personal_data(
        spark, write_corpus(spark, tmp_path, documents=enumerate(texts))
    ).collect()

    assert len(result) == len(texts)
    for row in result:
        expected = find_pattern_spans(texts[row.doc_id])
        assert row[1:5] == tuple(
            sum(span.startswith(pii_type) for span in expected)
            for pii_type in PII_RULES
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert row.doc_id >= n_sample_docs or expected or not row.spans


def test_model_redacts_pii_missed_by_regexes_without_false_positives(spark, model):
    expected_redactions = {
        "write to jo.doe [at] example [dot] org today": "write to <EMAIL> today",
        "🎬 call (212) 555-0187.": "🎬 call <PHONE>.",
        "amex 3782 822463 10005, thanks": "amex <CARD>, thanks",
        "from 2001:db8::8a2e:7334 again": "from <IP> again",
        "ssn: 078-05-1120": "ssn: <SSN>",
        "pay DE89 3704 0044 0532 0130 00 soon": "pay <IBAN> soon",
    }
    non_pii_texts = [
        "on 2016-05-01 12:30:00",
        "order no. 482910573",
        "from 1939-1945",
        "pi is 3.14159265",
        "at 5.30 pm",
    ]

    redacted = collect_sorted_by_id(
        find_personal_data(
            make_documents(spark, [*expected_redactions, *non_pii_texts]), model
        ),
        "redacted_text",
    )

    assert redacted == [*expected_redactions.values(), *non_pii_texts]


def test_precision_and_recall_on_unseen_synthetic_examples(spark, model):
    eval_docs_df = jobs.read_table(spark, SAMPLE_DIR, "documents").withColumn(
        "doc_id", col("doc_id") + 10**6
    )
    rows = find_personal_data(
        generate_synthetic_examples(eval_docs_df, 2_000).withColumnRenamed(
            "spans", "truth"
        ),
        model,
    ).collect()

    expected, predicted = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("truth", "spans")
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_texts_rejected_by_prefilter_have_no_candidates():
    rng = random.Random(1)
    fragments = ["jo", " at ", "[AT]", " dot ", "(dot)", ".", " ", ":", "ab", "é"]

    for text in ("".join(rng.choices(fragments, k=6)) for _ in range(20_000)):
        assert re.search(PII_PREFILTER_PATTERN, text) or not list(
            find_candidate_spans(text)
        ), text


def test_boosted_trees_learn_feature_interaction_and_are_calibrated():
    rng = np.random.default_rng(1)
    features = rng.random((9_000, 3))
    true_probs = np.where((features[:, 0] > 0.4) ^ (features[:, 1] > 0.7), 0.9, 0.2)
    labels = rng.random(9_000) < true_probs

    trees = fit_trees(features[:5_000], labels[:5_000], n_trees=15).calibrated(
        features[5_000:7_000], labels[5_000:7_000]
    )

    assert (
        np.abs(trees.probabilities(features[7_000:]) - true_probs[7_000:]).mean() < 0.06
    )


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (0, None),
        (None, "word " * 100_000 + "jo@example.org"),
    ]
    docs_df = table(spark, rows, "doc_id long, text string").withColumns(
        {"spans": lit(1), "other": lit(2)}
    )

    result = find_personal_data(docs_df, model).select(
        "doc_id", "redacted_text", "other"
    )

    assert_same_rows(
        result,
        [
            (doc_id, text and text.replace("jo@example.org", "<EMAIL>"), 2)
            for doc_id, text in rows
        ],
    )


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert jobs.scan_personal_data(
        spark, write_corpus(spark, tmp_path, documents=[])
    ).isEmpty()
