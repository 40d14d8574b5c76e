"""Tests for the quality classifier, using held-out accuracy and a per-coordinate FTRL reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, xxhash64

from adtally.llm import jobs
from adtally.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    vectorize_texts,
    train_quality_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    read_sample_rows,
    table,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, label int"


def make_mixed_texts(count: int) -> list[str]:
    """Generate clean prose at odd indices and deliberately corrupted prose at even indices."""
    rng = random.Random(1)
    return [
        random_prose(rng, 30).replace(" ", " " if i % 2 else "$$ ")
        for i in range(count)
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out_ids)) for doc_id, label in labels.items()
    ]
    texts = [(row["doc_id"], row["text"]) for row in read_sample_rows("documents")]

    result = jobs.classify_quality(spark, SAMPLE_DIR).orderBy("doc_id").collect()
    flipped_result = jobs.classify_quality(
        spark, write_corpus(spark, tmp_path, documents=texts, labels=flipped_labels)
    )

    assert {
        row.doc_id for row in result if row.held_out and row.doc_id in labels
    } == held_out_ids
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in result
            if row.doc_id in held_out_ids and labels[row.doc_id] == label
        ]
        assert predictions.count(label) >= 0.95 * len(predictions)
    assert collect_sorted_by_id(flipped_result, "score") == pytest.approx(
        [row.score for row in result]
    )


def test_weights_match_reference_ftrl_proximal(spark):
    texts = make_mixed_texts(12)
    config = TrainingConfig(epochs=2, min_updates=1, feature_bits=10, l1=0.05)
    docs_df = make_documents(spark, texts)
    offsets, features, values = vectorize_texts(pa.array(texts), config)
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i: int) -> float:
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0.0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for (doc_id,) in (
        docs_df.orderBy(xxhash64("doc_id", "text")).select("doc_id").collect() * 2
    ):
        x = dict(
            zip(
                features[offsets[doc_id] : offsets[doc_id + 1]],
                values[offsets[doc_id] : offsets[doc_id + 1]],
            )
        )
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x))) - doc_id % 2
        )
        for i, gradient in ((i, error * x[i]) for i in x):
            z[i] += gradient - (
                math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += gradient**2

    model = train_quality_model(
        docs_df,
        table(spark, [(doc_id, doc_id % 2) for doc_id in range(12)], LABELS_SCHEMA),
        config,
    )

    assert model.weights == pytest.approx(
        [compute_weight(i) for i in range(1024)], abs=1e-4
    )
    assert 0 < np.count_nonzero(model.weights) < len(set(features))


def test_trains_on_sharded_capped_sample_and_scores_edge_case_rows(spark):
    texts = make_mixed_texts(300)
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (0, texts[0]), (None, texts[1])]
    docs_df = table(spark, rows, "doc_id long, text string").withColumns(
        {"label": lit("x"), "score": lit("x")}
    )
    labels_df = table(
        spark,
        [
            *((doc_id, doc_id % 2) for doc_id in range(200)),
            (1, 1),
            (None, 0),
            (2, None),
            (999, 1),
        ],
        LABELS_SCHEMA,
    )

    model = train_quality_model(
        docs_df,
        labels_df,
        TrainingConfig(max_examples=60, shard_examples=20, min_updates=100),
    )
    scored_rows = score_quality(docs_df, model).collect()

    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 and row.label == "x" for row in scored_rows
    )
    score_by_text = {row.text: row.score for row in scored_rows}
    assert [score_by_text[text] >= 0.5 for text in texts] == [False, True] * 150
    assert score_by_text[None] == score_by_text[""] and all(
        row.score == score_by_text[row.text] for row in scored_rows
    )


def test_vectorization_does_not_truncate_long_texts():
    prefix = random_prose(random.Random(1), 50_000)

    offsets, _, _ = vectorize_texts(
        pa.array([prefix, f"{prefix} an unusual ending"]),
        TrainingConfig(feature_bits=24),
    )

    assert np.diff(offsets)[1] > np.diff(offsets)[0]


def test_empty_training_set_gives_neutral_scores(spark):
    model = train_quality_model(
        make_documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )

    assert collect_sorted_by_id(
        score_quality(make_documents(spark, ["text", None]), model), "score"
    ) == [0.5, 0.5]
    assert score_quality(make_documents(spark, []), model).isEmpty()
