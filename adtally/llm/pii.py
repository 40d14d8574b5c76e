"""Detect and redact PII by scoring high-recall candidate spans with boosted trees and calibrated thresholds."""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from adtally.llm.boosting import BoostedTrees, fit_trees
from adtally.llm.pii_candidates import (
    PII_PREFILTER_PATTERN,
    KINDS,
    find_candidate_spans,
    features,
    find_strict_spans,
)
from adtally.llm.spans import Span, redact, with_findings
from adtally.llm.tasks import bounded_sample, with_arrow_columns
from adtally.scratch import scratch_space

_SCORING_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class PiiModel:
    """A PII classifier. ``thresholds`` maps each kind to the minimum calibrated probability required for redaction."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]


def train_pii_model(
    examples: DataFrame, max_candidates: int = 20_000, min_precision: float = 0.97
) -> PiiModel:
    """Train a model on rows of ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``end``).

    A candidate is labelled positive if it exactly matches a ground-truth span. At most ``max_candidates`` are used.
    Candidates from a quarter of the texts are held out to calibrate the probabilities and to select, per kind, the
    lowest threshold of at least 0.5 that reaches ``min_precision``. Null texts and null spans are treated as empty.
    """
    schema = "candidates array<struct<kind: string, features: array<float>, right: boolean, passage: long>>"
    with scratch_space(examples.sparkSession) as save:
        labelled = with_arrow_columns(
            examples, _label_candidates, schema, col("text"), col("spans")
        )
        sample = bounded_sample(
            save(labelled.select(inline("candidates"))),
            max_candidates,
            "passage",
            "features",
        )
        kinds, feature_vectors, labels, text_hashes = (
            column.to_numpy() for column in sample.toArrow().columns
        )
    held_out = text_hashes % 4 == 0
    if held_out.all() or not held_out.any():
        raise ValueError(
            "too few examples with candidates to both fit and calibrate a model"
        )
    feature_matrix = np.stack(feature_vectors)
    trees = fit_trees(feature_matrix[~held_out], labels[~held_out]).calibrated(
        feature_matrix[held_out], labels[held_out]
    )

    def select_threshold(kind: str) -> float:
        mask = held_out & (kinds == kind)
        scores = trees.probabilities(feature_matrix[mask])
        thresholds = np.linspace(0.5, 0.99, 50).tolist()
        valid_thresholds = (
            t
            for t in thresholds
            if labels[mask][scores >= t].sum() >= min_precision * (scores >= t).sum()
        )
        return next(valid_thresholds, thresholds[-1])

    return PiiModel(trees, {kind: select_threshold(kind) for kind in KINDS})


def find_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``spans``, sorted by ``KINDS`` order and then by start, and ``redacted_text``, without a shuffle.

    Strict matches are always included, with a null score. Candidates that reach their kind's threshold are then
    added in descending score order, unless they overlap a selected span; ties go to the earlier span, then the
    longer one. Each span is replaced with a placeholder for its kind, such as ``<EMAIL>``.

    Texts are scanned in full. Null or empty texts have no spans and are left unchanged. Rows are processed
    independently, so duplicates and null ids need no special handling. Other columns pass through unless their
    names collide with an output column. Empty input returns an empty DataFrame.
    """
    return with_findings(docs, partial(_scan_texts, model))


def _label_candidates(texts: pa.Array, true_spans: pa.Array) -> dict:
    def label_text(text: str | None, spans: list[dict] | None) -> list[tuple]:
        text, ground_truth = text or "", {
            Span(span["kind"], span["start"], span["end"])
            for span in spans or []
            if span
        }
        text_hash = zlib.crc32(text.encode())
        return [
            (
                span.kind,
                list(map(float, features(text, span))),
                span in ground_truth,
                text_hash,
            )
            for span in find_candidate_spans(text)
        ]

    return {
        "candidates": list(map(label_text, texts.to_pylist(), true_spans.to_pylist()))
    }


def _scan_texts(model: PiiModel, texts: pa.Array) -> dict:
    findings = {}
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        selected_spans = []
        covered_mask = np.zeros(len(text), bool)
        predicted_spans = sorted(
            _predict_spans(model, text),
            key=lambda span: (-span.score, span.start, -span.end),
        )
        for span in [*find_strict_spans(text), *predicted_spans]:
            if span.score is None or not covered_mask[span.start : span.end].any():
                selected_spans.append(span)
                covered_mask[span.start : span.end] = True
        if selected_spans:
            selected_spans.sort(key=lambda span: (KINDS.index(span.kind), span.start))
            findings[row_idx] = selected_spans, redact(text, selected_spans)
    return findings


def _predict_spans(model: PiiModel, text: str) -> Iterator[Span]:
    for spans in batched(find_candidate_spans(text), _SCORING_BATCH_SIZE):
        scores = model.trees.probabilities(
            np.array([features(text, span) for span in spans], np.float32)
        )
        for span, score in zip(spans, scores.tolist()):
            if score >= model.thresholds[span.kind]:
                yield span._replace(score=score)
