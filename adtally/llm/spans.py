"""Detected text spans and their redaction. Offsets are in code points and end-exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from adtally.llm.tasks import with_arrow_columns

_FINDINGS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double>>, redacted_text string"


class Span(NamedTuple):
    """A detected span. ``score`` is the model score, or None for a pattern-based match."""

    kind: str
    start: int
    end: int
    score: float | None = None


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and labelled with the first span's kind."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def with_findings(
    docs: DataFrame, detect: Callable[[pa.Array], Mapping[int, tuple[list[Span], str]]]
) -> DataFrame:
    """Add ``spans`` and ``redacted_text``. ``detect`` returns both, keyed by row index, for texts with findings."""

    def compute_columns(texts: pa.Array) -> dict:
        findings = detect(texts)
        spans, redacted = zip(
            *(findings.get(row, ([], None)) for row in range(len(texts)))
        )
        return {"spans": spans, "redacted_text": redacted}

    scanned_df = with_arrow_columns(
        docs, compute_columns, _FINDINGS_SCHEMA, col("text")
    )
    return scanned_df.withColumn("redacted_text", coalesce("redacted_text", "text"))
