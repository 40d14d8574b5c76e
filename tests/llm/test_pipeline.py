"""End-to-end tests for the corpus pipeline on injected cases. The low-quality texts and credentials are fake."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, random_prose, table, write_corpus
from tests.llm.test_packing import encode_with_eos
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(1)
GOOD_TEXTS = [random_prose(RNG, 120) for _ in range(40)]
JUNK_TEXTS = [random_prose(RNG, 120).replace(" ", "### ") for _ in range(20)]
PLANTED_TEXTS = {
    100: GOOD_TEXTS[0],
    101: GOOD_TEXTS[1].replace(" ", " new ", 1),
    102: f"An opening of its own.\n{GOOD_TEXTS[2]}\nAn ending of its own.",
    103: f'{random_prose(RNG, 120)} token = "q8Zr1vXk3LmP" done.',
    104: random_prose(RNG, 120).replace(" ", "### "),
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    texts = dict(enumerate(GOOD_TEXTS + JUNK_TEXTS)) | PLANTED_TEXTS
    labels = [
        (doc_id, int(doc_id < len(GOOD_TEXTS)))
        for doc_id in range(len(GOOD_TEXTS + JUNK_TEXTS))
    ]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), documents=texts.items(), labels=labels
    )


def test_packed_tokens_reflect_every_stage(spark, corpus):
    packed_rows = corpus_pipeline.run(spark, corpus).collect()

    expected = dict(enumerate(GOOD_TEXTS))
    expected[102] = "An opening of its own.\nAn ending of its own."
    expected[103] = PLANTED_TEXTS[103].replace("q8Zr1vXk3LmP", "<SECRET>")
    assert_same_rows(
        [
            (piece.doc_id, np.frombuffer(piece.tokens, "<u4").tolist())
            for piece in packed_rows
        ],
        [(doc_id, encode_with_eos(text)) for doc_id, text in expected.items()],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_columns_with_edge_case_rows(spark, corpus, stage):
    texts = [
        *enumerate([*GOOD_TEXTS[:3], *PLANTED_TEXTS.values(), *EDGE_CASE_TEXTS]),
        (None, GOOD_TEXTS[5]),
        (0, GOOD_TEXTS[0]),
    ]
    extra_columns = ["score", "row", "key", "spans", "clean_text", "kept", "a.b"]
    docs_df = table(
        spark,
        [
            (doc_id, text, None, "web", text and len(text) or None)
            for doc_id, text in texts
        ],
        DOCUMENTS_SCHEMA,
    )
    docs_df = docs_df.withColumns({name: lit("mine") for name in extra_columns})

    result = stage(spark, docs_df, corpus)

    assert result.dtypes == docs_df.dtypes
    rows = result.collect()
    assert {GOOD_TEXTS[0], GOOD_TEXTS[1], GOOD_TEXTS[2], GOOD_TEXTS[5]} <= {
        row.text for row in rows
    }
    assert all(
        row[2:] == (None, "web", row.n_chars, *["mine"] * len(extra_columns))
        for row in rows
    )
    assert all((row.n_chars or 0) == len(row.text or "") for row in rows)


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=[], labels=[])
    ).isEmpty()
