"""Test BPE dropout against the SentencePiece library and with encode/decode round trips."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from adtally.llm import jobs, sentence_pieces
from adtally.llm.piece_vocabulary import PieceVocabulary
from adtally.llm.sentence_pieces import decode_pieces, encode_pieces
from adtally.llm.tasks import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    collect_sorted_by_id,
    make_documents,
    random_prose,
    read_sample_rows,
    table,
)

REFERENCE_PROCESSOR = SentencePieceProcessor(
    model_file=resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
)
VOCABULARY = PieceVocabulary(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL))
TEXTS = [row["text"] for row in read_sample_rows("documents")[:100]]


def encode(texts: list[str | None], dropout: float) -> list:
    keys = pa.array(range(len(texts)), pa.int64())
    return sentence_pieces._encode(
        VOCABULARY, dropout, pa.array(texts, pa.string()), keys
    )["ids"].to_pylist()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("the ar\r\n;){é日🎬1") | st.text().filter(lambda text: "▁" not in text),
        min_size=1,
    )
)
def test_token_ids_match_sentencepiece_without_dropout(texts):
    assert encode(texts, 0) == REFERENCE_PROCESSOR.encode(texts)


def test_document_token_ids_match_sentencepiece_without_dropout(spark):
    texts = [
        text for text in TEXTS + EDGE_CASE_TEXTS if text is not None and "▁" not in text
    ]

    assert collect_sorted_by_id(
        encode_pieces(make_documents(spark, texts), VOCABULARY, dropout=0), "ids"
    ) == REFERENCE_PROCESSOR.encode(texts)


def test_vectorized_and_heap_encoders_drop_the_same_merges(monkeypatch):
    vectorized_ids = encode(TEXTS[:20], 0.3)
    monkeypatch.setattr(sentence_pieces, "_WIDTHS", (2,))

    assert encode(TEXTS[:20], 0.3) == vectorized_ids


def test_token_count_increases_with_dropout_up_to_character_level():
    text = random_prose(random.Random(1), 2_000)
    token_counts = [len(encode([text], dropout)[0]) for dropout in (0, 0.1, 0.5, 1)]

    assert (
        token_counts == sorted(set(token_counts)) and token_counts[-1] == len(text) + 1
    )


def test_merges_are_skipped_at_dropout_rate():
    assert len(encode([" ".join("a" * 20_000)], 0.25)[0]) == pytest.approx(
        25_000, rel=0.01
    )


def test_texts_round_trip_with_decode_pieces_and_sentencepiece(spark):
    texts = TEXTS + EDGE_CASE_TEXTS
    docs_df = make_documents(spark, texts).withColumns(
        {"ids": lit("clash"), "computed": lit(1)}
    )

    decoded_df = decode_pieces(
        encode_pieces(docs_df, VOCABULARY, dropout=0.3), VOCABULARY
    )

    assert collect_sorted_by_id(decoded_df, "decoded_text") == texts and set(
        collect_sorted_by_id(decoded_df, "computed")
    ) == {1}
    assert [
        None if ids is None else REFERENCE_PROCESSOR.decode(ids) or ""
        for ids in collect_sorted_by_id(decoded_df, "ids")
    ] == texts


def test_segmentations_vary_with_seed_and_document_but_not_with_partitioning(spark):
    docs_df = table(
        spark,
        [(doc_id, TEXTS[0]) for doc_id in (1, 1, 2, None, None)],
        "doc_id long, text string",
    )

    def get_segmentations(df, seed: int) -> set[tuple]:
        return {
            tuple(row.ids) for row in encode_pieces(df, VOCABULARY, seed=seed).collect()
        }

    assert len(get_segmentations(docs_df, 1)) == 3
    assert get_segmentations(docs_df, 1) == get_segmentations(docs_df.coalesce(1), 1)
    assert not get_segmentations(docs_df, 1) & get_segmentations(docs_df, 2)


def test_decode_handles_special_and_invalid_token_ids(spark):
    ids = [
        1,
        *REFERENCE_PROCESSOR.encode("hi"),
        REFERENCE_PROCESSOR.piece_to_id("<0xFF>"),
        None,
        10**6,
        2,
    ]

    decoded_df = decode_pieces(
        table(spark, [(0, ids)], "doc_id long, ids array<int>"), VOCABULARY
    )

    assert collect_sorted_by_id(decoded_df, "decoded_text") == ["hi� ⁇  ⁇ "]


def test_sample_round_trips_and_empty_input_returns_no_rows(spark):
    assert all(
        collect_sorted_by_id(jobs.encode_with_dropout(spark, SAMPLE_DIR), "round_trip")
    )
    assert decode_pieces(
        encode_pieces(make_documents(spark, []), VOCABULARY), VOCABULARY
    ).isEmpty()
