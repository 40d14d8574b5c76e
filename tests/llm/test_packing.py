"""Tests for sequence packing, using document round trips and a reference Karmarkar-Karp differencing method."""

from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from adtally.llm import jobs
from adtally.llm.packing import (
    assemble_sequences,
    split_items_into_gaps,
    partition_by_differencing,
    pack_windows,
    pack_pieces,
    tokenize_into_pieces,
)
from adtally.llm.tasks import resolve_tokenizer_path
from adtally.llm.token_encoder import TokenEncoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    make_documents,
    random_prose,
    read_sample_rows,
    table,
    write_corpus,
)
from tests.support import assert_same_rows

TOKENIZER_PATH = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)


def encode_with_eos(text: str | None) -> list[int]:
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_with_small_cache_matches_tokenizer(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = TokenEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), slot_bits=8
    )
    texts = (
        [row["text"] for row in read_sample_rows("documents")[:60]]
        + EDGE_CASE_TEXTS
        + ["it 's e ́ ΟΔΟΣ <|endoftext|>."]
    )

    for start in range(0, len(texts), 3):
        ids, offsets = encoder.encode(pa.array(texts[start : start + 3], pa.string()))

        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts[start : start + 3]
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("count", [1, 2, 3, 7, 50])
def test_partition_loads_match_reference_differencing(count):
    lengths = random.Random(count).sample(range(1, 10**9), 40)
    load_tuples = [[0] * (count - 1) + [length] for length in lengths]
    while len(load_tuples) > 1:
        *load_tuples, left, right = sorted(
            load_tuples, key=lambda loads: loads[-1] - loads[0]
        )
        load_tuples.append(sorted(a + b for a, b in zip(left, reversed(right))))

    assert [
        load for load, _ in partition_by_differencing(dict(enumerate(lengths)), count)
    ] == [load for load in load_tuples[0] if load]


def test_window_count_increases_on_overflow():
    assert [
        load
        for load, _ in partition_by_differencing(dict(enumerate([8, 7, 6, 5, 4])), 2)
    ] == [14, 16]
    assert [len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [
        2,
        3,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack_windows([5], 4)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_each_item_is_assigned_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 20)

    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[item] for item in window) <= 20 for window in windows)


def test_overflowing_windows_are_rebalanced_before_adding_windows():
    rng = random.Random(0)
    lengths = [min(round(rng.lognormvariate(6.4, 0.9)) + 1, 4096) for _ in range(2_000)]
    min_windows = math.ceil(sum(lengths) / 4096)

    assert (
        partition_by_differencing(dict(enumerate(lengths)), min_windows + 2)[-1][0]
        > 4096
    )
    assert len(pack_windows(lengths, 4096)) <= min_windows + 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_gap_filling_preserves_tokens_and_minimizes_window_count(lengths):
    min_windows = math.ceil(sum(lengths) / 20)

    windows = split_items_into_gaps(pack_windows(lengths, 20), lengths, 20, min_windows)

    tokens = [
        (item, start + pos)
        for parts in windows
        for item, start, length in parts
        for pos in range(length)
    ]
    assert sorted(tokens) == [
        (item, pos) for item, length in enumerate(lengths) for pos in range(length)
    ]
    assert len(windows) == min_windows and all(
        sum(part.length for part in parts) <= 20 for parts in windows
    )
    assert all(part.length for parts in windows for part in parts)


def test_sample_is_packed_losslessly_with_little_padding(spark):
    ids_by_doc = {
        row["doc_id"]: np.array(encode_with_eos(row["text"]), "<u4")
        for row in read_sample_rows("documents")
    }

    result = jobs.pack_documents(spark, SAMPLE_DIR).collect()

    chunks = [
        (i, start, ids[start : start + 4096], len(ids))
        for i, ids in ids_by_doc.items()
        for start in range(0, len(ids), 4096)
    ]
    expected = [
        (doc_id, start, len(piece), zlib.crc32(piece), total)
        for doc_id, start, piece, total in chunks
    ]
    assert_same_rows([row[:5] for row in result], expected)
    sequences = defaultdict(list)
    for row in sorted(result, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, length = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and length <= 4096
    assert sum(map(len, ids_by_doc.values())) >= 0.99 * 4096 * len(sequences)


def test_multi_group_packing_preserves_all_rows_including_edge_cases(spark):
    rng = random.Random(1)
    texts = [
        random_prose(rng, rng.randrange(1, 30)) for _ in range(150)
    ] + EDGE_CASE_TEXTS[:7]
    rows = [*enumerate(texts), (None, "x"), (None, "x")]
    docs_df = table(spark, rows, "doc_id long, text string").withColumn(
        "start", lit("clash")
    )
    pieces_df = tokenize_into_pieces(docs_df, TOKENIZER_PATH, 2, 50).withColumns(
        {"group": lit("mine"), "offset": lit("clash")}
    )

    packed_df = pack_pieces(pieces_df, 50, group_pieces=40)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 50, pad_id=70_000).collect()
    }

    assert sorted(sequences) == list(range(len(sequences)))
    tokens = {
        sequence_id: np.frombuffer(row.tokens, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }
    actual = [
        (p.doc_id, p.start, tokens[p.sequence_id][p.offset :][: p.length], p.group)
        for p in packed_df.collect()
    ]
    encoded_docs = [(doc_id, encode_with_eos(text)) for doc_id, text in rows]
    assert_same_rows(
        actual,
        [
            (i, start, ids[start : start + 50], "mine")
            for i, ids in encoded_docs
            for start in range(0, len(ids), 50)
        ],
    )
    for sequence_id, row in sequences.items():
        assert tokens[sequence_id][row.length :] == (
            [] if row.length.bit_count() == 1 else [70_000] * (50 - row.length)
        )
    assert_same_rows(pack_pieces(pieces_df.coalesce(1), 50, group_pieces=40), packed_df)


def test_documents_just_over_half_sequence_length_are_split_instead_of_padded(
    spark, tmp_path
):
    text = " ".join(str(i % 10) for i in range(2_200))
    ids = np.array(encode_with_eos(text), "<u4")
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(doc_id, text) for doc_id in [*range(199), None]]
    )

    result = jobs.pack_documents(spark, corpus_dir).collect()

    assert 2_048 < len(ids) < 2_400
    assert all(
        row.ids_crc32 == zlib.crc32(ids[row.start :][: row.length]) for row in result
    )
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(result, key=lambda row: row.start):
        assert row.start == doc_lengths[row.doc_id]
        doc_lengths[row.doc_id] += row.length
    for row in sorted(result, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        list(doc_lengths.values()) == [len(ids)] * 200
        and max(sequence_lengths.values()) <= 4096
    )
    assert 200 * len(ids) >= 0.98 * 4096 * len(sequence_lengths)
    assert sum(row.length == len(ids) for row in result) == len(sequence_lengths)


def test_split_pieces_reassemble_into_original_tokens(spark):
    texts = [" ".join(str((start + i) % 10) for i in range(29)) for start in range(20)]

    packed_rows = pack_pieces(
        tokenize_into_pieces(make_documents(spark, texts), TOKENIZER_PATH, 2, 50),
        50,
        max_padding=0.0,
    ).collect()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.tokens, "<u4").tolist()
    assert tokens_by_doc == dict(enumerate(map(encode_with_eos, texts)))
    assert {piece.sequence_id for piece in packed_rows} == set(range(12))


def test_empty_input_returns_no_sequences(spark):
    assert assemble_sequences(
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), TOKENIZER_PATH, 2, 8), 8
        ),
        8,
        0,
    ).isEmpty()
