"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

A text is first split into characters. Adjacent symbols that form a vocabulary piece are merge candidates, processed
by descending piece score and then left to right. With dropout (Provilkov et al., "BPE-Dropout", 2020) a candidate
is skipped when a hash of the seed, the document, its position and its piece falls below the dropout rate.
A text therefore has many possible segmentations, but task retries are deterministic.
"""

from __future__ import annotations

import heapq
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from adtally.llm.piece_vocabulary import NO_PIECE, PieceVocabulary
from adtally.llm.tasks import with_arrow_columns
from adtally.llm.text import to_list_array, mix64, counts_to_offsets, concat_ranges

# Words are padded to one of these widths and merged in vectorised batches. Longer words each use their own heap.
_WIDTHS = (4, 8, 12, 20, 64)
_PLACE_BITS = 6


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    dropout: float = 0.1,
    seed: int = 0,
    verify: bool = False,
) -> DataFrame:
    """Add ``ids``, the piece ids of the full ``text``, without a shuffle. Use a different ``seed`` for each epoch.

    A ``dropout`` of 0 matches SentencePiece's ids, and 1 yields single characters. A literal U+2581, which
    SentencePiece would convert to a space, is encoded as bytes so that encoding is lossless. ``verify`` decodes
    the ids in the same pass and adds ``round_trip``, which is true if the result equals the input text.

    Empty text yields no ids and null text yields null. Rows with the same ``doc_id`` (including null) and text get
    the same ids. Other columns are preserved unless they share an output column's name. Empty input returns no rows.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")
    doc_key = xxhash64(lit(seed).cast("long"), "doc_id")
    encode, extra_fields = (
        (_encode_and_verify, ", round_trip boolean") if verify else (_encode, "")
    )
    return with_arrow_columns(
        docs,
        partial(encode, vocabulary, dropout),
        f"ids array<int>{extra_fields}",
        col("text"),
        doc_key,
    )


def decode_pieces(encoded_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded_text`` column, without a shuffle.

    A null array decodes to null. Control ids produce no output, null or out-of-range ids map to the unknown piece,
    and invalid UTF-8 becomes U+FFFD. Other columns are preserved; an existing ``decoded_text`` is overwritten.
    """
    return with_arrow_columns(
        encoded_df, partial(_decode, vocabulary), "decoded_text string", col("ids")
    )


def should_drop_merge(
    keys: np.ndarray, pieces: np.ndarray, dropout: float
) -> np.ndarray:
    """Return a mask of the merges into ``pieces`` to skip. Each key is the document key plus the boundary position."""
    random_values = mix64(
        keys + (pieces.astype(np.uint64) << np.uint64(40))
    ) >> np.uint64(32)
    return random_values < np.uint64(dropout * 2**32)


def _encode(
    vocabulary: PieceVocabulary,
    dropout: float,
    texts: pa.Array,
    document_keys: pa.Array,
) -> dict:
    prefixed = [vocabulary.prefix + text if text else "" for text in texts.to_pylist()]
    text_lengths = np.array([len(text) for text in prefixed])
    text_offsets = counts_to_offsets(text_lengths)
    joined = "".join(prefixed)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    keys = concat_ranges(document_keys.to_numpy(), text_lengths).view(np.uint64)
    symbols = vocabulary.pieces_of(code_points)

    # Characters that are never adjacent in any piece cannot be merged, so split there into independent words.
    is_word_boundary = np.ones(len(symbols) + 1, bool)
    is_word_boundary[1:-1] = ~vocabulary.can_adjoin(symbols[:-1], symbols[1:])
    is_word_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_boundary)
    starts = word_offsets[:-1]
    lengths = np.diff(word_offsets)
    unknown_positions = np.flatnonzero(symbols == NO_PIECE)
    for prev_width, width in zip((1, *_WIDTHS), _WIDTHS):
        bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
        _merge_short_words(
            vocabulary, dropout, symbols, keys, starts[bucket], lengths[bucket], width
        )
    for word in np.flatnonzero(lengths > _WIDTHS[-1]):
        span = slice(word_offsets[word], word_offsets[word + 1])
        _merge_long_word(vocabulary, dropout, symbols[span], keys[span])

    piece_positions = np.flatnonzero(symbols != NO_PIECE)
    fallback_bytes = np.frombuffer(
        code_points[unknown_positions].tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_positions = unknown_positions[np.cumsum((fallback_bytes & 0xC0) != 0x80) - 1]
    ids = np.insert(
        symbols[piece_positions],
        np.searchsorted(piece_positions, byte_positions),
        vocabulary.byte_pieces[fallback_bytes],
    )
    offsets = np.searchsorted(piece_positions, text_offsets) + np.searchsorted(
        byte_positions, text_offsets
    )
    return {
        "ids": to_list_array(
            ids.astype(np.int32),
            offsets,
            texts.is_null().to_numpy(zero_copy_only=False),
        )
    }


def _encode_and_verify(
    vocabulary: PieceVocabulary,
    dropout: float,
    texts: pa.Array,
    document_keys: pa.Array,
) -> dict:
    ids = _encode(vocabulary, dropout, texts, document_keys)["ids"]
    decoded_texts = _decode(vocabulary, ids)["decoded_text"]
    return {
        "ids": ids,
        "round_trip": [
            text == decoded for text, decoded in zip(texts.to_pylist(), decoded_texts)
        ],
    }


def _merge_short_words(
    vocabulary: PieceVocabulary,
    dropout: float,
    symbols: np.ndarray,
    keys: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    width: int,
) -> None:
    """Apply BPE merges to a batch of words, popping each word's highest-priority candidate on every iteration.

    Modifies ``symbols`` in place: a merged piece is stored at its first character and ``NO_PIECE`` at the rest.
    Column ``w`` of ``queues`` holds word ``w``'s candidates by boundary, with rank and offset packed into one integer.
    """
    n_words = len(starts)
    sentinel = vocabulary.ranks[NO_PIECE] << _PLACE_BITS
    queues = np.full((width, n_words), sentinel, np.int32)
    flat_queues = queues.reshape(-1)
    candidates = np.empty_like(symbols)
    prev_pos = np.arange(-1, len(symbols))
    next_pos = np.arange(1, len(symbols) + 1)

    def push_candidates(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
        candidates[right] = pieces = vocabulary.merged(symbols[left], symbols[right])
        offset = right - starts[words]
        flat_queues[offset * n_words + words] = (
            vocabulary.ranks[pieces] << _PLACE_BITS | offset
        )

    boundaries = concat_ranges(starts + 1, lengths - 1)
    push_candidates(
        np.repeat(np.arange(n_words), lengths - 1), boundaries - 1, boundaries
    )
    ends = starts + lengths
    while len(words := np.flatnonzero((best := queues.min(axis=0)) < sentinel)):
        offset = (best[words] & ((1 << _PLACE_BITS) - 1)).astype(np.int64)
        flat_queues[offset * n_words + words] = sentinel
        boundary = starts[words] + offset
        accepted = np.flatnonzero(
            ~should_drop_merge(keys[boundary], candidates[boundary], dropout)
        )
        words, boundary = words[accepted], boundary[accepted]
        left, successor = prev_pos[boundary], next_pos[boundary]
        symbols[left], symbols[boundary], next_pos[left] = (
            candidates[boundary],
            NO_PIECE,
            successor,
        )
        in_bounds = np.flatnonzero(successor < ends[words])
        prev_pos[successor[in_bounds]] = left[in_bounds]
        push_candidates(words[in_bounds], left[in_bounds], successor[in_bounds])
        in_bounds = np.flatnonzero(left > starts[words])
        push_candidates(words[in_bounds], prev_pos[left[in_bounds]], left[in_bounds])


def _merge_long_word(
    vocabulary: PieceVocabulary, dropout: float, symbols: np.ndarray, keys: np.ndarray
) -> None:
    """Apply BPE merges in place to a single word of any length, using a heap as the priority queue."""
    pieces, size = symbols.tolist(), len(symbols)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = []

    def push_candidate(boundary: int) -> None:
        if 0 < boundary < size and (
            piece := vocabulary.merges.get(
                pair := (pieces[prev_pos[boundary]], pieces[boundary])
            )
        ):
            heapq.heappush(heap, (int(vocabulary.ranks[piece]), boundary, piece, pair))

    for boundary in range(1, size):
        push_candidate(boundary)
    while heap:
        _, boundary, piece, pair = heapq.heappop(heap)
        left = prev_pos[boundary]
        successor = next_pos[boundary]
        if (pieces[left], pieces[boundary]) == pair and not should_drop_merge(
            keys[[boundary]], np.array([piece]), dropout
        )[0]:
            pieces[left], pieces[boundary], next_pos[left], prev_pos[successor] = (
                piece,
                NO_PIECE,
                successor,
                left,
            )
            push_candidate(left)
            push_candidate(successor)
    symbols[:] = pieces


def _decode(vocabulary: PieceVocabulary, ids: pa.ListArray) -> dict:
    pieces = ids.flatten().fill_null(vocabulary.unknown_id).to_numpy()
    pieces = np.where(
        (pieces >= 0) & (pieces < len(vocabulary.spellings)),
        pieces,
        vocabulary.unknown_id,
    )
    offsets = counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    piece_bytes = to_list_array(
        vocabulary.spellings.take(pieces),
        offsets,
        ids.is_null().to_numpy(zero_copy_only=False),
    )
    return {
        "decoded_text": [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(vocabulary.prefix)
            )
            for raw in pc.binary_join(piece_bytes, b"").to_pylist()
        ]
    }
