"""Vectorized lookup tables for a SentencePiece BPE model."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

NO_PIECE = -1

_SPACE_MARK = "▁"


class PairHashTable:
    """An open-addressing hash table that maps pairs of piece ids to ids. Missing pairs return ``NO_PIECE``."""

    def __init__(self, entries: Mapping[tuple[int, int], int]):
        self._bits = len(entries).bit_length() + 3
        keys = self._keys(*np.array(list(entries), np.int64).reshape(-1, 2).T)
        self._stored = np.zeros((1 << self._bits) + len(entries), np.int64)
        self._values = np.full(len(self._stored), NO_PIECE, np.int32)
        for slot, key, value in zip(
            self._slots(keys).tolist(), keys.tolist(), entries.values()
        ):
            while self._values[slot] != NO_PIECE:
                slot += 1
            self._stored[slot], self._values[slot] = key, value

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._keys(left, right)
        return self._probe(keys, self._slots(keys))

    def _probe(self, keys: np.ndarray, slots: np.ndarray) -> np.ndarray:
        values = self._values[slots].astype(np.int64)
        collisions = np.flatnonzero(
            (self._stored[slots] != keys) & (values != NO_PIECE)
        )
        if len(collisions):
            values[collisions] = self._probe(keys[collisions], slots[collisions] + 1)
        return values

    @staticmethod
    def _keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left << 24) + right

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)


class PieceVocabulary:
    """The vocabulary of a lossless BPE model, meaning one with byte fallback and no text normalisation.

    ``merges`` maps a pair of piece ids to the id of their concatenation. ``ranks`` orders pieces by descending score,
    with ``NO_PIECE`` last. ``prefix`` is the space that the model prepends to a text, if any.
    """

    def __init__(self, model_path: str):
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        probe_text = "ﬁ  A\n"
        self.prefix, preserved_text, _ = (
            model.normalize(probe_text).replace(_SPACE_MARK, " ").partition(probe_text)
        )
        self.unknown_id = model.unk_id()
        self.byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not preserved_text or self.unknown_id in self.byte_pieces:
            raise ValueError(
                f"{model_path} is not lossless: it normalises text or lacks byte fallback"
            )

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        normal_pieces = [
            piece for piece in ids if not any(check(piece) for check in special_checks)
        ]
        text_to_id = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in normal_pieces
        }
        id_to_bytes = {piece: text.encode() for text, piece in text_to_id.items()}
        id_to_bytes |= {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_pieces.tolist())
        }
        id_to_bytes[self.unknown_id] = model.decode([self.unknown_id]).encode()
        self.spellings = pa.array(
            [id_to_bytes.get(piece, b"") for piece in ids], pa.binary()
        )
        self.ranks = np.unique(
            [*(-model.get_score(piece) for piece in ids), np.inf], return_inverse=True
        )[1]
        self.merges = {
            (text_to_id[text[:split_at]], text_to_id[text[split_at:]]): piece
            for text, piece in text_to_id.items()
            for split_at in range(1, len(text))
            if text[:split_at] in text_to_id and text[split_at:] in text_to_id
        }
        self.merged = PairHashTable(self.merges)

        code_point_to_id = {
            ord(text): piece for text, piece in text_to_id.items() if len(text) == 1
        }
        self._by_character = np.full(max(code_point_to_id) + 2, NO_PIECE, np.int32)
        self._by_character[list(code_point_to_id)] = list(code_point_to_id.values())
        bigrams = {
            pair
            for text in text_to_id
            for pair in zip(text, text[1:])
            if set(pair) <= text_to_id.keys()
        }
        self._seams = PairHashTable(
            {
                (text_to_id[left], text_to_id[right]): 0
                for left, right in sorted(bigrams)
            }
        )

    def pieces_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id of each code point, or ``NO_PIECE`` if it is out of vocabulary."""
        return self._by_character.take(code_points, mode="clip").astype(np.int64)

    def can_adjoin(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of single-character pieces occurs as a bigram in any longer piece."""
        return self._seams(left, right) != NO_PIECE
