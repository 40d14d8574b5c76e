"""Text encoding with a ``tokenizers`` vocabulary and a per-word cache that avoids repeated tokenization."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from adtally.llm.text import TextBlock, hash_spans, counts_to_offsets, concat_ranges

_CACHE_ENTRY_DTYPE = np.dtype(
    [("hash", np.uint64), ("place", np.int32), ("count", np.int32)]
)


class TokenEncoder:
    """Encodes texts as token ids, with a fixed-size per-word cache.

    Words can only be encoded independently if the tokenizer discards whitespace. Any other tokenizer bypasses the
    cache and encodes whole texts.
    """

    def __init__(self, definition: str, slot_bits: int = 22):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " It's a\ttest ,\r\n of  12 spaces\vand\fmore! "
        self._by_word = np.array_equal(
            self._tokenize([probe])[0], self._tokenize(probe.split())[0]
        )
        self._slot_bits = slot_bits
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, without special tokens, and per-text offsets. Nulls are treated as empty."""
        if not self._by_word:
            return self._tokenize(texts.fill_null("").to_pylist())
        if self._used > 2 << self._slot_bits:
            self._forget()
        block = TextBlock(texts)
        starts, ends = block.words()
        hashes = hash_spans(block.raw, starts, ends)
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        entries = self._entries.take(slots)
        misses = np.flatnonzero(entries["hash"] != hashes)
        _, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        unique_misses = misses[first_indices]
        spans = zip(starts[unique_misses].tolist(), ends[unique_misses].tolist())
        new_entries = self._learn(
            [block.raw[start:end].decode(errors="replace") for start, end in spans],
            hashes[unique_misses],
        )
        self._entries[slots[unique_misses]], entries[misses] = (
            new_entries,
            new_entries[inverse],
        )
        ids = self._ids[concat_ranges(entries["place"], entries["count"])]
        return (
            ids,
            counts_to_offsets(entries["count"])[np.searchsorted(starts, block.offsets)],
        )

    def _forget(self) -> None:
        self._entries = np.zeros(1 << self._slot_bits, _CACHE_ENTRY_DTYPE)
        self._ids, self._used = np.empty(3 << self._slot_bits, np.uint32), 0

    def _learn(self, words: list[str], hashes: np.ndarray) -> np.ndarray:
        ids, offsets = self._tokenize(words)
        entries = np.empty(len(words), _CACHE_ENTRY_DTYPE)
        entries["hash"], entries["place"], entries["count"] = (
            hashes,
            self._used + offsets[:-1],
            np.diff(offsets),
        )
        self._used += len(ids)
        if self._used > len(self._ids):
            self._ids = np.resize(self._ids, self._used)
        self._ids[self._used - len(ids) : self._used] = ids
        return entries

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


@lru_cache(maxsize=1)
def get_shared_encoder(definition: str) -> TokenEncoder:
    """Return one encoder per Python worker, so that its cache is reused across tasks.

    Tokenizer parallelism is disabled by default because each task has a single core.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenEncoder(definition)
