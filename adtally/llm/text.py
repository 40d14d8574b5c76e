"""Vectorised word splitting and hashing for blocks of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\v\f\r"

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def byte_class(characters: str) -> bytes:
    """Build a lookup table for ``TextBlock.mask`` that matches the given ASCII characters."""
    return bytes(byte < 128 and chr(byte) in characters for byte in range(256))


SPACE_BYTES = byte_class(WHITE_SPACE)


class TextBlock:
    """Texts concatenated into one UTF-8 buffer.

    Each text is newline-terminated, so no word or line spans two texts. Nulls are treated as empty strings.
    """

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        _, offsets, data = terminated.buffers()
        self.offsets = np.frombuffer(offsets, np.int32)[: len(texts) + 1].astype(
            np.int64
        )
        self.raw = data[: self.offsets[-1]].to_pybytes()
        self.bytes = np.frombuffer(self.raw, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def mask(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(table), bool)

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of the words, split on ASCII whitespace."""
        return find_runs(~self.mask(SPACE_BYTES))

    def continuation_bytes(self) -> np.ndarray:
        """Return the positions of the UTF-8 continuation bytes."""
        return np.flatnonzero((self.bytes & 0xC0) == 0x80)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. ``positions`` must be sorted ascending."""
        return np.repeat(np.arange(len(self)), count_between(positions, self.offsets))


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


def count_between(positions: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    """Count the positions between each pair of adjacent bin edges. ``positions`` must be sorted ascending."""
    return np.diff(np.searchsorted(positions, bin_edges))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    null_mask: np.ndarray | None = None,
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32),
        values,
        mask=None if null_mask is None else pa.array(null_mask),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, counts)
        chunk_offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        chunks = (
            uint64_view[starts[span_ids] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - chunk_offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + chunk_offsets.view(np.uint64)),
            counts_to_offsets(counts)[:-1],
        )
    return mix64(hashes)


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every word n-gram that lies within a single text."""
    count = max(len(word_hashes) - ngram_size + 1, 0)
    combined = np.full(count, ngram_size, np.uint64)
    for shift in range(ngram_size):
        combined *= _GOLDEN_RATIO
        combined += word_hashes[shift : shift + count]
    starts = np.flatnonzero(
        text_indices[:count] == text_indices[ngram_size - 1 : ngram_size - 1 + count]
    )
    return mix64(combined[starts]), starts
