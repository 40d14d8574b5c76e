"""Compute word shingles, MinHash signatures, LSH band keys and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities using Odd Sketches",
2014) is a bitmap in which each MinHash value flips one bit. Values shared by two documents cancel in the XOR of
their sketches, so the Hamming distance reflects only their difference and is most accurate at high similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from adtally.llm.text import TextBlock, hash_spans, hash_ngrams, to_list_array, mix64

SIGNATURE_SCHEMA = (
    "n_shingles long, set_hash binary, bands array<long>, sketch array<long>"
)

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``min_percent`` percent. With the defaults, the LSH false negative rate for a pair exactly at the threshold
    is about 5 in a million, and the sketch filter's is lower still. A lower threshold needs fewer ``band_samples``.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_samples: int = 512
    n_bands: int = 40
    band_samples: int = 6
    sketch_bits: int = 1024
    margin_sigmas: float = 5.0

    def __post_init__(self):
        if self.n_bands * self.band_samples > self.n_samples or self.sketch_bits % 64:
            raise ValueError(
                "the bands must fit into n_samples, and sketch_bits must be a multiple of 64"
            )

    @property
    def max_odd_bits(self) -> int:
        """Expected sketch Hamming distance for a pair at the threshold, plus ``margin_sigmas`` standard deviations."""
        n_bits = self.sketch_bits
        jaccard_distance = 1 - self.min_percent / 100
        expected_flips = 2 * self.n_samples * jaccard_distance
        slope = math.exp(-2 * expected_flips / n_bits)
        sampling_variance = (
            slope**2 * 4 * self.n_samples * jaccard_distance * (1 - jaccard_distance)
        )
        collision_variance = n_bits / 4 * (1 - slope**2) - expected_flips * slope**2
        return math.ceil(
            n_bits / 2 * (1 - slope)
            + self.margin_sigmas * math.sqrt(sampling_variance + collision_variance)
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two sorted, non-empty shingle sets meets the threshold."""
        intersection_size = np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )
        return 100 * intersection_size >= self.min_percent * (
            len(left) + len(right) - intersection_size
        )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing ASCII letters.

    A text with fewer than ``shingle_size`` words yields a single shingle of all its words. A text with no words
    yields an empty set.
    """
    block = TextBlock(texts)
    starts, ends = block.words()
    word_hashes = hash_spans(block.raw.lower(), starts, ends)
    word_offsets = np.searchsorted(starts, block.offsets)
    shingles, shingle_starts = hash_ngrams(
        word_hashes, block.owners(starts), shingle_size
    )
    shingle_sets = []
    for row, doc_shingles in enumerate(
        np.split(shingles, np.searchsorted(shingle_starts, word_offsets[1:-1]))
    ):
        doc_words = word_hashes[word_offsets[row] : word_offsets[row + 1]]
        doc_shingles = np.sort(
            hash_ngrams(doc_words, np.zeros(len(doc_words)), len(doc_words))[0]
            if 0 < len(doc_words) < shingle_size
            else doc_shingles
        )
        shingle_sets.append(
            np.concatenate(
                [
                    doc_shingles[:1],
                    doc_shingles[1:][doc_shingles[1:] != doc_shingles[:-1]],
                ]
            )
        )
    return shingle_sets


def compute_signatures(similarity: MinHashConfig, texts: pa.Array) -> dict:
    """Compute the ``SIGNATURE_SCHEMA`` columns. Texts with identical shingle sets share a 128-bit ``set_hash``."""
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    seeds = np.arange(1, similarity.n_samples + 1, dtype=np.uint64)
    multipliers = mix64(seeds).astype(np.uint32) | np.uint32(1)
    minhashes = mix64(
        np.stack(
            [_compute_minhashes(shingles, multipliers) for shingles in shingle_sets]
        )
        | seeds << np.uint64(32)
    )

    row_offsets = np.arange(len(shingle_sets) + 1)
    n_bits = similarity.sketch_bits
    band_minhashes = minhashes[:, : similarity.n_bands * similarity.band_samples]
    band_keys = band_minhashes.reshape(-1, similarity.band_samples).sum(axis=1)
    bit_indices = (minhashes % np.uint64(n_bits)).view(np.int64) + n_bits * row_offsets[
        :-1, None
    ]
    parities = (
        np.bincount(bit_indices.ravel(), minlength=n_bits * len(shingle_sets)).astype(
            np.uint8
        )
        & 1
    )
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "set_hash": [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ],
        "bands": to_list_array(
            band_keys.view(np.int64), row_offsets * similarity.n_bands
        ),
        "sketch": to_list_array(
            np.packbits(parities).view(np.int64), row_offsets * (n_bits // 64)
        ),
    }


def pairwise_hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between every row of ``left`` and every row of ``right``."""
    distances = np.zeros((len(left), len(right)), np.int32)
    for left_word, right_word in zip(left.view(np.uint64).T, right.view(np.uint64).T):
        distances += np.bitwise_count(left_word[:, None] ^ right_word)
    return distances


def _compute_minhashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum shingle hash under each permutation.

    The hashes are already uniformly distributed, so multiplying by an odd constant is a sufficient permutation.
    """
    hashes = (shingles >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    minhashes = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        np.minimum(
            minhashes,
            (hashes[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers).min(
                axis=0
            ),
            out=minhashes,
        )
    return minhashes
