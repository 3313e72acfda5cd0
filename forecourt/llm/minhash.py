"""Shingling, b-bit MinHash signatures, and multi-index hashing of the signatures."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.batches import lengths_to_offsets
from forecourt.llm.words import EncodedWords, splitmix64


def compute_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes, along with per-text offsets.

    ASCII letters are lowercased. A text shorter than `width` words yields one shingle, or none if it has no words.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    # Pad each text with zeros so that shingles do not cross text boundaries.
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], width), 0)
    shingles = np.zeros(len(hashes), np.uint64)
    for shift in range(width):
        shingles = splitmix64(shingles) + np.roll(hashes, -shift)

    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + width * np.arange(len(word_counts))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    offsets = lengths_to_offsets(shingle_counts)
    sorted_shingles = np.empty(offsets[-1], np.uint64)
    for start, (out_start, out_end) in zip(starts.tolist(), pairwise(offsets.tolist())):
        sorted_shingles[out_start:out_end] = np.sort(
            shingles[start : start + out_end - out_start]
        )
    is_first = np.ones(len(sorted_shingles) + 1, bool)
    is_first[1:-1] = sorted_shingles[1:] != sorted_shingles[:-1]
    is_first[offsets] = True
    return sorted_shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def compute_minhashes(
    shingles: np.ndarray, offsets: np.ndarray, num_permutations: int
) -> np.ndarray:
    """Return `num_permutations` MinHash values per shingle set, or zeros for an empty set."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    hashes = (splitmix64(shingles) >> 32).astype(np.uint32)
    minhashes = np.zeros((len(non_empty), num_permutations), np.uint32)
    for i, multiplier in enumerate(
        splitmix64(np.arange(1, num_permutations + 1)).astype(np.uint32) | 1
    ):
        minhashes[non_empty, i] = np.minimum.reduceat(hashes * multiplier, starts)
    return minhashes


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme in which signatures within Hamming distance `radius` always share a key.

    A signature has `length` symbols, each the lowest `bits` bits of a MinHash value. It is split into enough
    chunks that, by the pigeonhole principle, `radius` mismatches leave at least one chunk with at most
    `chunk_errors` of them. One key is generated per chunk and combination of mismatch positions, by hashing
    the chunk's remaining symbols.
    """

    radius: int
    length: int = 128
    bits: int = 16
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if self.length // self.chunks <= self.chunk_errors:
            raise ValueError("the radius leaves the chunks no symbol to agree on")

    @classmethod
    def for_similarity(
        cls, threshold: float, miss_rate: float, length: int = 128, bits: int = 16
    ) -> MultiIndex:
        """Build the smallest-radius index with a false negative rate <= `miss_rate` at the Jaccard `threshold`."""
        p_mismatch = (1 - threshold) * (1 - 2.0**-bits)
        pmf = [
            math.comb(length, k) * p_mismatch**k * (1 - p_mismatch) ** (length - k)
            for k in range(length + 1)
        ]
        return cls(
            next(k for k in range(length + 1) if sum(pmf[k + 1 :]) <= miss_rate),
            length,
            bits,
        )

    @property
    def chunks(self) -> int:
        return self.radius // (self.chunk_errors + 1) + 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.bits - 1)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the b-bit MinHash signatures, one row per shingle set."""
        return (
            splitmix64(compute_minhashes(shingles, offsets, self.length)) % 2**self.bits
        ).astype(self.symbol_type)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return the 64-bit bucket keys, one row per signature."""
        symbol_hashes = splitmix64(
            signatures.T + (np.arange(1, self.length + 1)[:, None] << 32)
        )
        keys = [
            symbol_hashes[list(positions)].sum(axis=0)
            for chunk in np.array_split(np.arange(self.length), self.chunks)
            for positions in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        return np.stack(keys, axis=1).view(np.int64)

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a row-wise mask of the signature pairs within Hamming distance `radius`."""
        return (left != right).sum(axis=1, dtype=np.uint16) <= self.radius
