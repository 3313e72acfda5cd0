"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import cache

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forecourt.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE, read_vocabulary
from tests.brute_force import components


@cache
def byte_level_tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_vocabulary(BYTE_LEVEL_FILE))


@cache
def piece_model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_FILE))


def byte_level_ids(text: str | None) -> list[int]:
    return byte_level_tokenizer().encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(token_ids: Sequence[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


def shingles(text: str | None, shingle_size: int) -> frozenset[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_duplicate_clusters(
    docs: Iterable[tuple[int, str | None]], shingle_size: int, threshold: str
) -> list[tuple]:
    """Cluster by Jaccard similarity; return rows of (doc id, shingle count, min id in cluster, is canonical)."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    edges = [(doc_id, doc_id) for doc_id in shingle_sets]
    min_jaccard = Fraction(threshold)
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if overlap * min_jaccard.denominator >= min_jaccard.numerator * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                edges.append((doc_id, other_id))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    cluster_ids = {
        doc_id: min(cluster) for cluster in components(edges) for doc_id in cluster
    }
    return sorted(
        (doc_id, len(doc_shingles), cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    )


def find_nearest_neighbors(
    vectors: Mapping[int, Sequence[float]], query_ids: Iterable[int], k: int
) -> list[tuple]:
    """Return the exact `k` nearest neighbors as rows of (query id, rank, vector id, Euclidean distance)."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    neighbors = []
    for query_id in sorted(query_ids):
        distances = np.sqrt(((matrix - matrix[ids.index(query_id)]) ** 2).sum(axis=1))
        ranked = sorted(
            (distance, vector_id)
            for distance, vector_id in zip(distances.tolist(), ids)
            if vector_id != query_id
        )
        neighbors += [
            (query_id, rank, vector_id, distance)
            for rank, (distance, vector_id) in enumerate(ranked[:k], start=1)
        ]
    return neighbors


@cache
def edit_distance(left: str, right: str) -> int:
    """Return the edit distance, counting insertions, deletions, substitutions and adjacent transpositions."""
    if not (left and right):
        return len(left + right)
    costs = [
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
        edit_distance(left[1:], right[1:]) + (left[0] != right[0]),
    ]
    if len(left) > 1 and left[:2] == right[:2][::-1]:
        costs.append(edit_distance(left[2:], right[2:]) + 1)
    return min(costs)
