"""Near-duplicate detection using a multi-index Hamming join on MinHash signatures.

1. Shingle each text and keep one representative document per distinct shingle set.
2. Bucket the signatures with a `MultiIndex`, which finds every pair within its radius. These pairs are merged
   into candidate groups (*neighbourhoods*), as is any set of signatures too large to compare pairwise.
3. Verify the links within each candidate group on the full shingle sets. Only candidate texts are shuffled.
   Oversized groups are first split by their rarest shingles (prefix filtering), which loses no links.

Both joins use `linking`, so buckets and candidate groups are never capped and need not fit in a single
task, and pairs are never materialized as rows. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from forecourt.llm.batches import map_texts, lengths_to_offsets, get_byte_buffers
from forecourt.llm.linking import find_candidate_components, link_within_groups
from forecourt.llm.minhash import MultiIndex, compute_shingle_sets
from forecourt.llm.prefixes import OverlapConstraint
from forecourt.runtime import broadcast_if_few_rows, materialize

# Assumed text length, used to convert `block_size` into a byte budget per block of texts.
TYPICAL_TEXT_BYTES = 4096

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of `threshold` or more.

    There are no false positives. A pair exactly at the threshold falls outside the signature radius with
    probability at most `miss_rate`, and more similar pairs are missed far less often.

    Texts that are null or have no words are never linked. Rows with the same `doc_id` are treated as one
    document, using the text with the smallest hash. Rows with a null `doc_id` are excluded from matching.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    block_size: int = 512

    @property
    def index(self) -> MultiIndex:
        return MultiIndex.for_similarity(self.threshold, self.miss_rate)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles`, `component_id` (its component's smallest id) and `kept`."""
        return self._classes(docs).drop("text_hash")

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping one full row for each component's smallest `doc_id` and all null-id rows."""
        kept_keys = (
            self._classes(docs)
            .where("kept")
            .select("doc_id", "text_hash")
            .alias("kept")
        )
        # The inequality leaves `doc_id` as the only join key, so `dropDuplicates` can reuse the join's partitioning.
        join_condition = expr(
            "own.doc_id = kept.doc_id AND xxhash64(own.text) <= kept.text_hash"
        )
        deduplicated = (
            docs.alias("own")
            .join(kept_keys, join_condition, "semi")
            .dropDuplicates(["doc_id"])
        )
        return deduplicated.union(docs.where("doc_id IS NULL"))

    def _classes(self, docs: DataFrame) -> DataFrame:
        texts = docs.selectExpr(
            "bigint(doc_id) AS id", "xxhash64(text) AS text_hash", "text"
        ).where("id IS NOT NULL")
        sketches = self._sketches(texts)
        first_doc = F.min(struct("id", "text_hash", "signature")).alias("first")
        distinct_sets = (
            sketches.where("n_shingles > 0")
            .groupBy("digest")
            .agg(first_doc)
            .select("digest", "first.*")
        )
        distinct_sets = materialize(distinct_sets, "sets")

        components = self._confirmed(
            self._neighbourhoods(distinct_sets), distinct_sets, texts
        )
        min_ids = materialize(
            components.groupBy("component").agg(F.min("node").alias("least")),
            "least-ids",
        )
        node_labels = components.join(min_ids, "component").selectExpr(
            "node AS id", "least"
        )
        set_labels = distinct_sets.join(node_labels, "id", "left").selectExpr(
            "digest", "coalesce(least, id) AS least"
        )
        return sketches.join(set_labels, "digest", "left").selectExpr(
            "id AS doc_id",
            "n_shingles",
            "coalesce(least, id) AS component_id",
            "component_id = id AS kept",
            "text_hash",
        )

    def _sketches(self, texts: DataFrame) -> DataFrame:
        """Return one row per `id` with its shingle set `digest`, `n_shingles`, `signature` and `text_hash`."""
        index, width = self.index, self.shingle_words

        def sketch_batch(batch: pa.StringArray) -> pa.StructArray:
            shingles, offsets = compute_shingle_sets(batch, width)
            digests = [
                hashlib.sha256(shingles[start:end]).digest()[:16]
                for start, end in pairwise(offsets.tolist())
            ]
            signatures = [
                signature.tobytes() for signature in index.signatures(shingles, offsets)
            ]
            columns = [pa.array(digests), np.diff(offsets), pa.array(signatures)]
            return pa.StructArray.from_arrays(
                columns, ["digest", "n_shingles", "signature"]
            )

        sketch = map_texts(
            "text",
            lambda: sketch_batch,
            "struct<digest: binary, n_shingles: long, signature: binary>",
        )
        sketches = texts.select("id", "text_hash", sketch.alias("sketch"))
        deduplicated = sketches.groupBy("id").agg(
            F.min(struct("text_hash", "sketch")).alias("one")
        )
        return materialize(
            deduplicated.select("id", "one.text_hash", "one.sketch.*"), "sketches"
        )

    def _neighbourhoods(self, distinct_sets: DataFrame) -> DataFrame:
        """Return the members of each candidate group, formed by linking signatures within the Hamming radius."""
        index = self.index

        def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = index.keys(_unpack_signatures(index, batch["signature"]))
                yield pa.record_batch(
                    {
                        "group": keys.ravel(),
                        "id": np.repeat(batch["id"].to_numpy(), keys.shape[1]),
                    }
                )

        def make_predicate(signatures: pa.BinaryArray) -> PairPredicate:
            symbols = _unpack_signatures(index, signatures)
            return lambda left, right: index.are_close(symbols[left], symbols[right])

        keyed = distinct_sets.select("id", "signature").mapInArrow(
            explode_keys, "group long, id long"
        )
        shared_keys = (
            keyed.groupBy("group")
            .agg(F.min("id").alias("hub"), count("*").alias("size"))
            .where("size > 1")
        )
        buckets = materialize(
            keyed.join(materialize(shared_keys, "shared-keys"), "group"), "buckets"
        )
        signature_bytes = index.length * index.symbol_type.itemsize
        items = distinct_sets.selectExpr(
            "id", f"{signature_bytes} AS bytes", "signature AS item"
        )
        components = find_candidate_components(
            buckets, items, make_predicate, self.block_size * signature_bytes
        ).toDF("id", "group")

        # In a cluster of near-duplicates, the original has the most frequently shared keys, so it is the best hub.
        members = components.join(
            buckets.groupBy("id").agg(F.sum("size").alias("popularity")), "id"
        )
        members = materialize(members, "neighbours")
        hub = F.max(struct("popularity", "id"))["id"].alias("hub")
        groups = materialize(
            members.groupBy("group").agg(hub, count("*").alias("size")), "hubs"
        )
        return materialize(
            members.join(groups, "group").drop("popularity"), "neighbourhoods"
        )

    def _confirmed(
        self, members: DataFrame, distinct_sets: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Verify candidate links on the full shingle sets and return the resulting connected components."""
        candidates = materialize(distinct_sets.join(members, "id", "semi"), "wanted")
        candidate_texts = texts.join(
            broadcast_if_few_rows(
                candidates.select("id", "text_hash"), candidates.count()
            ),
            ["id", "text_hash"],
        )
        items = (
            candidate_texts.dropDuplicates(["id"])
            .join(candidates.select("id", "signature"), "id")
            .selectExpr(
                "id",
                f"greatest(octet_length(text), {TYPICAL_TEXT_BYTES}) AS bytes",
                "struct(signature, text) AS item",
            )
        )
        index = self.index
        width = self.shingle_words
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def make_predicate(batch: pa.StructArray) -> PairPredicate:
            return _make_jaccard_predicate(
                index,
                batch.field("signature"),
                *compute_shingle_sets(batch.field("text"), width),
                threshold,
            )

        overlap = OverlapConstraint(
            lambda batch: compute_shingle_sets(batch.field("text"), width),
            threshold / (1 + threshold),
        )
        block_bytes = self.block_size * TYPICAL_TEXT_BYTES
        return link_within_groups(
            members, materialize(items, "texts"), make_predicate, block_bytes, overlap
        )


def _unpack_signatures(index: MultiIndex, signatures: pa.BinaryArray) -> np.ndarray:
    return (
        get_byte_buffers(signatures.cast(pa.binary()))[0]
        .view(index.symbol_type)
        .reshape(-1, index.length)
    )


def _make_jaccard_predicate(
    index: MultiIndex,
    signatures: pa.BinaryArray,
    shingles: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
) -> PairPredicate:
    """Build a Jaccard predicate that uses exact intersection sizes. It expects pairs sorted by left index."""
    symbols = _unpack_signatures(index, signatures)
    sizes = np.diff(offsets)
    codes, unique_shingles = pd.factorize(shingles)
    sets = np.split(codes, offsets[1:-1])
    in_left_set = np.zeros(len(unique_shingles), bool)

    def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (total_size - overlap) * threshold.numerator
        )

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        overlap = np.zeros(len(left), np.int64)
        passes_size_filter = meets_threshold(
            np.minimum(sizes[left], sizes[right]), total_size
        )
        pairs = np.flatnonzero(
            passes_size_filter & index.are_close(symbols[left], symbols[right])
        )
        for run in (
            np.split(pairs, np.flatnonzero(np.diff(left[pairs])) + 1)
            if len(pairs)
            else ()
        ):
            left_set, right_indices = sets[left[run[0]]], right[run]
            in_left_set[left_set] = True
            matches = in_left_set[
                np.concatenate([sets[i] for i in right_indices.tolist()])
            ]
            overlap[run] = np.add.reduceat(
                matches, lengths_to_offsets(sizes[right_indices])[:-1], dtype=np.int32
            )
            in_left_set[left_set] = False
        return meets_threshold(overlap, total_size)

    return are_similar
