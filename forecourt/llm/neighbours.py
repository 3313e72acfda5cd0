"""Approximate Euclidean nearest neighbour search using inverted lists (IVF) and an adaptive dimension scan.

Each vector is rotated and assigned to its nearest centroid. Lists are stored in bounded-size segments,
so a heavily skewed list is spread over many tasks. Queries are shuffled in batches to the segments of
the lists they probe, which `dimension_scan.py` then searches. A first wave over the nearest lists gives
each query a distance bound, which the second wave uses to prune candidates in the remaining lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    size,
    xxhash64,
)

from forecourt.llm.batches import build_list_array, lengths_to_offsets
from forecourt.llm.dimension_scan import (
    QueryBatch,
    Segment,
    scan,
    squared_distances,
    paired_squared_distances,
)
from forecourt.runtime import broadcast_if_few_rows, materialize

SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
BLOCK_DIMENSIONS = 16
ROWS_PER_STEP = 256
SAMPLE_ROWS_PER_LIST = 16
K_MEANS_PASSES = 10
# Fraction of a query's lists to probe in the first wave.
FIRST_WAVE_SHARE = 1 / 8


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer holding a random rotation and the centroids of the inverted lists."""

    rotation: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> Quantizer:
        """Fit centroids with a fixed number of k-means iterations, since the lists only need to be compact."""
        rotation = np.linalg.qr(
            np.random.default_rng(0).normal(size=(sample.shape[1],) * 2)
        )[0]
        unique_indices = np.sort(np.unique(sample, axis=0, return_index=True)[1])
        quantizer = cls(rotation, sample[unique_indices[:num_lists]])
        for _ in range(K_MEANS_PASSES):
            _, labels, sizes = np.unique(
                quantizer.assign(sample), return_inverse=True, return_counts=True
            )
            sums = np.add.reduceat(
                sample[np.argsort(labels, kind="stable")],
                lengths_to_offsets(sizes)[:-1],
            )
            quantizer = cls(rotation, sums / sizes[:, None])
        return quantizer

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [distances.argmin(axis=1) for distances in self.distances(vectors)]
        ).astype(np.int32)

    def distances(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the squared distances to all centroids, in batches of `ROWS_PER_STEP` rows."""
        origin = self.centres[0]
        for start in range(0, len(vectors), ROWS_PER_STEP):
            yield squared_distances(
                vectors[start : start + ROWS_PER_STEP] - origin, self.centres - origin
            )

    def rotated_offsets(self, vectors: np.ndarray, list_id: int) -> np.ndarray:
        return (vectors - self.centres[list_id]) @ self.rotation


@dataclass(frozen=True)
class VectorIndex:
    """IVF index over rows with a `vec_id` and an `embedding`, materialized in shared scratch space.

    A row is excluded from both indexing and querying if its id is null, or if its vector is null, is all zeros,
    has a null or non-finite component, or does not have the most common dimension. Duplicate ids keep the
    lexicographically smallest vector. Other columns are ignored. An empty index returns no results.
    """

    vectors: DataFrame
    segments: DataFrame | None = None
    quantizer: Quantizer | None = None
    list_sizes: np.ndarray | None = None
    segment_rows: int = 0
    probes: int = 0

    @classmethod
    def build(
        cls,
        df: DataFrame,
        max_sample_values: int = 1 << 23,
        segment_values: int = 1 << 18,
    ) -> VectorIndex:
        """Index all valid rows into about sqrt(n) lists, split into segments of about `segment_values` values.

        Centroids are fitted on a sample of at most `max_sample_values` values. The returned index probes
        all lists; use `tuned` to reduce the number of probes.
        """
        valid_vectors = materialize(_filter_valid_vectors(df), "vectors")
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        most_common = dimension_counts.orderBy(desc("count"), "length").first()
        if not most_common:
            return cls(valid_vectors)
        dimensions, count = most_common
        valid_vectors = valid_vectors.filter(size("embedding") == dimensions)
        sample_size = min(
            max(max_sample_values // dimensions, 1), 64 * math.isqrt(count)
        )
        _, sample = _sample(valid_vectors, sample_size, count, seed=0)
        quantizer = Quantizer.fit(
            sample, min(math.isqrt(count), len(sample) // SAMPLE_ROWS_PER_LIST + 1)
        )

        assign_list = arrow_udf(
            lambda embeddings: pa.array(quantizer.assign(_to_matrix(embeddings))), "int"
        )
        vectors = materialize(
            valid_vectors.withColumn("list", assign_list("embedding")), "listed-vectors"
        )
        list_ids, counts = zip(*vectors.groupBy("list").count().collect())
        sizes = np.bincount(list_ids, counts, len(quantizer.centres)).astype(np.int64)
        index = cls(
            vectors,
            None,
            quantizer,
            sizes,
            max(segment_values // max(dimensions, 64), 1),
            len(sizes),
        )
        return replace(index, segments=index._pack())

    def tuned(
        self, k: int, target_recall: float = 0.98, sample_size: int = 256
    ) -> VectorIndex:
        """Return the index with `probes` tuned to reach a recall@k of `target_recall` on sampled vectors."""
        if not self.quantizer:
            return self
        ids, sample = _sample(
            self.vectors, sample_size, int(self.list_sizes.sum()), seed=1
        )
        exact = self._brute_force(ids, sample, k).toArrow()
        list_ranks = np.concatenate(
            [
                dist.argsort(axis=1).argsort(axis=1)
                for dist in self.quantizer.distances(sample)
            ]
        )
        required_probes = (
            list_ranks[
                np.searchsorted(ids, exact["query_id"].to_numpy()),
                exact["list"].to_numpy(),
            ]
            + 1
        )
        return replace(
            self,
            probes=int(
                np.quantile(np.r_[required_probes, 1], target_recall, method="higher")
            ),
        )

    def search(self, queries: DataFrame, k: int, confidence: float = 2.1) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query as `query_id`, `rank`, `vec_id` and `score`.

        The row with the query's own id is excluded. The score is the distance between the original
        vectors in double precision, and ties go to the smaller `vec_id`.
        """
        if not self.quantizer:
            return _select_top_k(
                queries.sparkSession.createDataFrame([], SEARCH_RESULT_SCHEMA), k
            )
        quantizer = self.quantizer
        sizes = self.list_sizes
        probes = self.probes

        def select_lists(embeddings: pa.Array) -> pa.Array:
            probe_lists = []
            for distances in quantizer.distances(_to_matrix(embeddings)):
                order = distances.argsort(axis=1).astype(np.int32)
                needs_more_candidates = sizes[order].cumsum(axis=1) - sizes[order] <= k
                probe_mask = needs_more_candidates | (np.arange(len(sizes)) < probes)
                probe_lists.append(
                    build_list_array(
                        order[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
                    )
                )
            return pa.concat_arrays(probe_lists)

        routed = self._fitting(queries).withColumn(
            "lists", arrow_udf(select_lists, "array<int>")("embedding")
        )
        routed = materialize(routed.withColumnRenamed("vec_id", "query_id"), "queries")
        first_probes = math.ceil(probes * FIRST_WAVE_SHARE)

        first_wave = routed.withColumns(
            {"lists": F.slice("lists", 1, first_probes), "bound": lit(math.inf)}
        )
        first_results = materialize(
            _select_top_k(self._scan(first_wave, k, confidence), k), "first-wave"
        )
        second_wave = routed.join(
            first_results.filter(col("rank") == k), "query_id", "left"
        ).withColumns(
            {
                "lists": F.slice("lists", first_probes + 1, len(sizes)),
                "bound": coalesce("score", lit(math.inf)),
            }
        )
        return _select_top_k(
            first_results.drop("rank").unionByName(
                self._scan(second_wave, k, confidence)
            ),
            k,
        )

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int, sample_size: int = 256
    ) -> float | None:
        """Estimate the recall@k of `results` against a brute-force search on up to `sample_size` queries.

        A hit is a result no farther than the query's last true neighbour. Returns None if there are no true neighbours.
        """
        queries = self._fitting(queries) if self.quantizer else self.vectors
        if not (count := queries.count()):
            return None
        exact = self._brute_force(*_sample(queries, sample_size, count, seed=2), k)
        expected = exact.groupBy("query_id").agg(
            F.max("score").alias("reach"), F.count("*").alias("wanted")
        )
        expected = materialize(expected, "true-neighbours")
        hits = (
            results.join(broadcast_if_few_rows(expected, sample_size), "query_id")
            .filter("score <= reach")
            .count()
        )
        total = expected.agg(F.sum("wanted")).first()[0]
        return hits / total if total else None

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            size("embedding") == len(self.quantizer.rotation)
        )

    def _per_list(self, **row_counts: np.ndarray) -> DataFrame:
        """Return ceil(count / `segment_rows`) per `list`, with one column for each entry in `row_counts`."""
        split_counts = {
            name: -(-count // self.segment_rows) for name, count in row_counts.items()
        }
        table = pa.table(
            {"list": np.arange(len(self.list_sizes), dtype=np.int32), **split_counts}
        )
        return broadcast_if_few_rows(
            self.vectors.sparkSession.createDataFrame(table), len(table)
        )

    def _pack(self) -> DataFrame:
        quantizer = self.quantizer

        def pack_segment(table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            vectors = _to_matrix(table["embedding"].combine_chunks())
            residuals = quantizer.rotated_offsets(
                vectors, table["list"][0].as_py()
            ).astype(np.float32)
            blocks = np.split(
                residuals,
                range(BLOCK_DIMENSIONS, residuals.shape[1], BLOCK_DIMENSIONS),
                axis=1,
            )
            group_ids = np.unique(vectors, axis=0, return_inverse=True)[1]
            order = np.argsort(group_ids, kind="stable")
            duplicate_ranks = np.empty(len(group_ids), np.int64)
            duplicate_ranks[order] = np.arange(len(group_ids)) - np.searchsorted(
                group_ids[order], group_ids[order]
            )
            columns = {
                "ids": [table["vec_id"].to_numpy()],
                "earlier_copies": [duplicate_ranks],
                "blocks": [[block.tobytes() for block in blocks]],
                "originals": [table["embedding"].combine_chunks().flatten().to_numpy()],
            }
            return pa.table(
                {"list": table["list"][:1], "segment": table["segment"][:1], **columns}
            )

        segments = (
            self.vectors.join(self._per_list(segments=self.list_sizes), "list")
            .withColumn("segment", pmod(xxhash64("vec_id"), "segments"))
            .groupBy("list", "segment")
            .applyInArrow(
                pack_segment,
                "list int, segment long, ids array<long>, earlier_copies array<long>, blocks array<binary>, "
                f"originals {self.vectors.schema['embedding'].dataType.simpleString()}",
            )
        )
        return materialize(segments, "segments")

    def _scan(self, queries: DataFrame, k: int, confidence: float) -> DataFrame:
        """Cogroup each query batch with every segment of the lists it probes, then scan each pair."""
        requests = queries.select(
            "query_id", "embedding", "bound", explode("lists").alias("list")
        )
        query_counts = np.zeros_like(self.list_sizes)
        for list_id, count in requests.groupBy("list").count().collect():
            query_counts[list_id] = count

        def with_split_counts(df: DataFrame) -> DataFrame:
            split_counts = self._per_list(
                n_segments=self.list_sizes, n_batches=query_counts
            )
            return df.join(split_counts, "list").filter(
                "n_segments > 0 AND n_batches > 0"
            )

        query_rows = with_split_counts(requests).selectExpr(
            "*",
            "pmod(xxhash64(query_id), n_batches) AS batch",
            "explode(sequence(0, n_segments - 1)) AS segment",
        )
        segments = with_split_counts(self.segments).selectExpr(
            "*", "explode(sequence(0, n_batches - 1)) AS batch"
        )
        keys = ["list", "segment", "batch"]
        search_cell = partial(
            _search_cell, quantizer=self.quantizer, k=k, confidence=confidence
        )
        return (
            query_rows.groupBy(keys)
            .cogroup(segments.groupBy(keys))
            .applyInArrow(search_cell, SEARCH_RESULT_SCHEMA)
        )

    def _brute_force(self, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
        """Return the exact `k` nearest neighbours of a small set of queries, with each neighbour's `list`.

        Each task emits only its local top candidates.
        """

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            best = None
            for batch in batches:
                for start in range(0, len(batch), 4096):
                    chunk = batch.slice(start, 4096)
                    chunk = chunk if best is None else pa.concat_batches([best, chunk])
                    distances = squared_distances(
                        queries - queries[0],
                        _to_matrix(chunk["embedding"]) - queries[0],
                    )
                    best = chunk.take(
                        np.unique(
                            np.argpartition(distances, min(k, len(chunk) - 1))[
                                :, : k + 1
                            ]
                        )
                    )
            if best is not None:
                vectors = _to_matrix(best["embedding"])
                nearest = squared_distances(
                    queries - queries[0], vectors - queries[0]
                ).argsort(axis=1)[:, : k + 1]
                rows = np.repeat(np.arange(len(ids)), nearest.shape[1])
                columns = nearest.ravel()
                scores = np.sqrt(
                    paired_squared_distances(queries, vectors, rows, columns)
                )
                hits = best.select(["vec_id", "list"]).take(columns)
                yield pa.record_batch(
                    {
                        "query_id": ids[rows],
                        "vec_id": hits[0],
                        "score": scores,
                        "list": hits[1],
                    }
                )

        candidates = self.vectors.mapInArrow(
            search_partition, f"{SEARCH_RESULT_SCHEMA}, list int"
        )
        return _select_top_k(candidates.filter("query_id != vec_id"), k)


def _search_cell(
    asking: pa.Table,
    stored: pa.Table,
    *,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> pa.Table:
    """Scan the segment in `stored` for the queries in `asking`. Both are hash-partitioned, so either may be empty."""
    if not (len(asking) and len(stored)):
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ids, duplicate_ranks, originals = (
        stored[name][0].values.to_numpy()
        for name in ("ids", "earlier_copies", "originals")
    )
    # Identical vectors tie on distance, so keep only the first k, plus one in case the query itself is among them.
    mask = duplicate_ranks <= k
    blocks = [
        np.frombuffer(block.as_buffer(), np.float32).reshape(len(ids), -1)
        for block in stored["blocks"][0].values
    ]
    segment = Segment(
        ids[mask],
        originals.reshape(len(ids), -1)[mask],
        [block[mask] for block in blocks],
    )

    batches = []
    for batch in asking.combine_chunks().to_batches(ROWS_PER_STEP):
        vectors = _to_matrix(batch["embedding"])
        residuals = quantizer.rotated_offsets(vectors, stored["list"][0].as_py())
        queries = QueryBatch(
            batch["query_id"].to_numpy(), vectors, residuals, batch["bound"].to_numpy()
        )
        hits = scan(segment, queries, k, confidence)
        batches.append(
            pa.record_batch(
                {
                    "query_id": hits.query_ids,
                    "vec_id": hits.ids,
                    "score": hits.distances,
                }
            )
        )
    return pa.Table.from_batches(batches)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_df = df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _sample(
    vectors: DataFrame, sample_size: int, total_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample `sample_size` of `total_count` vectors by id hash, returning their sorted ids and embedding matrix."""
    draw = shiftrightunsigned(xxhash64("vec_id", lit(seed)), 11) / 2.0**53
    sampled = (
        vectors.filter(draw < (2 * sample_size + 64) / total_count)
        .orderBy(draw, "vec_id")
        .limit(sample_size)
    )
    table = sampled.toArrow().sort_by("vec_id")
    return table["vec_id"].to_numpy(), _to_matrix(table["embedding"].combine_chunks())


def _to_matrix(embeddings: pa.ListArray) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select(
        "query_id", rank.alias("rank"), *candidates.columns[1:]
    ).filter(col("rank") <= k)
