"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The directory contains `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic) for a subset of
the documents, and `embeddings` (vec_id, embedding), each stored as `<name>.parquet`.
"""

from __future__ import annotations

import hashlib
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, sha2, when

from forecourt.llm.batches import SLICE_BYTES, flatten_lists, iter_slices, ids_to_bytes
from forecourt.llm.mixing import (
    MixConfig,
    source_sizes,
    assign_weights_round_robin,
    word_count,
)
from forecourt.llm.near_duplicates import NearDuplicateDetector
from forecourt.llm.neighbours import VectorIndex
from forecourt.llm.pieces import decode_pieces, encode_pieces
from forecourt.llm.quality import QualityModel
from forecourt.llm.settings import apply_corpus_settings
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.token_store import TokenStore
from forecourt.llm.toxicity import ToxicityModel
from forecourt.llm.training import is_held_out
from forecourt.llm.vocabularies import BYTE_LEVEL_FILE, PIECE_FILE
from forecourt.runtime import materialize, new_scratch_path

TOXICITY_THRESHOLD = 0.7
CONTEXT_TOKENS = 512
END_ID = 2
NUM_NEIGHBOURS = 10
SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(budget=1.0, max_epochs=3.0)

# Ordinal grades derived from a document's `quality` and `toxic` labels.
JUNK, ABUSIVE_PROSE, CLEAN_PROSE = range(3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    apply_corpus_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the labelled documents outside the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), labels)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train on the labelled documents outside the holdout set. Prose not labelled toxic is treated as clean."""
    prose_grade = when(col("toxic") == 1, ABUSIVE_PROSE).otherwise(CLEAN_PROSE)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, prose_grade)
    ratings = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", grade.alias("grade"))
    )
    return QualityModel.fit(read_table(spark, data_dir, "documents"), ratings)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source` and `size` in words, materialized to avoid recounting."""
    return materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def source_rates(doc_sizes: DataFrame) -> DataFrame:
    """Return each source's target, sampling rate and seed, given the output of `compute_document_sizes`."""
    return MIX_CONFIG.balanced(
        doc_sizes,
        MIX_CONFIG.rates(
            assign_weights_round_robin(
                source_sizes(doc_sizes, col("size")), SOURCE_WEIGHTS
            )
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents"), TOXICITY_THRESHOLD
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "n_matches"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's expected grade and set `keep` for those more likely to be prose than junk."""
    graded = train_quality_model(spark, data_dir).grade(
        read_table(spark, data_dir, "documents"), ABUSIVE_PROSE
    )
    return graded.select("doc_id", "keep", "tail_probability", "expected_grade")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents that exceed the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), BYTE_LEVEL_FILE, CONTEXT_TOKENS
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to SentencePiece ids, decode them, and return digests of both results."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), PIECE_FILE)
    return decode_pieces(encoded, PIECE_FILE).select(
        "doc_id",
        "n_tokens",
        arrow_udf(_decimal_sha256, "string")("ids").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of every hundredth one, and measure recall on a sample."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings).tuned(NUM_NEIGHBOURS)
    queries = embeddings.filter("vec_id % 100 = 0")
    neighbours = materialize(index.search(queries, NUM_NEIGHBOURS), "neighbours")
    return neighbours.withColumn(
        "sampled_recall",
        lit(index.recall(queries, neighbours, NUM_NEIGHBOURS)).cast("double"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents that share at least 85% of their three-word shingles."""
    return NearDuplicateDetector(shingle_words=3, threshold=0.85).classes(
        read_table(spark, data_dir, "documents")
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to a new store, then read back each document's offset, length and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), BYTE_LEVEL_FILE, END_ID)
    checksums = store.tokens().select(
        "shard", "row", arrow_udf(_crc32, "long")("ids").alias("ids_crc32")
    )
    return (
        store.positions()
        .join(checksums, ["shard", "row"])
        .select("doc_id", "start", "n_tokens", "ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign source weights 5, 2, 1 round-robin and report how many words each document contributes to the mix."""
    doc_sizes = compute_document_sizes(read_table(spark, data_dir, "documents"))
    return MIX_CONFIG.repetitions(doc_sizes, source_rates(doc_sizes)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "rate",
        "copies",
    )


def _decimal_sha256(ids: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list, serialized as comma-separated decimal numbers."""
    values, offsets = flatten_lists(ids)
    id_strings = pa.array(np.arange(values.max(initial=0) + 1)).cast(pa.string())
    with_commas = pc.binary_join_element_wise(id_strings, "", ",")
    serialized = (
        text
        for rows in iter_slices(offsets, SLICE_BYTES // 4)
        for text in ids_to_bytes(ids[rows], with_commas).to_pylist()
    )
    return pa.array(
        [hashlib.sha256(text[:-1]).hexdigest() for text in serialized], pa.string()
    )


def _crc32(ids: pa.Array) -> pa.Array:
    """Return the CRC-32 of each list, serialized as little-endian 32-bit integers."""
    values, offsets = flatten_lists(ids)
    id_arrays = (
        values[start:end].astype("<u4") for start, end in pairwise(offsets.tolist())
    )
    return pa.array(map(zlib.crc32, id_arrays), pa.int64())
