"""Pipeline that converts raw documents into token IDs for a training data mix.

Filters out toxic and low-quality documents, then keeps one document per near-duplicate group. The rest are
resampled to the target source weights and tokenized. Each stage is materialized as Parquet, so losing an
executor does not recompute earlier stages. Both classifiers are trained on the labelled documents in `sf_dir`.

Null and empty texts pass the toxicity filter and are dropped by the quality filter. Every stage except the
last preserves extra columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from forecourt.llm import queries
from forecourt.llm.near_duplicates import NearDuplicateDetector
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.settings import apply_corpus_settings
from forecourt.llm.vocabularies import PIECE_FILE
from forecourt.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that score below the toxicity threshold. Duplicate rows get the same prediction."""
    scored = queries.train_toxicity_model(spark, sf_dir).score(
        _select_operator_input(docs, "text"), queries.TOXICITY_THRESHOLD
    )
    return scored.filter("predicted = 0").select("given.*")


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that the quality model classifies as prose. Duplicate rows get the same prediction."""
    scored = queries.train_quality_model(spark, sf_dir).grade(
        _select_operator_input(docs, "text"), queries.ABUSIVE_PROSE
    )
    return scored.filter("keep").select("given.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping one row for the first document in each group."""
    apply_corpus_settings(spark)
    return NearDuplicateDetector(shingle_words=5, threshold=0.8).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to the target source weights. Copies keep their `doc_id`, and the null source sorts last."""
    rates = queries.source_rates(queries.compute_document_sizes(docs))
    return queries.MIX_CONFIG.apply(
        _select_operator_input(docs, "doc_id", "source"), rates
    ).select("given.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, into SentencePiece `ids`. Null or empty text yields no tokens."""
    apply_corpus_settings(spark)
    return encode_pieces(docs, PIECE_FILE).select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _select_operator_input(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's input columns, nesting the full row in `given` so its output cannot overwrite it."""
    return docs.select(*input_columns, struct("*").alias("given"))
