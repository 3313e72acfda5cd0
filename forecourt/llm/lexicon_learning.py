"""Learn a lexicon of abusive terms from texts labelled toxic (1) or clean (0)."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    log,
    posexplode,
    substring,
    when,
    zeroifnull,
)

from forecourt.llm.abuse import Lexicon, extract_words
from forecourt.llm.batches import TextFunction, map_texts, with_struct_fields
from forecourt.llm.lexicon import Term, TermMatcher
from forecourt.llm.minhash import compute_minhashes, compute_shingle_sets
from forecourt.runtime import materialize

STEM_LENGTHS = range(4, 9)
MAX_TERM_LENGTH = 40
# Minimum ratio of a term's frequency in toxic texts to that in clean texts. Words below it are considered benign.
MIN_LIFT = 12.0
# Drop a stem if a more specific term accounts for at least this fraction of its toxic occurrences.
DOMINANT_SHARE = 0.8
DEDUP_NUM_HASHES = 6


def learn_lexicon(
    sample_df: DataFrame,
    seed_terms: Sequence[Term],
    max_terms: int,
    max_allowlist_size: int,
) -> Lexicon:
    """Build a lexicon from `seed_terms` and the top `max_terms` words and stems in `sample_df`.

    A term must be far more frequent in toxic texts, and the difference must be significant after correcting
    for multiple comparisons. The most frequent benign words that resemble a term are allowlisted, up to
    `max_allowlist_size`.
    """
    distinct_words = map_texts("text", lambda: _distinct_words, "array<string>")
    doc_words_df = _deduplicate_sample(sample_df).select(
        "doc_id", "label", explode(distinct_words).alias("text")
    )
    toxic_doc_id = when(col("label") == 1, col("doc_id"))
    word_counts_df = (
        doc_words_df.filter(F.length("text") <= MAX_TERM_LENGTH)
        .groupBy("text")
        .agg(
            count(toxic_doc_id).alias("toxic"),
            count_if(col("label") == 0).alias("clean"),
            F.min(toxic_doc_id).alias("first_doc"),
            F.max(toxic_doc_id).alias("last_doc"),
        )
    )
    word_counts_df = materialize(word_counts_df, "word-counts")
    n_words, toxic_total, clean_total = word_counts_df.agg(
        count("*"), F.sum("toxic"), F.sum("clean")
    ).first()
    if not (toxic_total and clean_total):
        return Lexicon(tuple(seed_terms))

    has_min_lift = col("toxic") / toxic_total >= MIN_LIFT * col("clean") / clean_total
    adjusted_llr = _log_likelihood_ratio(
        toxic_total / (toxic_total + clean_total)
    ) - math.log(n_words)
    candidates = (
        _with_stems(word_counts_df)
        .filter(
            has_min_lift & (col("first_doc") != col("last_doc")) & (adjusted_llr > 0)
        )
        .select("text", "is_stem", "toxic", adjusted_llr.alias("surprise"))
        .orderBy(desc("surprise"), "text", "is_stem")
        .take(max_terms)
    )
    terms = (*seed_terms, *_select_most_specific_terms(candidates))

    similar_term = map_texts(
        "text",
        lambda: _make_similar_term_finder(terms),
        "struct<term: string, edits: long>",
    )
    allowlist_rows = (
        with_struct_fields(
            word_counts_df.filter(~has_min_lift), similar_term, "term", "edits"
        )
        .filter("term != text")
        .orderBy(desc("clean"), "text")
        .take(max_allowlist_size)
    )
    neighbour_counts = Counter(row.term for row in allowlist_rows if row.edits)
    return Lexicon(
        terms, frozenset(row.text for row in allowlist_rows), dict(neighbour_counts)
    )


def _deduplicate_sample(sample_df: DataFrame) -> DataFrame:
    """Drop near-duplicates: texts that share a MinHash value with a text of the same label and a lower `doc_id`.

    Otherwise, every rare word in a heavily duplicated toxic text would look like an abusive term.
    """

    def compute_signatures(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            compute_minhashes(
                *compute_shingle_sets(texts, 3), DEDUP_NUM_HASHES
            ).tolist(),
            pa.list_(pa.int64()),
        )

    signature = map_texts("text", lambda: compute_signatures, "array<long>")
    first_docs_df = (
        sample_df.select(
            "doc_id", "label", posexplode(signature).alias("number", "mark")
        )
        .groupBy("label", "number", "mark")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return sample_df.join(
        first_docs_df.groupBy("doc_id")
        .count()
        .filter(col("count") == DEDUP_NUM_HASHES),
        "doc_id",
        "semi",
    )


def _with_stems(word_counts_df: DataFrame) -> DataFrame:
    prefixes = array(
        *(when(F.length("text") >= n, substring("text", 1, n)) for n in STEM_LENGTHS)
    )
    stems_df = (
        word_counts_df.withColumn("text", explode(prefixes))
        .filter("text IS NOT NULL")
        .groupBy("text")
        .agg(
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
            F.min("first_doc").alias("first_doc"),
            F.max("last_doc").alias("last_doc"),
        )
    )
    return word_counts_df.withColumn("is_stem", lit(False)).unionByName(
        stems_df.withColumn("is_stem", lit(True))
    )


def _log_likelihood_ratio(toxic_base_rate: float) -> Column:
    """Return the log-likelihood ratio of a candidate's counts under its own toxic rate versus the base rate."""
    total = col("toxic") + col("clean")
    base_rates = {"toxic": toxic_base_rate, "clean": 1 - toxic_base_rate}
    return sum(
        col(label) * zeroifnull(log(col(label) / (total * rate)))
        for label, rate in base_rates.items()
    )


def _select_most_specific_terms(candidates: Sequence[Row]) -> list[Term]:
    max_count_by_prefix: Counter[str] = Counter()
    for row in candidates:
        for length in range(len(row.text) + (not row.is_stem)):
            max_count_by_prefix[row.text[:length]] = max(
                max_count_by_prefix[row.text[:length]], row.toxic
            )
    return [
        Term(candidate.text, 1 / (1 + math.exp(-candidate.surprise)), candidate.is_stem)
        for candidate in candidates
        if not candidate.is_stem
        or max_count_by_prefix[candidate.text] < DOMINANT_SHARE * candidate.toxic
    ]


def _distinct_words(texts: pa.StringArray) -> pa.Array:
    return pa.array(
        [list(set(extract_words(text))) for text in texts.to_pylist()],
        pa.list_(pa.string()),
    )


def _make_similar_term_finder(terms: Sequence[Term]) -> TextFunction:
    matcher = TermMatcher(terms)

    def find_similar_terms(words: pa.StringArray) -> pa.Array:
        matches = map(matcher.recognize, words.to_pylist())
        results = [
            (match[0].text, match[1]) if match else (None, None) for match in matches
        ]
        return pa.array(results, pa.struct({"term": pa.string(), "edits": pa.int64()}))

    return find_similar_terms
