"""Mix sources to target weights by upsampling or downsampling their documents.

Each source's sampling rate is its target size divided by its total size. A document is emitted
floor(rate) times, plus once more with probability equal to the fractional part of the rate. Sampling
uses a hash of the document id, so it is deterministic across partitionings and task retries.
The sampled size of a source with few documents has high variance, so each source can use the best of several seeds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.runtime import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Number of low bits in which `monotonically_increasing_id` stores the row number within a partition.
ROW_BITS = 33


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the corpus size, with each source capped at `max_epochs` times its size."""

    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0):
            raise ValueError(
                "the budget must not be negative and max_epochs must be positive"
            )

    def rates(self, sources: DataFrame) -> DataFrame:
        """Compute per-source sampling rates, adding the `target`, `rate` and `trial` (always 0) columns.

        `sources` has one row per `source`, with its `source_size` and `weight`. Targets are proportional to
        the weights up to each source's cap, and any excess is redistributed by weight among the other sources.
        If all sources are capped, the mix stays under budget. An empty source, or one whose weight is null or
        not positive, gets a target of 0.
        """
        size = col("source_size")
        weight = greatest(col("weight").cast("double"), lit(0.0))
        cap = size * float(self.max_epochs)
        scale = 0.0
        while True:
            is_capped = cap <= weight * scale
            total_size, capped_size, uncapped_weight = sources.agg(
                F.sum(size),
                F.sum(when(is_capped, cap).otherwise(0.0)),
                F.sum(when(~is_capped, weight)),
            ).first()
            next_scale = (
                (self.budget * total_size - capped_size) / uncapped_weight
                if uncapped_weight
                else scale
            )
            if next_scale <= scale:
                break
            scale = next_scale
        target = least(cap, weight * scale)
        rate = zeroifnull(try_divide(target, size))
        return sources.withColumns({"target": target, "rate": rate, "trial": lit(0)})

    def balanced(
        self, doc_sizes: DataFrame, rates: DataFrame, trials: int = 32
    ) -> DataFrame:
        """Try `trials` seeds and return `rates` with the `trial` that brings each source closest to its target.

        `doc_sizes` has each document's `doc_id`, `source` and `size`. Null sizes count as 0 and other columns are
        ignored. All trials are aggregated in one pass, before the shuffle. Ties go to the earlier trial, and a
        source with no documents gets trial 0. Seed selection noticeably biases the probability of an extra copy
        only for documents that make up a large share of their source.
        """

        def score_trial(trial: int) -> Column:
            sampled_size = zeroifnull(F.sum(col("own.size") * self._copies(lit(trial))))
            return struct(
                F.abs(sampled_size - col("target")).alias("miss"),
                lit(trial).alias("trial"),
            )

        best_trial = array_min(array(*map(score_trial, range(trials))))["trial"]
        docs_with_rates = _join_on_source(
            doc_sizes.select("doc_id", "source", "size"), rates
        )
        source_trials = docs_with_rates.groupBy("own.source", "target").agg(
            best_trial.alias("trial")
        )
        trial = zeroifnull("theirs.trial").alias("trial")
        return materialize(
            _join_on_source(rates.drop("trial"), source_trials).select("own.*", trial),
            "source-rates",
        )

    def repetitions(self, docs: DataFrame, rates: DataFrame) -> DataFrame:
        """Add each document's number of `copies`, along with its source's `source_size`, `target` and `rate`.

        A null source is treated as a regular source, and sources missing from `rates` get no copies. Returns
        one row per input row, overwriting existing columns with these names. Rows with the same `doc_id`,
        including null, use the same random draw. Spark broadcasts `rates` if its files are small, and otherwise
        splits the skewed join partitions of hot sources.
        """
        rate_cols = ["source_size", "target", "rate"]
        copies = self._copies(col("theirs.trial")).alias("copies")
        docs_with_rates = _join_on_source(docs.drop(*rate_cols, "copies"), rates)
        return docs_with_rates.select(
            "own.*", *(f"theirs.{name}" for name in rate_cols), copies
        )

    def apply(self, docs: DataFrame, rates: DataFrame) -> DataFrame:
        """Return the mixed corpus by exploding `repetitions` to one row per copy, with a zero-based `copy` index."""
        sampled_docs = self.repetitions(docs, rates).filter("copies > 0")
        return sampled_docs.withColumn(
            "copy", explode(sequence(lit(0), col("copies") - 1))
        )

    def _copies(self, trial: Column) -> Column:
        """Return the number of copies to emit for each row produced by `_join_on_source`."""
        rate = zeroifnull("theirs.rate")
        draw = (
            shiftrightunsigned(xxhash64(lit(self.seed), trial, "own.doc_id"), 11)
            / 2.0**53
        )
        return floor(rate) + (draw < rate - floor(rate)).cast("long")


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null text."""
    return zeroifnull(regexp_count(text, lit(WORD))).cast("long")


def source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum document sizes (in words or tokens) per `source` as `source_size`."""
    totals = docs.groupBy("source").agg(zeroifnull(F.sum(size)).alias("source_size"))
    return materialize(totals, "source-sizes")


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last.

    There may be as many sources as hosts on the web, so row numbers are computed per range partition.
    """
    sorted_sources = sources.select("source", "source_size").orderBy(
        asc_nulls_last("source")
    )
    with_row_id = materialize(
        sorted_sources.withColumn("serial", monotonically_increasing_id()),
        "source-order",
    )
    with_partition_id = with_row_id.withColumn("part", shiftright("serial", ROW_BITS))
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = (
        with_partition_id.groupBy("part")
        .count()
        .select("part", offset.alias("earlier"))
    )

    weight_index = (col("earlier") + col("serial") % 2**ROW_BITS) % len(weights)
    weight = lit([float(weight) for weight in weights])[weight_index.cast("int")]
    weighted = with_partition_id.join(partition_offsets, "part").select(
        "source", "source_size", weight.alias("weight")
    )
    return materialize(weighted, "source-weights")


def _join_on_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on `source` with null-safe equality, aliasing `left` as "own" and `right` as "theirs"."""
    return left.alias("own").join(
        right.alias("theirs"), expr("own.source <=> theirs.source"), "left"
    )
