"""Document quality scoring by ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a linear score, and ordered thresholds
map scores to grades: P(grade >= g) = sigmoid(score - threshold of g). This yields an expected grade
for ranking, and a tail probability for filtering that is non-increasing in the requested grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, size, xxhash64

from forecourt.llm.batches import (
    flatten_lists,
    build_list_array,
    map_texts,
    offsets_to_parent_indices,
    iter_slices,
    get_byte_buffers,
    with_struct_fields,
)
from forecourt.llm.training import Objective, sample_per_label, minimize, sigmoid
from forecourt.llm.words import EncodedWords, splitmix64
from forecourt.runtime import materialize

FEATURE_BITS = 18
# Approximate second derivative of the per-example loss once most examples are fitted well.
TYPICAL_CURVATURE = 0.003
# Approximate number of feature entries summed per block, so no temporary array is as large as the sample.
BLOCK_ENTRIES = 1 << 15


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model in which `thresholds[i]` separates `grades[i]` from the next higher grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        per_grade: int = 5_000,
        max_entries: int = 8_000_000,
        penalty: float = 0.1,
    ) -> QualityModel:
        """Fit the model to `ratings`, which has a `doc_id` and an integer `grade` (higher is better).

        Samples at most `per_grade` documents per grade and reweights them to the true grade distribution.
        A sample with more than `max_entries` feature entries is uniformly downsampled to about that many.
        `penalty` is the precision of a Gaussian prior on the weights. With a single grade, the model
        predicts it for every text. With no ratings, it predicts a null grade and keeps every text with words.
        """
        sample = sample_per_label(
            docs, ratings.selectExpr("doc_id", "grade AS label"), per_grade
        )
        features = map_texts(
            "text",
            lambda: _build_feature_lists,
            "struct<slots: array<int>, values: array<float>>",
        )
        examples = materialize(
            with_struct_fields(sample, features, "slots", "values").drop("text"),
            "quality-features",
        )
        n_entries = examples.agg(F.sum(size("slots"))).first()[0] or 1
        downsampled = examples.filter(
            pmod(xxhash64("doc_id", "label"), lit(n_entries)) < max_entries
        )
        table = downsampled.toArrow().sort_by("doc_id")

        grades, ranks = np.unique(table["label"].to_numpy(), return_inverse=True)
        weights = np.zeros(1 << FEATURE_BITS)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), weights)
        slots, offsets = flatten_lists(table["slots"].combine_chunks())
        values, _ = flatten_lists(table["values"].combine_chunks())
        sample_weights = table["weight"].to_numpy() / table["weight"].to_numpy().mean()
        objective = cumulative_link_loss(
            slots, values, offsets, ranks, sample_weights, len(grades), penalty
        )
        sum_squares = _sums_by_slot(
            slots, values**2, offsets, sample_weights, len(weights)
        )
        curvature = penalty + TYPICAL_CURVATURE * (
            1 + np.r_[np.full(len(grades) - 1, sample_weights.sum()), sum_squares]
        )
        solution = minimize(objective, np.zeros(len(curvature)), 1e-5, curvature)
        return cls(
            grades,
            _to_ordered_thresholds(solution[: len(grades) - 1]),
            solution[len(grades) - 1 :],
        )

    def grade(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` (of `min_grade` or higher) and a `keep` flag.

        Scores full texts without a shuffle. Null texts and texts without words get the lowest grade and
        a tail probability of 0. `min_probability` is inclusive. Returns one row per input row, including
        duplicates and rows without an id. Existing columns with these names are overwritten.
        """
        grades = self.grades
        thresholds = self.thresholds
        weights = self.weights

        def predict_batch(texts: pa.StringArray) -> pa.StructArray:
            words = EncodedWords.of(texts)
            scores = _compute_linear_scores(*hash_features(words), weights)
            has_words = np.diff(words.offsets) > 0
            tail_probs = (
                sigmoid(scores[:, None] - np.r_[-np.inf, thresholds, np.inf])
                * has_words[:, None]
            )
            expected_grade = pa.nulls(len(texts), pa.float64())
            if len(grades):
                expected_grade = grades[0] + tail_probs[:, 1:-1] @ np.diff(grades)
            min_grade_prob = tail_probs[:, np.searchsorted(grades, min_grade)]
            return pa.StructArray.from_arrays(
                [expected_grade, min_grade_prob], ["expected_grade", "tail_probability"]
            )

        prediction = map_texts(
            "text",
            lambda: predict_batch,
            "struct<expected_grade: double, tail_probability: double>",
        )
        graded = with_struct_fields(
            docs, prediction, "expected_grade", "tail_probability"
        )
        return graded.withColumn("keep", col("tail_probability") >= min_probability)


def hash_features(words: EncodedWords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as (slots, values, text offsets). Every text has at least one feature.

    Each word contributes features for its spelling, its shape and the distance to its previous occurrence.
    Values are square roots of relative frequencies, so text length enters only through a dedicated
    length feature.
    """
    parent_indices = offsets_to_parent_indices(words.offsets)
    word_counts = np.diff(words.offsets)
    feature_groups = [
        (parent_indices, words.hashes()),
        (parent_indices, _compute_word_shapes(words.distinct)[words.codes]),
        (parent_indices, _bit_length(_compute_repeat_distances(words, parent_indices))),
        (np.arange(len(word_counts)), _bit_length(word_counts)),
    ]
    keys = [
        rows << FEATURE_BITS
        | (splitmix64(splitmix64(features) + group + 1) >> (64 - FEATURE_BITS)).astype(
            np.int64
        )
        for group, (rows, features) in enumerate(feature_groups)
    ]
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    values = np.sqrt(
        counts / np.maximum(word_counts, 1)[unique_keys >> FEATURE_BITS]
    ).astype(np.float32)
    values[np.searchsorted(unique_keys, keys[-1])] = 1.0
    offsets = np.searchsorted(
        unique_keys, np.arange(len(word_counts) + 1) << FEATURE_BITS
    )
    return (unique_keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), values, offsets


def cumulative_link_loss(
    slots: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    ranks: np.ndarray,
    sample_weights: np.ndarray,
    n_grades: int,
    penalty: float,
) -> Objective:
    """Build the L2-regularized negative log-likelihood for grade indices `ranks`, weighted by `sample_weights`.

    The parameter vector holds the first threshold, the log gaps between consecutive thresholds, then the weights.
    """

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        threshold_params = parameters[: n_grades - 1]
        weights = parameters[n_grades - 1 :]
        bounds = np.r_[-np.inf, _to_ordered_thresholds(threshold_params), np.inf]
        scores = _compute_linear_scores(slots, values, offsets, weights)
        lower_margin = scores - bounds[ranks]
        upper_margin = bounds[ranks + 1] - scores
        # sigmoid(a) - sigmoid(-b) = sigmoid(a) sigmoid(b) (1 - exp(-a - b)), which avoids catastrophic cancellation.
        gap_factor = -np.expm1(-np.diff(bounds))[ranks]
        losses = (
            np.logaddexp(0, -lower_margin)
            + np.logaddexp(0, -upper_margin)
            - np.log(gap_factor)
        )
        grad_lower = sample_weights * (
            sigmoid(-lower_margin) + (1 - gap_factor) / gap_factor
        )
        grad_upper = -sample_weights * (
            sigmoid(-upper_margin) + (1 - gap_factor) / gap_factor
        )

        grad_thresholds = (
            np.bincount(ranks, grad_lower, n_grades)[1:]
            + np.bincount(ranks, grad_upper, n_grades)[:-1]
        )
        grad_threshold_params = (
            np.cumsum(grad_thresholds[::-1])[::-1]
            * np.r_[1.0, np.exp(threshold_params[1:])]
        )
        grad_weights = _sums_by_slot(
            slots, values, offsets, -grad_lower - grad_upper, len(weights)
        )
        return (
            sample_weights @ losses + penalty * (weights @ weights) / 2,
            np.r_[grad_threshold_params, grad_weights + penalty * weights],
        )

    return objective


def _compute_linear_scores(
    slots: np.ndarray, values: np.ndarray, offsets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the dot product of each text's sparse feature vector with `weights`."""
    scores = np.empty(len(offsets) - 1)
    for rows, entries in _iter_blocks(offsets):
        scores[rows] = np.add.reduceat(
            weights.take(slots[entries]) * values[entries],
            offsets[rows] - entries.start,
        )
    return scores


def _sums_by_slot(
    slots: np.ndarray,
    values: np.ndarray,
    offsets: np.ndarray,
    row_weights: np.ndarray,
    n_slots: int,
) -> np.ndarray:
    """Sum the feature values per slot, weighting each text by `row_weights`."""
    sums = np.zeros(n_slots)
    lengths = np.diff(offsets)
    for rows, entries in _iter_blocks(offsets):
        np.add.at(
            sums,
            slots[entries],
            np.repeat(row_weights[rows], lengths[rows]) * values[entries],
        )
    return sums


def _iter_blocks(offsets: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Yield a (text slice, feature slice) pair for each block of whole texts."""
    return (
        (rows, slice(offsets[rows.start], offsets[rows.stop]))
        for rows in iter_slices(offsets, BLOCK_ENTRIES)
    )


def _to_ordered_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.r_[threshold_params[:1], np.exp(threshold_params[1:])])


def _build_feature_lists(texts: pa.StringArray) -> pa.StructArray:
    slots, values, offsets = hash_features(EncodedWords.of(texts))
    return pa.StructArray.from_arrays(
        [build_list_array(slots, offsets), build_list_array(values, offsets)],
        ["slots", "values"],
    )


def _compute_word_shapes(words: pa.StringArray) -> np.ndarray:
    """Encode each word's length bucket and the character classes of its first two and last two bytes."""
    byte_classes = np.arange(256)
    for first, last in (b"09", b"AZ", b"az", b"\x80\xff"):
        byte_classes[first : last + 1] = first
    data, offsets = get_byte_buffers(words)
    first_pos = offsets[:-1]
    last_pos = offsets[1:] - 1
    shapes = _bit_length(np.diff(offsets))
    for positions in (
        first_pos,
        np.minimum(first_pos + 1, last_pos),
        np.maximum(last_pos - 1, first_pos),
        last_pos,
    ):
        shapes = shapes << 8 | byte_classes[data[positions]]
    return shapes


def _compute_repeat_distances(
    words: EncodedWords, parent_indices: np.ndarray
) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in the same text, or 0 if there is none."""
    positions = (
        np.sort(words.codes.astype(np.int64) << 32 | np.arange(len(parent_indices)))
        & 0xFFFFFFFF
    )
    previous, current = positions[:-1], positions[1:]
    is_repeat = (words.codes[previous] == words.codes[current]) & (
        parent_indices[previous] == parent_indices[current]
    )
    distances = np.zeros(len(parent_indices), np.int64)
    distances[current] = (current - previous) * is_repeat
    return distances


def _bit_length(numbers: np.ndarray) -> np.ndarray:
    """Return the bit length of each number."""
    return np.frexp(numbers)[1].astype(np.int64)
