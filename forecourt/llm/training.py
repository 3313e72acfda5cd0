"""Shared classifier training utilities: the holdout split, stratified sampling and an L-BFGS optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from forecourt.operators.frames import union_all
from forecourt.runtime import broadcast_if_few_rows, materialize

MAX_LABELS = 32
LBFGS_HISTORY_SIZE = 10

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]
# (step, gradient delta) pairs from previous L-BFGS iterations.
History = deque[tuple[np.ndarray, np.ndarray]]


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """Flag a deterministic third of the documents as the holdout set, for evaluation only."""
    return crc32(concat_ws("", doc_id)) % 3 == 1


def sample_per_label(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample up to `per_label` documents per integer `label`, returning `doc_id`, `label`, `weight` and `text`.

    Documents are sampled by a hash of their id, and `weight` is the inverse sampling rate.
    Null labels and labels without a document are ignored. Duplicate ids resolve to the maximum label
    and the minimum text.
    """
    valid_labels = labels.join(docs.select("doc_id"), "doc_id", "semi").filter(
        "label IS NOT NULL"
    )
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label")),
        "labels",
    )
    label_counts = dict(valid_labels.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")

    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    # Pre-filter to about twice the sample size, so the task that applies the limit receives few rows.
    sampled = union_all(
        valid_labels.filter(
            (col("label") == label) & (sample_key < (2 * per_label + 64) / count)
        )
        .orderBy(sample_key, "doc_id")
        .limit(per_label)
        .withColumn("weight", lit(max(count / per_label, 1.0)))
        for label, count in (label_counts or {0: 1}).items()
    )
    sampled = broadcast_if_few_rows(sampled, per_label * len(label_counts))
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        sampled, "doc_id"
    )
    return materialize(
        texts.groupBy("doc_id", "label", "weight").agg(F.min("text").alias("text")),
        "sample",
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -values))


def minimize(
    objective: Objective,
    x0: np.ndarray,
    tolerance: float = 1e-7,
    curvature: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Minimize a smooth function with L-BFGS. `objective` returns its value and gradient.

    Stops when a step improves the value by no more than `tolerance`, in relative or absolute terms.
    `curvature` estimates the Hessian diagonal, which speeds up convergence without changing the minimum.
    """
    x, (value, gradient) = x0, objective(x0)
    history: History = deque(maxlen=LBFGS_HISTORY_SIZE)
    while True:
        step = _quasi_newton_step(gradient, history, curvature)
        while True:
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step = step / 2
            if not np.abs(step).max() > 1e-12:
                return x
        if value - new_value <= tolerance * max(abs(value), 1.0):
            return x + step
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        x = x + step
        value = new_value
        gradient = new_gradient


def _quasi_newton_step(
    gradient: np.ndarray, history: History, curvature: np.ndarray | float
) -> np.ndarray:
    if not history:
        return -gradient / curvature / max(np.linalg.norm(gradient / curvature), 1.0)
    step, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append((delta_x @ step) / (delta_x @ delta_grad))
        step -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= (delta_x @ delta_grad) / (delta_grad @ (delta_grad / curvature)) / curvature
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - (delta_grad @ step) / (delta_x @ delta_grad)) * delta_x
    return step
