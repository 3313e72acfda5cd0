"""Proportional fitting (raking) of a sparse entity-by-period table.

Given the period factors, each entity's factor follows from its own total, so the only unknowns
are the period factors, one per calendar period. Alternating row and column scaling would find
them, but can take thousands of iterations if entities barely overlap or one value dominates.
Newton's method converges in a few. In each iteration, tasks reduce their entities to a
period-by-period matrix, whose size depends only on the number of periods.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, from_json, lit

from forecourt.runtime import materialize

MAX_ITERATIONS = 200

# Thresholds on the change in a log factor per iteration. Convergence is quadratic near the
# solution, so the error after the final step is far below CONVERGENCE_TOLERANCE.
MAX_STEP = 2.0
CONVERGENCE_TOLERANCE = 1e-6

# The factors are determined only up to a common scale. This small ridge term fixes that scale.
RIDGE = 1e-14


def estimate_gaps(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Fit `entity factor * period factor` to positive values and return an `estimate` for each gap.

    Periods must be consecutive integers, with at most one row per entity and period in `df`. The
    fit reproduces every entity total and period total. A gap is a period between an entity's
    first and last periods in which only other entities have data.
    """
    grouped_df = df.groupBy(entity_col).agg(
        collect_list(period_col).alias("periods"), F.sum(value_col).alias("total")
    )
    entities_df = materialize(grouped_df, "raking")
    totals = dict(sorted(df.groupBy(period_col).agg(F.sum(value_col)).collect()))
    factor_by_period = (
        dict(zip(totals, _fit_period_factors(entities_df, totals))) if totals else {}
    )

    min_period = min(totals, default=0)
    max_period = max(totals, default=0)
    factors_json = json.dumps(
        [factor_by_period.get(period) for period in range(min_period, max_period + 1)]
    )
    factors = from_json(lit(factors_json), "array<double>")
    factor_sum = aggregate(
        "periods", lit(0.0), lambda acc, period: acc + factors[period - min_period]
    )
    gaps_sql = "array_except(sequence(array_min(periods), array_max(periods)), periods)"
    return (
        entities_df.withColumn("factor", col("total") / factor_sum)
        .selectExpr(entity_col, "factor", f"explode({gaps_sql}) AS {period_col}")
        .select(
            entity_col,
            period_col,
            (col("factor") * factors[col(period_col) - min_period]).alias("estimate"),
        )
        .filter("estimate IS NOT NULL")
    )


def _fit_period_factors(entities_df: DataFrame, totals: dict[int, float]) -> np.ndarray:
    """Solve for the period factors with a damped Newton's method.

    Each period is damped by its own residual, which keeps steps within MAX_STEP and vanishes at the solution.
    """
    periods = np.array(list(totals))
    target_totals = np.array(list(totals.values()), float)
    log_factors = np.zeros(len(periods))
    for _ in range(MAX_ITERATIONS):
        coupling = _compute_coupling_matrix(entities_df, periods, np.exp(log_factors))
        residuals = target_totals - coupling.sum(axis=1)
        np.fill_diagonal(coupling, 0)
        damped_diagonal = (
            coupling.sum(axis=1) + np.abs(residuals) / MAX_STEP + RIDGE * target_totals
        )
        step = np.linalg.solve(np.diag(damped_diagonal) - coupling, residuals)
        log_factors += step
        if (
            np.abs(step[:, None] - step)[coupling > 0].max(initial=0)
            < CONVERGENCE_TOLERANCE
        ):
            return np.exp(log_factors)
    raise ArithmeticError(f"the factors did not settle within {MAX_ITERATIONS} passes")


def _compute_coupling_matrix(
    entities_df: DataFrame, periods: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """Sum `total * share of period i * share of period j` over all entities, for each pair of periods.

    Each row of the matrix sums to its period's fitted total, and its entries give the sensitivity
    of that total to the other periods' factors.
    """
    num_periods = len(periods)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix = np.zeros((num_periods, num_periods))
        for batch in batches:
            row_indices = batch["periods"].value_parent_indices().to_numpy()
            col_indices = np.searchsorted(
                periods, batch["periods"].flatten().to_numpy()
            )
            shares = np.zeros((batch.num_rows, num_periods))
            shares[row_indices, col_indices] = factors[col_indices]
            shares /= shares.sum(axis=1, keepdims=True)
            matrix += (shares.T * batch["total"].to_numpy()) @ shares
        nonzero_indices = np.flatnonzero(matrix)
        yield pa.record_batch(
            {"entry": nonzero_indices, "weight": matrix.flat[nonzero_indices]}
        )

    partial_sums_df = entities_df.select("periods", "total").mapInArrow(
        reduce_partition, "entry long, weight double"
    )
    flat_indices, weights = (
        partial_sums_df.groupBy("entry").sum("weight").toArrow().columns
    )
    return np.bincount(
        flat_indices, weights, minlength=num_periods * num_periods
    ).reshape(num_periods, num_periods)
