"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, start=1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def find_closest_matches(
    queries: Iterable[tuple], candidates: list[tuple]
) -> dict[int, tuple[int, int]]:
    """Return the distance and id of each query's best match within two edits, given `(id, scope, name)` rows."""
    best_matches = {}
    for query_id, scope, name in queries:
        matches = [
            (edit_distance(name, other_name), other_id)
            for other_id, other_scope, other_name in candidates
            if other_scope == scope
        ]
        if matches and min(matches)[0] <= 2:
            best_matches[query_id] = min(matches)
    return best_matches


def components(groups: Iterable[Iterable[int]]) -> set[frozenset[int]]:
    """Compute connected components by merging overlapping groups."""
    merged: set[frozenset[int]] = set()
    for group in map(frozenset, groups):
        overlapping = {component for component in merged if component & group}
        merged = merged - overlapping | {group.union(*overlapping)}
    return merged


def estimate_gaps_by_raking(
    cells: Iterable[tuple[int, int, float]], sweeps: int = 20_000
) -> list[tuple]:
    """Impute gaps in `(entity, period, value)` by iterative proportional fitting; return `(entity, period, estimate)`."""
    entity, period, value = (np.array(column) for column in zip(*cells))
    entities, row_idx = np.unique(entity, return_inverse=True)
    periods, column_idx = np.unique(period, return_inverse=True)
    matrix = np.zeros((len(entities), len(periods)))
    matrix[row_idx, column_idx] = value
    observed_mask = (matrix > 0).astype(float)
    row_totals, column_totals, period_factors = (
        matrix.sum(1),
        matrix.sum(0),
        np.ones(len(periods)),
    )
    for _ in range(sweeps):
        entity_factors = row_totals / (observed_mask @ period_factors)
        period_factors = column_totals / (entity_factors @ observed_mask)
    return [
        (
            int(entities[i]),
            int(periods[j]),
            float(entity_factors[i] * period_factors[j]),
        )
        for i, j in zip(*np.nonzero(observed_mask == 0))
        if observed_mask[i, :j].any() and observed_mask[i, j:].any()
    ]


def solve_least_squares(points: list[tuple[float, ...]]) -> tuple:
    """Fit OLS to `(target, *predictors)` points; return the intercept, coefficients and R-squared."""
    target = np.array(points)[:, 0]
    predictors = np.array(points)[:, 1:]
    design_matrix = np.column_stack([np.ones(len(points)), predictors])
    if np.linalg.matrix_rank(design_matrix) < design_matrix.shape[1]:
        return (None,) * (design_matrix.shape[1] + 1)
    coefficients = np.linalg.lstsq(design_matrix, target, rcond=None)[0]
    r_squared = (
        float(1 - np.var(target - design_matrix @ coefficients) / np.var(target))
        if np.ptp(target)
        else None
    )
    return (*coefficients.tolist(), r_squared)
