"""Per-group statistics, computed from mergeable moments so that they scale to groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, nanvl
from pyspark.sql.types import DoubleType, FloatType, StringType

from forecourt.functions.text import strip
from forecourt.operators.frames import explode_records

# A predictor is collinear with earlier ones if they leave less than this fraction of its variance unexplained.
COLLINEARITY_TOLERANCE = 1e-11


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation as an aggregate expression, which is null if either column is constant."""
    return expr(
        f"""CASE WHEN min({x}) < max({x}) AND min({y}) < max({y})
            THEN try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y})) END"""
    )


def fit_least_squares(
    df: DataFrame, key: str, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Fit one linear model per key and return `points`, `intercept`, `<predictor>_coef` and `r_squared`.

    A single aggregation computes each key's covariance matrix, and Gauss-Jordan elimination on those
    columns solves all keys at once. If a key has no unique solution, all of its estimates are null.
    """
    variables = [*predictors, target]
    y = len(predictors)
    index_pairs = list(product(range(y + 1), repeat=2))
    moments = {
        "points": "count(*)",
        **{f"mean_{i}": f"avg({name})" for i, name in enumerate(variables)},
        **{
            f"varies_{i}": f"min({name}) < max({name})"
            for i, name in enumerate(variables)
        },
        **{
            f"var_{i}": f"covar_pop({name}, {name})" for i, name in enumerate(variables)
        },
        **{
            f"m_{i}_{j}": f"covar_pop({variables[min(i, j)]}, {variables[max(i, j)]})"
            for i, j in index_pairs
        },
    }
    matrix_df = df.groupBy(key).agg(
        *(expr(f"{sql} AS {name}") for name, sql in moments.items())
    )

    for k in range(y):
        # A null pivot propagates to every entry, and from there to every estimate.
        pivot = f"if(varies_{k} AND m_{k}_{k} > {COLLINEARITY_TOLERANCE} * var_{k}, m_{k}_{k}, NULL)"
        updated_entries = {
            f"m_{i}_{j}": expr(
                f"m_{k}_{j} / {pivot}"
                if i == k
                else f"m_{i}_{j} - m_{i}_{k} * m_{k}_{j} / {pivot}"
            )
            for i, j in index_pairs
            if j > k
        }
        matrix_df = matrix_df.withColumns(updated_entries)

    explained_mean = " + ".join(f"m_{i}_{y} * mean_{i}" for i in range(y))
    return matrix_df.selectExpr(
        key,
        "points",
        f"mean_{y} - ({explained_mean}) AS intercept",
        *(f"m_{i}_{y} AS {name}_coef" for i, name in enumerate(predictors)),
        f"if(varies_{y}, 1 - try_divide(m_{y}_{y}, var_{y}), NULL) AS r_squared",
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count each column's missing (null or NaN), distinct, blank and whitespace-padded values in one scan."""
    column_metrics = []
    for field in df.schema:
        value = col(field.name)
        blank_count = padded_count = lit(None).cast("bigint")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = nanvl(value, lit(None))
        if isinstance(field.dataType, StringType):
            stripped = strip(value)
            blank_count = count_if(stripped == "")
            padded_count = count_if((stripped != "") & (stripped != value))
        column_metrics.append(
            {
                "column_name": field.name,
                "row_count": count("*"),
                "nulls": count_if(value.isNull()),
                "distinct_values": count_distinct(value),
                "blanks": blank_count,
                "padded": padded_count,
            }
        )
    return df.agg(explode_records(column_metrics))
