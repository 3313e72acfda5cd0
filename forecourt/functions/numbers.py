"""Strict numeric conversions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def to_number(text: Column) -> Column:
    """Parse a finite decimal number. A plain cast would also accept `NaN`, `12d` and `0x1p3`."""
    number = text.try_cast("double")
    # Nest the conditions so only matching text is cast: each failed cast costs Spark an internal exception.
    return when(text.rlike(DECIMAL_PATTERN), when(is_finite(number), number))


def to_whole_number(number: Column) -> Column:
    """Round to the nearest integer, with ties away from zero; null on 32-bit overflow."""
    return F.round(number).try_cast("int")
