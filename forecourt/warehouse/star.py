"""Definitions of the three dimensions and three fact tables, and their mapping from staging."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column

from forecourt.functions.dates import padded_month_name, year_and_month

# Staging columns that are renamed in the warehouse.
WAREHOUSE_COLUMN_MAPPING = {
    "sale_date": "full_date",
    "observation_date": "full_date",
    "vehicle_make": "make",
    "vehicle_model": "model",
}


@dataclass(frozen=True)
class Dimension:
    """A dimension table with one row and a stable surrogate key per natural `key` (compared null-safely)."""

    table: str
    id: str
    key: tuple[str, ...]
    attributes: Callable[[], dict[str, Column]] = dict


@dataclass(frozen=True)
class Fact:
    """A fact table with one row per combination of dimension ids and `own_key` columns.

    `winner` is the SQL aggregate that resolves conflicting `measure` values among staged rows.
    """

    table: str
    staging: str
    dimensions: tuple[Dimension, ...]
    measure: str
    winner: str
    own_key: tuple[str, ...] = ()
    id: str = "id"

    @property
    def key(self) -> tuple[str, ...]:
        return (*(dimension.id for dimension in self.dimensions), *self.own_key)

    @property
    def named_key(self) -> tuple[str, ...]:
        """The key columns, with each dimension id replaced by its natural key."""
        return (
            *(name for dimension in self.dimensions for name in dimension.key),
            *self.own_key,
        )


def _calendar_attributes() -> dict[str, Column]:
    return {**year_and_month("full_date"), "month_name": padded_month_name("full_date")}


DATES = Dimension("dim_date", "date_id", ("full_date",), _calendar_attributes)
VEHICLES = Dimension("dim_vehicle", "vehicle_id", ("make", "model"))
INDICATORS = Dimension("dim_indicator", "indicator_id", ("series_id",))

SALES = Fact(
    "fact_sales", "stg_sales", (DATES, VEHICLES), "units_sold", winner="min(units_sold)"
)
MACRO = Fact(
    "fact_macro", "stg_series", (DATES, INDICATORS), "value", winner="min(value)"
)
RECALLS = Fact(
    "fact_recalls",
    "stg_recalls",
    (VEHICLES,),
    "year",
    winner="min_by(year, struct(ingestion_date IS NULL, ingestion_date, year IS NULL, year))",
    own_key=("recall_id",),
)

DIMENSIONS = (DATES, VEHICLES, INDICATORS)
FACTS = (SALES, MACRO, RECALLS)
