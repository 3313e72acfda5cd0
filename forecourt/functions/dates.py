"""Date parsing, month labels and month arithmetic, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    pmod,
    regexp_replace,
    replace,
    right,
    rpad,
    try_to_date,
    unix_seconds,
    when,
    year,
)

# The French month abbreviations that the sales feed translates by default.
COMMON_FRENCH_MONTHS = {"janv": "Jan", "mars": "Mar", "juin": "Jun", "juil": "Jul"}

# All French month abbreviations that differ from the English ones.
ALL_FRENCH_MONTHS = {
    **COMMON_FRENCH_MONTHS,
    "févr": "Feb",
    "avr": "Apr",
    "mai": "May",
    "août": "Aug",
    "sept": "Sep",
    "déc": "Dec",
}

ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_LABEL = r"(?i)\A(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec) +([0-9]{2})\z"

# Two-digit years at or above this value map to 19xx, as in POSIX.
CENTURY_PIVOT = "69"
SECONDS_PER_DAY = 86_400


def to_iso_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null unless it is a valid calendar date."""
    return when(text.rlike(ISO_DAY), text.try_cast("date"))


def label_month(
    label: Column, translations: Mapping[str, str] = COMMON_FRENCH_MONTHS
) -> Column:
    """Parse a column label such as `janv-25` into the first day of its month."""
    for search, replacement in {"-": " ", **translations}.items():
        label = replace(label, lit(search), lit(replacement))
    full_year_template = when(
        right(label, lit(2)) < CENTURY_PIVOT, "$1 20$2"
    ).otherwise("$1 19$2")
    month = try_to_date(
        regexp_replace(label, MONTH_LABEL, full_year_template), "MMM yyyy"
    )
    return when(label.rlike(MONTH_LABEL), month)


def utc_day(moment: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def is_in_days(date_expr: str, days: Iterable[date]) -> Column:
    """Check whether the SQL expression `date_expr` is in `days`. `isin` would make several JVM calls per value."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{date_expr} IN ({date_literals})" if date_literals else "false")


def year_and_month(date_column: Column | str) -> dict[str, Column]:
    return {"year": year(date_column), "month": F.month(date_column)}


def padded_month_name(date_column: Column | str) -> Column:
    """Return the English month name, right-padded to the length of the longest one."""
    return rpad(date_format(date_column, "MMMM"), len("September"), " ")


def month_index(date_column: Column | str) -> Column:
    """Return the number of months since the start of year 0, so month differences are a simple subtraction."""
    return year(date_column) * 12 + F.month(date_column) - 1


def month_start(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, 12) + 1, lit(1))
